"""Stateless transformers that derive row-level passenger features."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from muster.functions import names
from muster.functions.categories import flag
from muster.passengers import columns
from muster.stages.base import Step


class NameFeatures(Step):
    """Adds `last_name`, `title` and `title_group` (woman, boy or man)."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        parsed_df = dataset.withColumns(
            {"last_name": names.last_name(col("full_name")), "title": columns.title()}
        )
        return parsed_df.withColumn(
            "title_group", columns.recipe_title_group(col("title"))
        )


class FamilyFeatures(Step):
    """Adds `family_size`, the number and name of its bin, and three 0/1 flags."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                "family_size": columns.family_size(),
                "size_band": columns.family_band_number(),
                "band_name": columns.family_band_name(),
                "is_married": columns.is_married(),
                "is_male": columns.is_male(),
                "is_woman_or_boy": columns.is_woman_or_boy(),
            }
        )


class DeckFeatures(Step):
    """Adds `deck_letter` and `deck_group`. Neither is ever null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {"deck_letter": columns.deck_letter(), "deck_group": columns.deck_group()}
        )


class CabinToDeck(Step):
    """Replaces `cabin`, which is mostly missing, with its deck group `deck`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("cabin", columns.deck_group()).withColumnRenamed(
            "cabin", "deck"
        )


class PooledNameFeatures(Step):
    """Adds the `family` key and the `title_group` that the forest ensemble uses."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        parsed_df = dataset.withColumns(
            {"family": names.family_key(col("full_name")), "title": columns.title()}
        )
        return parsed_df.withColumn(
            "title_group", columns.pooled_title_group(col("title"))
        )


class PersonKinds(Step):
    """Adds the name-derived features that the group survival model uses.

    These are `person_kind` (man, woman or boy), the flags `is_woman` and `in_cohort` (women and
    boys), and `cohort_surname`, which is null outside the cohort and for names without a comma.
    It is also null if it equals `reserved`, the placeholder that reports use for a missing group.
    """

    reserved: str | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        full_name = col("full_name")
        person_kind = col("person_kind")
        surname = nullif(names.before_last_comma(full_name), lit(self.reserved))
        return (
            dataset.withColumn("person_kind", names.word_after_comma(full_name))
            .withColumn("person_kind", columns.rule_title_group(person_kind))
            .withColumns(
                {
                    "is_woman": flag(person_kind == "woman"),
                    "in_cohort": flag(person_kind != "man"),
                    "cohort_surname": when(person_kind != "man", surname),
                }
            )
        )
