"""Row-level feature derivation for the passenger tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from muster.functions import names
from muster.functions.missing import known
from muster.passengers import columns
from muster.passengers.steps import DeckFeatures, FamilyFeatures
from muster.sources.tables import ID, LABEL, TEST, TRAIN, read_passengers
from muster.stages.selection import ColumnDropper, NoiseColumn


def name_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract surname and title from each name with every parsing method the models use."""
    full_name = col("full_name")
    return read_passengers(spark, data_dir).select(
        "split",
        ID,
        names.last_name(full_name).alias("last_name"),
        names.honorific(full_name).alias("honorific"),
        names.before_last_comma(full_name).alias("pattern_surname"),
        names.word_after_comma(full_name).alias("pattern_title"),
        names.family_key(full_name).alias("family"),
    )


def title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each model's title-to-group mapping, to show where the mappings disagree."""
    title = col("title")
    return (
        read_passengers(spark, data_dir)
        .select("split", ID, columns.title().alias("title"))
        .withColumns(
            {
                "recipe_group": columns.recipe_title_group(title),
                "rule_group": columns.rule_title_group(title),
                "pooled_group": columns.pooled_title_group(title),
            }
        )
    )


def cabin_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive deck letter and deck group from the cabin, treating null cabins as empty strings."""
    cabins_df = (
        read_passengers(spark, data_dir)
        .select("split", ID, "cabin")
        .fillna({"cabin": ""})
    )
    return DeckFeatures().transform(cabins_df)


def family_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive family size, family size band, and the married, male and woman-or-boy flags."""
    passengers_df = read_passengers(spark, data_dir)
    return (
        FamilyFeatures()
        .transform(passengers_df)
        .drop(*passengers_df.drop("split", ID).columns)
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match training columns by name, regex and data type, and drop them from the test set.

    Logs the columns matched by each criterion.
    """
    dropper_model = ColumnDropper([LABEL, "boat"], pattern="sp|rch").fit(
        TRAIN.read(spark, data_dir)
    )
    pruned_df = dropper_model.transform(TEST.read(spark, data_dir))
    return pruned_df.select(
        *[known(field).alias(field.name) for field in pruned_df.schema]
    )


def random_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reproducible random value per training row, as a feature importance baseline."""
    return NoiseColumn(ID, "random_value").transform(
        TRAIN.read(spark, data_dir).select(ID)
    )
