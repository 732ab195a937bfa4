"""Survival rates and outcome counts by passenger feature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from muster.functions.arithmetic import percent
from muster.functions.missing import measure
from muster.operators import outcomes
from muster.operators.profiling import level_counts
from muster.operators.reshape import filter_by_origin, union_with_origin
from muster.passengers import columns
from muster.passengers.labels import read_labelled_splits
from muster.passengers.recipes import port_imputer
from muster.passengers.steps import PersonKinds
from muster.sources.tables import ID, LABEL, TRAIN, read_passengers
from muster.stages.binning import EqualFrequencyBinner
from muster.stages.encoding import FrequencyEncoder

_QUINTILE_BINS = {"age": 5, "fare": 5}


def cohort_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance overall and for boys and third-class women.

    These are the cohorts in which sex is the weakest predictor of survival.
    """
    cohorts = {
        "all": lit(True),
        "young_males": (col("sex") == "male") & (measure("age") < 16),
        "third_class_females": (col("sex") == "female") & (col("pclass") == 3),
    }
    return outcomes.class_balance(TRAIN.read(spark, data_dir), cohorts, LABEL)


def outcome_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate per feature level, with age and fare binned into quintiles."""
    train_df = TRAIN.read(spark, data_dir)
    binned_df = (
        EqualFrequencyBinner(_QUINTILE_BINS, suffix="")
        .fit(train_df)
        .transform(train_df)
    )
    features = ["sex", "pclass", "age", "sibsp", "parch", "fare", "embarked"]
    rates_df = outcomes.rate_by_feature(binned_df, features, LABEL)
    return rates_df.withColumnRenamed("rate", "survival_rate")


def outcome_by_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the survival rate grouped by sex, class, age quintile and fare quintile."""
    train_df = TRAIN.read(spark, data_dir)
    binned_df = (
        EqualFrequencyBinner(_QUINTILE_BINS, missing_bin=-1)
        .fit(train_df)
        .transform(train_df)
    )
    rates_df = outcomes.rate_by_combination(
        binned_df, ["sex", "pclass", "age_bin", "fare_bin"], LABEL
    )
    return rates_df.withColumnRenamed("rate", "survival_rate")


def pairwise_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test survival rates for every pair of low-cardinality features."""
    features = ["pclass", "sex", "sibsp", "parch", "embarked"]
    passengers_df = union_with_origin(read_labelled_splits(spark, data_dir))
    rates_df = outcomes.rate_by_pair(passengers_df, features, LABEL, by=["split"])
    return rates_df.withColumnRenamed("rate", "survival_rate")


def deck_class_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate deck and passenger class, which is the basis for the deck groups."""
    deck = columns.fill_missing_deck(columns.cabin_initial())
    passengers_df = read_passengers(spark, data_dir).withColumn("deck", deck)
    return outcomes.crosstab(passengers_df, "deck", "pclass")


def deck_outcome_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of deaths and survivors for each deck."""
    n_died, n_survived = (count_if(col(LABEL) == outcome) for outcome in (0, 1))
    return (
        TRAIN.read(spark, data_dir)
        .groupBy(columns.fill_missing_deck(columns.deck_letter()).alias("deck"))
        .agg(
            n_died.alias("n_died"),
            n_survived.alias("n_survived"),
            percent(n_died, count("*")).alias("pct_died"),
            percent(n_survived, count("*")).alias("pct_survived"),
        )
    )


def class_counts_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deaths and survivors for each level of eight raw and derived features.

    Ticket frequency is computed over both splits.
    """
    passengers_df = read_passengers(spark, data_dir)
    frequency_model = FrequencyEncoder("ticket", "ticket_frequency", ID).fit(
        passengers_df
    )
    train_df = port_imputer().transform(
        frequency_model.transform(filter_by_origin(passengers_df, "train"))
    )
    derived_cols = {"family_size": columns.family_size(), "deck": columns.deck_group()}
    features = [
        "embarked",
        "parch",
        "pclass",
        "sex",
        "sibsp",
        "ticket_frequency",
        *derived_cols,
    ]
    return level_counts(train_df.withColumns(derived_cols), features, by=[LABEL])


def family_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deaths and survivors by family size band: alone, small, medium and large."""
    return (
        TRAIN.read(spark, data_dir)
        .groupBy(columns.family_band_name().alias("band_name"))
        .agg(
            count_if(col(LABEL) == 0).alias("n_died"),
            count_if(col(LABEL) == 1).alias("n_survived"),
            avg(LABEL).alias("survival_rate"),
        )
    )


def group_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each family's women and boys all died, all survived or had mixed outcomes."""
    passengers_df = PersonKinds().transform(TRAIN.read(spark, data_dir))
    group_rate = col("group_rate")
    purity = (
        when(group_rate == 0, "all_died")
        .when(group_rate == 1, "all_survived")
        .otherwise("mixed")
    )
    return outcomes.group_purity(passengers_df, "cohort_surname", LABEL).select(
        col("cohort_surname").alias("group_name"),
        "n_members",
        col("n_positive").alias("n_survived"),
        "group_rate",
        purity.alias("purity"),
        "members_at_rate",
    )
