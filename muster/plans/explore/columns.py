"""Column profiling for the passenger tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType

from muster.concurrency import map_concurrently
from muster.functions.missing import measure
from muster.operators import correlation, profiling
from muster.operators.columns import columns_of_type, numeric_columns
from muster.operators.reshape import union_with_origin
from muster.operators.sketches import approximate_text_profile
from muster.operators.splits import sample_exactly
from muster.passengers.columns import family_size, title
from muster.sources.tables import ID, LABEL, TEST, TRAIN, read_passengers, read_splits


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column in both splits: data type, counts, moments, quartiles and mode."""
    splits = read_splits(spark, data_dir)
    return union_with_origin(
        dict(zip(splits, map_concurrently(spark, profiling.profile, splits.values())))
    )


def approx_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count and mode of each training string column in a single scan."""
    train_df = TRAIN.read(spark, data_dir)
    return approximate_text_profile(train_df, columns_of_type(train_df, StringType))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of both splits."""
    splits = read_splits(spark, data_dir)
    return union_with_origin(
        {split: profiling.missing_counts(df) for split, df in splits.items()}
    )


def rows_with_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List passengers with a missing port or fare, to help choose an imputation strategy."""
    is_port_missing = col("embarked").isNull()
    is_fare_missing = col("fare").isNull()
    missing_field = (
        when(is_port_missing & is_fare_missing, "both")
        .when(is_port_missing, "embarked")
        .otherwise("fare")
    )
    return (
        read_passengers(spark, data_dir)
        .withColumn("fare", measure("fare"))
        .where(is_port_missing | is_fare_missing)
        .select(
            "split",
            ID,
            missing_field.alias("gap"),
            "pclass",
            "full_name",
            "ticket",
            "fare",
            "embarked",
        )
    )


def sample_rows(
    spark: SparkSession, data_dir: str, n: int = 3, seed: int = 123
) -> DataFrame:
    """Sample exactly `n` passengers from each split, deterministically for a given seed."""
    splits = read_splits(spark, data_dir)
    sampled_df = union_with_origin(
        {split: sample_exactly(df, ID, n, seed) for split, df in splits.items()}
    )
    return sampled_df.select(
        "split", "draw_no", ID, "pclass", "full_name", "sex", "ticket"
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each label and category value across all passengers."""
    passengers_df = read_passengers(spark, data_dir).withColumns(
        {"family_size": family_size(), "title": title()}
    )
    features = [LABEL, "pclass", "sex", "embarked", "family_size", "title"]
    return profiling.value_counts(passengers_df, features)


def level_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical level and the splits it occurs in, to detect unseen levels."""
    train_df, test_df = (
        table.read(spark, data_dir).withColumn("title", title())
        for table in (TRAIN, TEST)
    )
    features = ["pclass", "sex", "sibsp", "parch", "embarked", "cabin", "title"]
    return profiling.level_inventory(train_df, test_df, features)


def median_age_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise age by sex and class, with an overall row labelled sex 'all' and class 0."""
    passengers_df = read_passengers(spark, data_dir)
    overall_df = profiling.summarise_column(passengers_df, "age").selectExpr(
        "'all' AS sex", "0 AS pclass", "*"
    )
    return profiling.summarise_column(
        passengers_df, "age", by=["sex", "pclass"]
    ).unionByName(overall_df)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each split's numeric correlation matrix from pairwise-complete rows."""
    return union_with_origin(
        {
            split: correlation.correlation_matrix(df, numeric_columns(df, [ID]))
            for split, df in read_splits(spark, data_dir).items()
        }
    )


def age_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric columns by correlation with age, to choose grouping keys for age imputation."""
    passengers_df = read_passengers(spark, data_dir)
    ranked_df = correlation.correlations_with(
        passengers_df, numeric_columns(passengers_df, [ID]), "age"
    )
    return ranked_df.select(col("feature_b").alias("feature"), "correlation", "place")
