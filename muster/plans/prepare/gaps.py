"""Missing value imputation."""

from pyspark.sql import DataFrame, SparkSession

from muster.functions.missing import measure
from muster.operators.profiling import missing_counts
from muster.operators.reshape import filter_by_origin, union_with_origin
from muster.passengers.models import DEFAULT_TREES
from muster.passengers.recipes import (
    age_by_forest_imputer,
    fare_imputer,
    pooled_cleaning_stages,
)
from muster.passengers.steps import FamilyFeatures
from muster.sources.sinks import write_report, write_splits
from muster.sources.tables import ID, LABEL, TRAIN, read_passengers
from muster.stages.imputation import NumericConstantImputer
from muster.stages.recipe import Recipe
from muster.workspace import resolve_output_dir


def fill_all_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing numeric values in the training table with -1, leaving strings unchanged."""
    return NumericConstantImputer(-1).transform(TRAIN.read(spark, data_dir))


def group_median_impute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing fares with the training median for the same class and family composition.

    The fitted imputer is saved to `model`.
    """
    model = fare_imputer().fit(TRAIN.read(spark, data_dir))
    model.save(f"{resolve_output_dir(spark, 'group_median_impute', output_dir)}/model")
    imputed_df = model.transform(read_passengers(spark, data_dir))
    return imputed_df.select("split", ID, "median_fare", "fare")


def approx_group_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing fares with approximate group medians, computed in one scan without a sort."""
    model = fare_imputer(rank_error=0.01, keep_count=True).fit(
        TRAIN.read(spark, data_dir)
    )
    passengers_df = read_passengers(spark, data_dir)
    imputed_df = model.transform(
        passengers_df.withColumn("was_missing", measure("fare").isNull())
    )
    return imputed_df.select(
        "split", ID, "was_missing", "n_known", "median_fare", "fare"
    )


def model_impute_age(
    spark: SparkSession, data_dir: str, n_trees: int = DEFAULT_TREES
) -> DataFrame:
    """Predict all ages with a random forest fit on known training ages, and impute missing ones."""
    recipe = Recipe([FamilyFeatures(), age_by_forest_imputer(n_trees)])
    passengers_df = read_passengers(spark, data_dir).withColumn(
        "was_missing", measure("age").isNull()
    )
    imputed_df = recipe.fit(TRAIN.read(spark, data_dir)).transform(passengers_df)
    return imputed_df.select("split", ID, "was_missing", "age_pred", "age")


def pooled_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute age, fare and port from train and test combined, and replace cabin with deck.

    Writes the cleaned `train` and `test` tables, and a report of missing values before and after.
    """
    output_path = resolve_output_dir(spark, "pooled_cleaning", output_dir)
    raw_df = read_passengers(spark, data_dir)
    _, imputed_df = Recipe([pooled_cleaning_stages()]).fit_transform(raw_df)
    cleaned_df = write_splits(imputed_df.drop("median_age"), output_path)
    missing_counts_df = union_with_origin(
        {
            "before": _count_missing_by_split(raw_df),
            "after": _count_missing_by_split(cleaned_df),
        },
        "stage",
    )
    write_report(missing_counts_df, output_path, "missing_values")
    return cleaned_df


def _count_missing_by_split(passengers_df: DataFrame) -> DataFrame:
    train_df = filter_by_origin(passengers_df, "train")
    test_df = filter_by_origin(passengers_df, "test").drop(LABEL)
    return union_with_origin(
        {"train": missing_counts(train_df), "test": missing_counts(test_df)}
    )
