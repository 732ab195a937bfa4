"""Distribution analysis for age and fare."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, explode, when

from muster.functions.missing import measure
from muster.operators.distributions import histogram, kernel_density
from muster.passengers.recipes import (
    POOLED_BINS,
    age_by_group_imputer,
    solo_fare_imputer,
)
from muster.sources.tables import LABEL, TRAIN, read_passengers
from muster.stages.binning import EqualFrequencyBinner, QuantileBinner
from muster.stages.recipe import Recipe, Stage
from muster.workspace import resolve_output_dir

_CONTINUOUS_COLUMNS = ["age", "fare"]


def histogram_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of age and fare with 50 equal-width bins, grouped by survival outcome."""
    return histogram(TRAIN.read(spark, data_dir), _CONTINUOUS_COLUMNS, by=[LABEL])


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kernel density estimates of age and fare for each outcome and each split."""
    outcome = when(col(LABEL) == 0, "died").when(col(LABEL) == 1, "survived")
    populations_df = (
        read_passengers(spark, data_dir)
        .withColumn("population", explode(array("split", outcome)))
        .dropna(subset=["population"])
    )
    return kernel_density(populations_df, _CONTINUOUS_COLUMNS, by=["population"])


def imputed_age_bin_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes per age decile after imputation, showing where imputed ages concentrate."""
    return _count_outcomes_per_bin(
        read_passengers(spark, data_dir), "age", age_by_group_imputer()
    )


def fare_bin_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outcomes in the 13 fare bins after imputation, showing how survival varies by fare."""
    return _count_outcomes_per_bin(
        read_passengers(spark, data_dir), "fare", solo_fare_imputer()
    )


def _count_outcomes_per_bin(
    passengers_df: DataFrame, col_name: str, imputer: Stage
) -> DataFrame:
    """Impute and bin a column as the forest ensemble does, then count rows and outcomes per bin."""
    pipeline = Recipe(
        [
            imputer,
            EqualFrequencyBinner({col_name: POOLED_BINS[col_name]}, with_edges=True),
        ]
    )
    _, binned_df = pipeline.fit_transform(
        passengers_df.withColumn("filled", measure(col_name).isNull())
    )
    return (
        binned_df.dropna(subset=[col_name])
        .withColumnsRenamed(
            {f"{col_name}_lower": "lower_edge", f"{col_name}_upper": "upper_edge"}
        )
        .groupBy(f"{col_name}_bin", "lower_edge", "upper_edge")
        .agg(
            count("*").alias("n_rows"),
            count_if("filled").alias("n_filled"),
            count_if(col(LABEL) == 0).alias("n_died"),
            count_if(col(LABEL) == 1).alias("n_survived"),
        )
    )


def approx_quantile_bins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute approximate age and fare deciles in one scan and count the passengers per bin.

    Saves the bin edges to `model`.
    """
    train_df = TRAIN.read(spark, data_dir)
    binner_model = QuantileBinner(
        _CONTINUOUS_COLUMNS, rank_error=0.001, keep_equal_cuts=True
    ).fit(train_df)
    binner_model.save(
        f"{resolve_output_dir(spark, 'approx_quantile_bins', output_dir)}/model"
    )
    return binner_model.occupancy(train_df)
