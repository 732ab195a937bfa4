"""Summary statistics for the feature matrix."""

from pyspark.sql import DataFrame, SparkSession

from muster.operators.correlation import strongest_correlations
from muster.operators.sketches import approximate_quartiles
from muster.sources.tables import FEATURE_MATRIX, LABEL, MATRIX_FEATURES


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's count, min, max and approximate quartiles in a single scan."""
    return approximate_quartiles(FEATURE_MATRIX.read(spark, data_dir), MATRIX_FEATURES)


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank column pairs with a correlation stronger than 0.1, to identify redundant features."""
    return strongest_correlations(
        FEATURE_MATRIX.read(spark, data_dir), [*MATRIX_FEATURES, LABEL]
    )
