"""Feature drift detection between the training and test sets."""

from pyspark.sql import DataFrame, SparkSession

from muster.operators.drift import population_stability
from muster.sources.tables import read_splits


def split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each raw feature between train and test.

    As a rule of thumb, a PSI below 0.1 is negligible and one above 0.25 calls for retraining.
    """
    train_df, test_df = read_splits(spark, data_dir).values()
    categorical_cols = ["pclass", "sex", "sibsp", "parch", "embarked"]
    return population_stability(train_df, test_df, categorical_cols, ["age", "fare"])
