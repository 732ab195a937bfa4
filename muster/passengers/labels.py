"""Ground-truth labels for test passengers, from a register keyed only by name and age."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from muster.operators.matching import attach_labels, aggregate_labels
from muster.sources.tables import ID, LABEL, REGISTER, TEST, TRAIN

log = logging.getLogger(__name__)

REGISTER_KEY = ["full_name", "age"]


def aggregate_register(register_df: DataFrame) -> DataFrame:
    """Aggregate labels by name and age. Rows with a null name are unmatchable and are dropped."""
    return aggregate_labels(
        register_df.dropna(subset=["full_name"]), REGISTER_KEY, LABEL
    )


def match_register(passengers_df: DataFrame, label_counts_df: DataFrame) -> DataFrame:
    """Add the label, `n_matches` and `match_status` from the aggregated register."""
    return attach_labels(passengers_df, label_counts_df, REGISTER_KEY, LABEL, ID)


def with_true_labels(
    test_df: DataFrame, data_dir: str, *, optional: bool = False
) -> DataFrame:
    """Add the label from the register in `data_dir`, or null where it cannot be resolved.

    A missing register raises an error unless `optional` is set, in which case a warning is
    logged and all labels are null.
    """
    spark = test_df.sparkSession
    if optional and REGISTER.find(spark, data_dir) is None:
        log.warning(
            "%s has no %s, so test accuracy is unknown.", data_dir, REGISTER.name
        )
        return test_df.withColumn(LABEL, lit(None).cast("int"))
    label_counts_df = aggregate_register(REGISTER.read(spark, data_dir))
    return match_register(test_df, label_counts_df).drop("n_matches", "match_status")


def read_labelled_splits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the train and test splits, with labels where available."""
    test_df = with_true_labels(TEST.read(spark, data_dir), data_dir)
    return {"train": TRAIN.read(spark, data_dir), "test": test_df}
