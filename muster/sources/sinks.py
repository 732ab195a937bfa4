"""Writers for tables, reports and prediction files. Existing data is never overwritten."""

import logging
from datetime import datetime
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from muster.concurrency import map_concurrently
from muster.operators.reshape import filter_by_origin, union_with_origin
from muster.sources.tables import ID, LABEL
from muster.workspace import exists

log = logging.getLogger(__name__)

# CSV header and timestamped file name format for prediction files.
PREDICTION_HEADER = ("PassengerId", "Survived")
SUBMISSION_NAME = "submit_%Y%m%d_%H%M.csv"

_MAX_LOGGED_ROWS = 40


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_splits(passengers_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the `train` and `test` tables, dropping the label from `test`; return their union."""

    def write_split(split: str) -> DataFrame:
        split_df = filter_by_origin(passengers_df, split)
        return write_table(
            split_df if split == "train" else split_df.drop(LABEL),
            f"{output_dir}/{split}",
        )

    splits = ["train", "test"]
    return union_with_origin(
        dict(
            zip(
                splits,
                map_concurrently(passengers_df.sparkSession, write_split, splits),
            )
        )
    )


def write_report(report_df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a small table to `reports/<name>`, log a preview and return the table."""
    stored_df = write_table(report_df, f"{output_dir}/reports/{name}")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s\n%s",
            name,
            stored_df.limit(_MAX_LOGGED_ROWS).toPandas().to_string(index=False),
        )
    return stored_df


def append_table(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a Parquet table, creating it if needed, and return the full table."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_predictions(df: DataFrame, prediction_col: str, path: str) -> DataFrame:
    """Write IDs and predictions as a directory of CSV files with headers, and read them back.

    Predictions are much smaller than their source rows, so partitions are rebalanced to avoid
    small files. A small table produces a single part file, sorted by ID.
    """
    predictions_df = (
        df.select(ID, col(prediction_col).cast("int"))
        .hint("rebalance")
        .sortWithinPartitions(ID)
    )
    predictions_df.toDF(*PREDICTION_HEADER).write.csv(path, header=True)
    schema_ddl = "{} bigint, {} int".format(*PREDICTION_HEADER)
    return df.sparkSession.read.csv(path, schema_ddl, header=True).toDF(
        ID, prediction_col
    )


def submission_path(output_dir: str, now: datetime | None = None) -> str:
    """Return the prediction file path, timestamped to the minute."""
    return f"{output_dir}/{(now or datetime.now()).strftime(SUBMISSION_NAME)}"


def find_available_path(spark: SparkSession, path: str) -> str:
    """Return `path` or, if it exists, the first unused `run_<n>/<name>` beside it, from n = 2."""
    parent_dir, _, name = path.rpartition("/")
    candidates = chain([path], (f"{parent_dir}/run_{n}/{name}" for n in count(2)))
    return next(candidate for candidate in candidates if not exists(spark, candidate))
