"""Test set labelling from the outcome register."""

from pyspark.sql import DataFrame, SparkSession

from muster.passengers.labels import match_register, aggregate_register
from muster.sources.sinks import write_table
from muster.sources.tables import ID, LABEL, REGISTER, TEST
from muster.workspace import resolve_output_dir


def label_test_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up each test passenger's label by exact name and age, and report the match status.

    Writes the test table with the added columns to `labelled_test`.
    """
    job_dir = resolve_output_dir(spark, "label_test_set", output_dir)
    register_counts = aggregate_register(REGISTER.read(spark, data_dir))
    labelled_df = match_register(TEST.read(spark, data_dir), register_counts)
    written_df = write_table(labelled_df, f"{job_dir}/labelled_test")
    return written_df.select(ID, LABEL, "n_matches", "match_status")
