"""Validation and ingestion of raw passenger manifest files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from muster.sources.manifests import (
    distinct_lines,
    infer_column_types,
    ingest,
    parse_lines,
)
from muster.sources.tables import MANIFEST_LINES
from muster.workspace import resolve_output_dir


def manifest_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid lines into the training and test tables and quarantine invalid ones.

    Returns one typed row per stored line. Reruns into the same directory append only new lines.
    """
    job_dir = resolve_output_dir(spark, "manifest_ingest", output_dir)
    return ingest(MANIFEST_LINES.read(spark, data_dir), job_dir)


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and first line number for each file and validation status."""
    return (
        parse_lines(distinct_lines(MANIFEST_LINES.read(spark, data_dir)))
        .groupBy("file_name", "verdict")
        .agg(count("*").alias("n_lines"), F.min("line_no").alias("first_line_no"))
    )


def manifest_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, to detect non-numeric values in numeric columns."""
    return infer_column_types(MANIFEST_LINES.read(spark, data_dir))
