"""Streaming jobs that keep tables up to date despite late, duplicate or corrected input.

Late data is always accepted, so these streams do not set a watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from muster.passengers.columns import is_woman_or_boy
from muster.sources.manifests import LINE_KEY, accepted, parse_lines, rejected
from muster.sources.tables import ID, LABEL, MANIFEST_LINES, TRAIN
from muster.stages.target_encoding import damped_rate
from muster.streaming.stores import UpsertTable, process_available
from muster.workspace import resolve_output_dir


def stream_manifest_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each passenger's most recently exported valid line into the `passengers` table.

    Records are ordered by export time rather than arrival time, so an older file that arrives
    late cannot overwrite a correction. Invalid lines are written to `quarantine`.
    """
    job_dir = resolve_output_dir(spark, "stream_manifest_upsert", output_dir)
    lines_df = parse_lines(MANIFEST_LINES.stream(spark, data_dir, files_per_batch))
    passengers = UpsertTable(
        f"{job_dir}/passengers",
        accepted(lines_df).schema,
        [ID],
        version=["exported_at", *LINE_KEY],
    )
    quarantine = UpsertTable(
        f"{job_dir}/quarantine", rejected(lines_df).schema, LINE_KEY
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            passengers.upsert(accepted(batch_df), batch_id)
            quarantine.upsert(rejected(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    process_available(lines_df, upsert_batch, f"{job_dir}/progress")
    return passengers.read(spark).select(*TRAIN.schema.names, "file_name")


def stream_group_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert survival counts for tickets with two or more passengers into the `tickets` table."""
    job_dir = resolve_output_dir(spark, "stream_group_statistics", output_dir)
    counts_df = (
        TRAIN.stream(spark, data_dir, files_per_batch)
        .withColumn("in_cohort", is_woman_or_boy())
        .groupBy("ticket")
        .agg(
            count("*").alias("n_passengers"),
            F.sum(LABEL).alias("n_survived"),
            F.sum("in_cohort").alias("n_cohort"),
            F.sum(col("in_cohort") * col(LABEL)).alias("n_cohort_survived"),
        )
        .where(col("n_passengers") > 1)
        .withColumn("ticket_rate", damped_rate(col("n_survived"), col("n_passengers")))
    )
    tickets = UpsertTable(f"{job_dir}/tickets", counts_df.schema, ["ticket"])
    process_available(counts_df, tickets.upsert, f"{job_dir}/progress")
    return tickets.read(spark)
