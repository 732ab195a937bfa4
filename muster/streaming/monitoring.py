"""Prediction accuracy monitoring with late-arriving labels."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    lit,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from muster.functions.missing import measure
from muster.operators.joins import broadcast_if_small, join_on
from muster.operators.reshape import union_all
from muster.passengers.labels import REGISTER_KEY
from muster.passengers.models import baseline_rules
from muster.sources.sinks import write_table
from muster.sources.tables import LABEL, REGISTER, TEST
from muster.streaming.stores import UpsertTable, process_available
from muster.workspace import materialise, resolve_output_dir, write_once

PASSENGERS_PER_BUCKET = 100_000
MAX_BUCKETS = 65_536

_SEGMENT_KEYS = ["sex", "pclass"]
_COUNT_COLUMNS = ["n_passengers", "n_labelled", "n_correct"]


def stream_late_label_accuracy(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track the accuracy of the sex-only baseline by sex and class as labels arrive.

    A conflicting outcome retracts the earlier label. The first run writes passenger counts by name
    and age, partitioned by hash bucket. Each micro-batch then reads only the buckets of keys whose
    label changed, and applies the deltas to the stored `accuracy` report.
    """
    output_path = resolve_output_dir(spark, "stream_late_label_accuracy", output_dir)
    test_df = TEST.read(spark, data_dir).withColumn("age", measure("age"))
    predictions_df = baseline_rules()["sex_only"].transform(test_df)
    counts = predictions_df.groupBy(*REGISTER_KEY, *_SEGMENT_KEYS, "prediction").agg(
        count("*").alias("n")
    )
    write_once(
        spark, f"{output_path}/passengers", partial(_write_passenger_counts, counts)
    )
    initial_report_df = spark.read.parquet(f"{output_path}/passengers/totals")
    bucket_expr = _hash_bucket(initial_report_df)
    reader = spark.read.schema(counts.withColumn("bucket", bucket_expr).schema)
    bucketed_df = reader.parquet(f"{output_path}/passengers/counts")
    report_table = UpsertTable(
        f"{output_path}/accuracy", initial_report_df.schema, _SEGMENT_KEYS
    )

    def read_current_report() -> DataFrame:
        stored_df = report_table.read(spark)
        return initial_report_df if stored_df.isEmpty() else stored_df

    def update_report(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = materialise(batch_df)
        changed_buckets = [
            row[0] for row in changes_df.select(bucket_expr).distinct().collect()
        ]
        pruned_df = bucketed_df.where(col("bucket").isin(changed_buckets))
        deltas_df = join_on(
            pruned_df, broadcast_if_small(changes_df), REGISTER_KEY
        ).selectExpr(
            *_SEGMENT_KEYS,
            "n * (int(after IS NOT NULL) - int(before IS NOT NULL)) AS n_labelled",
            "n * (int(after <=> prediction) - int(before <=> prediction)) AS n_correct",
        )
        report_table.upsert(
            _aggregate_accuracy(union_all([read_current_report(), deltas_df])), batch_id
        )

    register_stream = REGISTER.stream(spark, data_dir, files_per_batch)
    process_available(
        _compute_label_changes(register_stream),
        update_report,
        f"{output_path}/progress",
    )
    return read_current_report()


def _compute_label_changes(register_stream: DataFrame) -> DataFrame:
    """Return the label `before` and `after` each batch for (name, age) keys whose label changed.

    The state stores each outcome's first arrival time. This is the batch timestamp, which Spark
    checkpoints and reuses on retry. The system clock must not move backwards between batches.
    """
    outcomes_df = register_stream.where(
        col("full_name").isNotNull() & col(LABEL).isNotNull()
    )
    first_seen_exprs = [
        f"min(if({LABEL} = {n}, batch_time, NULL)) AS first_{n}" for n in (0, 1)
    ]

    def build_label_sql(comparison: str) -> str:
        died, survived = (f"((first_{n} {comparison} latest) IS TRUE)" for n in (0, 1))
        return f"if({died} <> {survived}, int({survived}), NULL)"

    return (
        outcomes_df.withColumns(
            {"age": measure("age"), "batch_time": current_timestamp()}
        )
        .groupBy(*REGISTER_KEY)
        .agg(F.max("batch_time").alias("latest"), *map(expr, first_seen_exprs))
        .selectExpr(
            *REGISTER_KEY,
            f"{build_label_sql('<')} AS before",
            f"{build_label_sql('<=')} AS after",
        )
        .where("NOT before <=> after")
    )


def _write_passenger_counts(counts: DataFrame, path: str) -> None:
    initial_counts_df = counts.selectExpr(*_SEGMENT_KEYS, "n", "0L", "0L").toDF(
        *_SEGMENT_KEYS, *_COUNT_COLUMNS
    )
    totals_df = write_table(_aggregate_accuracy(initial_counts_df), f"{path}/totals")
    bucketed_df = counts.withColumn("bucket", _hash_bucket(totals_df)).repartition(
        "bucket"
    )
    bucketed_df.write.partitionBy("bucket").parquet(f"{path}/counts")


def _hash_bucket(totals_df: DataFrame) -> Column:
    n_passengers = totals_df.agg(zeroifnull(F.sum("n_passengers"))).first()[0]
    n_buckets = min(n_passengers // PASSENGERS_PER_BUCKET + 1, MAX_BUCKETS)
    return pmod(xxhash64(*REGISTER_KEY), lit(n_buckets)).cast("int")


def _aggregate_accuracy(counts: DataFrame) -> DataFrame:
    totals_df = counts.groupBy(*_SEGMENT_KEYS).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    return totals_df.withColumn("accuracy", try_divide("n_correct", "n_labelled"))
