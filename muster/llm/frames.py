"""DataFrame utilities shared by the corpus operators."""

import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from muster.llm.text import clean_text

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable cleanup of each step's shuffle files once its result is materialised.

    Peak disk usage of a multi-step job is then that of its largest step, not the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model with its code, so executors don't need the library installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket(n_buckets: Column | int, *cols: Column | str) -> Column:
    """Hash `cols` to a uniformly distributed bucket id in [0, `n_buckets`)."""
    return pmod(xxhash64(*cols), lit(n_buckets)).cast("int")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the maximum `content_col` for each id.

    Only the ids are shuffled unless there are duplicates.
    """
    non_null_df = df.where(col(id_col).isNotNull())
    if (
        non_null_df.groupBy(col(id_col).alias("id"))
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return non_null_df
    row = struct("*")
    max_row = max_by(row, struct(content_col, to_json(row))).alias("row")
    return non_null_df.groupBy(id_col).agg(max_row).select("row.*")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` cast to bigint and the cleaned `text`."""
    return docs.select(col("doc_id").cast("long"), clean_text("text").alias("text"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Salt and hash-join `df` to a lookup table with unique keys that is too large to broadcast.

    The salt is a hash of `salt_cols`, which spreads skewed keys across all partitions. A lookup row
    is replicated only for the salt values that occur with its key, so a rare key is copied once.
    """
    salt_col = unique_column_name(df, "_salt")
    salted_df = df.withColumn(
        salt_col, bucket(4 * get_shuffle_partitions(df.sparkSession), *salt_cols)
    )
    salted_keys = salted_df.select(*keys, salt_col).distinct()
    replicated_df = lookup_df.join(salted_keys.hint("shuffle_hash"), list(keys))
    return salted_df.join(
        replicated_df.hint("shuffle_hash"), [*keys, salt_col], how
    ).drop(salt_col)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return distinct pairs of `text` and binary `label` from at most `max_rows` labelled documents.

    Sampling is by id hash, so the result does not depend on partitioning or row order.
    Labels other than 0 and 1, including null, are ignored.
    """
    non_null_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    sampled_labels = (
        _prefilter_by_id_hash(non_null_labels.where(col("label").isin(0, 1)), max_rows)
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    labelled_docs = select_id_and_text(docs).join(broadcast(sampled_labels), "doc_id")
    unique_docs = labelled_docs.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    return unique_docs.select("text", "label").distinct()


def _prefilter_by_id_hash(df: DataFrame, n_ids: int) -> DataFrame:
    """Keep the rows with the lowest id hashes, oversampling to about twice `n_ids` for safety.

    Without this filter, every partition would send its local top N to the single task that applies
    the global limit.
    """
    n_distinct = df.agg(approx_count_distinct("doc_id")).first()[0]
    fraction = (2 * n_ids + 100) / max(n_distinct, 1)
    return df.where(xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)
