"""Streaming sinks: append-only Parquet output and upserts by key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from muster.workspace import exists, list_dir, write_once

_BATCH_COLUMN = "batch_no"

# Streams keep one state row per key indefinitely, so use RocksDB to keep state off the JVM heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_available(stream: DataFrame, path: str, checkpoint_dir: str) -> DataFrame:
    """Append all available rows to a Parquet table exactly once and return the full table."""
    _run_until_complete(
        stream.writeStream.format("parquet").option("path", path), checkpoint_dir
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def process_available(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint_dir: str
) -> None:
    """Call `handler` with the new or updated rows and batch ID of each available micro-batch.

    Uses the RocksDB state store unless the session configures another provider.
    """
    conf = stream.sparkSession.conf
    unset_keys = [key for key in _STATE_STORE_CONFIG if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_STORE_CONFIG[key])
        _run_until_complete(
            stream.writeStream.outputMode("update").foreachBatch(handler),
            checkpoint_dir,
        )
    finally:
        for key in unset_keys:
            conf.unset(key)


def _run_until_complete(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read Parquet table with one current row per key, partitioned by batch ID.

    The row with the highest `version` columns is current, with ties going to the latest batch.
    Each batch writes only its own keys, except that a full snapshot is written every
    `snapshot_every` batches. Reads start at the latest snapshot, so older partitions can be
    deleted at any time.
    """

    path: str
    schema: StructType
    keys: Sequence[str]
    version: Sequence[str] = ()
    snapshot_every: int = 50

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the next micro-batch. Idempotent if the batch is replayed after a failure."""
        spark = batch_df.sparkSession
        partition_path = f"{self.path}/{_BATCH_COLUMN}={batch_id}"
        if exists(spark, partition_path):
            # Spark only commits streaming state once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        updates_df = batch_df.select(*self.schema.names).withColumn(
            _BATCH_COLUMN, lit(batch_id)
        )
        if batch_id and batch_id % self.snapshot_every == 0:
            updates_df = updates_df.unionByName(self._since_snapshot(spark))
        write_once(spark, partition_path, self._latest(updates_df).write.parquet)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for each key."""
        return self._latest(self._since_snapshot(spark))

    def _since_snapshot(self, spark: SparkSession) -> DataFrame:
        schema = StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        batch_ids = [
            int(name.removeprefix(f"{_BATCH_COLUMN}="))
            for name in list_dir(spark, self.path)
            if name.startswith(_BATCH_COLUMN)
        ]
        if not batch_ids:
            return spark.createDataFrame([], schema)
        snapshot_id = max(batch_ids) - max(batch_ids) % self.snapshot_every
        paths = [
            f"{self.path}/{_BATCH_COLUMN}={n}" for n in batch_ids if n >= snapshot_id
        ]
        return spark.read.schema(schema).option("basePath", self.path).parquet(*paths)

    def _latest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in self.schema.names if name not in self.keys]
        latest = max_by(
            struct(*value_cols), struct(*self.version, _BATCH_COLUMN)
        ).alias("_latest")
        latest_df = df.groupBy(*self.keys).agg(latest).select(*self.keys, "_latest.*")
        return latest_df.select(*self.schema.names)
