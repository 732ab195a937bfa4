"""Where jobs keep intermediate results: the shared folder named by `spark.checkpoint.dir`."""

import logging
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="muster-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def use_all_cores(df: DataFrame) -> DataFrame:
    """Repartition a stored table across all cores ahead of expensive per-row work.

    Only applies when there are at most half as many partitions as cores. Large tables already
    have enough partitions, so only small ones are shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        materialise(df.repartition(n_cores))
        if 2 * df.rdd.getNumPartitions() <= n_cores
        else df
    )


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> str:
    """Return `output_dir` if given, otherwise a unique path for the job in the shared directory."""
    path = (
        output_dir
        or f"{get_shared_dir(spark).rstrip('/')}/muster/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, path)
    return path.rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists. Works on any file system that Spark can read."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file rather than a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def write_once(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Write the directory `path` using `write_fn`, unless it already exists.

    Output goes to a staging directory that is renamed on success, so a partial write is never
    mistaken for a complete one.
    """
    if exists(spark, path):
        return
    # Spark's readers skip names that start with an underscore.
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_fn(staging_path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.rename(_resolve_hadoop_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"Could not rename {staging_path} to {path}.")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
