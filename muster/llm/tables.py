"""Schemas and readers for the corpus tables in a data directory."""

import math

from pyspark.sql import DataFrame, SparkSession

from muster.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>, label int")
PAGES = Table("pages", "page_id bigint, url string, html string")

_BYTES_PER_TASK = 2 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning a table too small for its scan to use all cores."""
    docs = DOCUMENTS.read(spark, data_dir)
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    n_tasks = math.ceil(n_bytes / _BYTES_PER_TASK)
    if not 1 < n_tasks <= 2 * n_cores:
        return docs
    return docs.repartition(min(n_tasks, n_cores), "doc_id").sortWithinPartitions(
        "doc_id"
    )
