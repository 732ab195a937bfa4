"""Clean and pack a text corpus for training: `python corpus_pipeline.py DATA_DIR OUTPUT_DIR`.

Each stage consumes the output of the previous one. All but the last preserve the input columns,
regardless of their names, and every stage accepts an empty table. From the second stage on, rows
with a null id are dropped and rows are deduplicated by id, keeping the one with the maximum text
value.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from muster.llm.decontamination import remove_contaminated
from muster.llm.frames import unique_column_name
from muster.llm.jobs import (
    DECISION_THRESHOLD,
    QUOTATION_WORDS,
    fit_quality,
    pack,
    with_checksums,
)
from muster.llm.line_dedup import remove_repeated_lines
from muster.llm.near_dedup import remove_near_duplicates
from muster.llm.tables import BENCHMARK, read_documents
from muster.session import build_session
from muster.workspace import resolve_output_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap, where executor memory is limited.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(_BATCH_BYTES, spark.conf.get(_BATCH_BYTES, "8m"))
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank ones."""
    score_col = unique_column_name(docs, "score")
    scored_df = fit_quality(spark, sf_dir, docs).transform(docs, score_col)
    return scored_df.where(col(score_col) >= DECISION_THRESHOLD).drop(score_col)


@_with_arrow_batch_limit
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update `n_chars` and drop documents that become blank as a result.

    Documents with no removed lines are unchanged, even if their text is null or blank.
    """
    removed_col = unique_column_name(docs, "removed_lines")
    is_unchanged = size(removed_col) == 0
    cleaned_df = remove_repeated_lines(docs, output=removed_col, drop_emptied=True)
    if "n_chars" in docs.columns:
        n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
        cleaned_df = cleaned_df.withColumn("n_chars", n_chars)
    return cleaned_df.drop(removed_col)


@_with_arrow_batch_limit
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate cluster. Null text is treated as empty."""
    return remove_near_duplicates(docs)


@_with_arrow_batch_limit
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain half of a benchmark item or quote it. Null texts are kept."""
    return remove_contaminated(
        docs, BENCHMARK.read(spark, sf_dir), long_tile=QUOTATION_WORDS
    )


@_with_arrow_batch_limit
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document token ids into sequence segments. Null text yields a single end token."""
    return with_checksums(pack(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed sequence segments.

    Each stage's output is written as Parquet under the stage name and read back for the next stage.
    Outputs go under `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
    """
    base_dir = resolve_output_dir(spark, "corpus_pipeline", output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it for training."
    )
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="new folder for each stage's result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
