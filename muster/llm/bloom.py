"""Blocked Bloom filters (Putze, Sanders and Singler, 2007) implemented with Spark SQL functions.

A size-bounded filter is broadcast, so most rows are ruled out without a shuffle. Only candidate
matches are shuffled, for an exact join that removes the false positives.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from muster.functions.sqltext import quoted_col
from muster.llm.frames import bucket, unique_column_name
from muster.operators.joins import Lookup, broadcast_limit
from muster.workspace import materialise

MAX_FILTER_BYTES = 64 << 20

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
_BYTES_PER_ID = 16


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A table of 512-bit blocks. Each key sets one bit in each of the eight words of one block."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls,
        keys_df: DataFrame,
        bits_per_key: int = 16,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> Self:
        """Build a filter from a single-column DataFrame of distinct keys.

        The size is capped at `max_bytes`. At the cap, more keys raise the false positive rate.
        """
        key = quoted_col(keys_df.columns[0])
        required_blocks = math.ceil(keys_df.count() * bits_per_key / (8 * _BLOCK_BYTES))
        n_blocks = max(1, min(required_blocks, max_bytes // _BLOCK_BYTES))
        words = array(*[bit_or(mask) for mask in _bit_masks(xxhash64(key))])
        blocks_df = keys_df.groupBy(bucket(n_blocks, xxhash64(key))).agg(words)
        return cls(materialise(blocks_df.toDF("block", "words")), n_blocks)

    def probe(self, df: DataFrame, key_col: str, output_col: str) -> DataFrame:
        """Add a boolean column for whether the filter might contain each key (false for null)."""
        hash_col, block_col, words_col = (
            unique_column_name(df, name) for name in ("_hash", "_block", "_words")
        )
        joined_df = df.withColumn(hash_col, xxhash64(key_col)).join(
            broadcast(self.blocks.toDF(block_col, words_col)),
            bucket(self.n_blocks, hash_col) == col(block_col),
            "left",
        )
        bit_checks = [
            col(words_col)[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bit_masks(col(hash_col)))
        ]
        might_contain = reduce(
            and_, bit_checks, col(key_col).isNotNull() & col(words_col).isNotNull()
        )
        return joined_df.withColumn(output_col, might_contain).drop(
            hash_col, block_col, words_col
        )


def _bit_masks(key_hash: Column) -> list[Column]:
    """Return a single-bit mask for each word of a block, each selected by six bits of the hash."""
    positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_WORDS_PER_BLOCK)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    ]


def filter_by_id(docs: DataFrame, ids_df: DataFrame, *, keep: bool) -> DataFrame:
    """Keep or drop the rows whose `doc_id` is in `ids_df`, shuffling only candidate matches.

    The ids are materialised and counted. They are broadcast directly if they fit within the
    broadcast limit, and as a Bloom filter otherwise.
    """
    id_col = unique_column_name(docs, "_listed")
    hit_col = unique_column_name(docs, "_hit")
    id_type = docs.schema["doc_id"].dataType
    distinct_ids = materialise(
        ids_df.select(col("doc_id").cast(id_type).alias(id_col)).distinct()
    )
    join_condition = col("doc_id") == col(id_col)
    if distinct_ids.count() * _BYTES_PER_ID <= broadcast_limit(docs.sparkSession):
        return docs.join(
            broadcast(distinct_ids),
            join_condition,
            "left_semi" if keep else "left_anti",
        )
    probed_df = BlockedBloomFilter.build(distinct_ids).probe(docs, "doc_id", hit_col)
    # The optimiser would push a semi or anti join below the Bloom filter and shuffle every row.
    joined_df = probed_df.where(hit_col).join(
        distinct_ids.hint("shuffle_hash"), join_condition, "inner" if keep else "left"
    )
    if keep:
        return joined_df.drop(id_col, hit_col)
    false_positives = joined_df.where(col(id_col).isNull()).drop(id_col)
    return probed_df.where(~col(hit_col)).union(false_positives).drop(hit_col)


def bloom_inner_join(lookup: Lookup, df: DataFrame) -> DataFrame:
    """Inner-join `df` with the lookup, shuffling only candidate matches."""
    if lookup.n_bytes > broadcast_limit(df.sparkSession):
        key_col = lookup.keys[0]
        hit_col = unique_column_name(df, "_hit")
        bloom = BlockedBloomFilter.build(lookup.table.select(key_col))
        df = bloom.probe(df, key_col, hit_col).where(hit_col).drop(hit_col)
    return lookup.attach(df, "doc_id").dropna(subset=lookup.values)


def filter_duplicate_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return the rows whose key occurs more than once. Handles heavily skewed keys."""
    duplicate_keys = Lookup.aggregate(
        df, [key_col], lit(True).alias("_shared"), min_rows=2
    )
    return bloom_inner_join(duplicate_keys, df).drop("_shared")
