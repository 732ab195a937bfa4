"""Pack tokenized documents into training sequences with Harmonic bin packing (Lee and Lee, 1985).

A piece longer than `1 / (k + 1)` and at most `1 / k` of the capacity belongs to size class `k`, and
a sequence holds exactly `k` pieces of that class. Pieces are classified independently, so each
task packs its own partition in a single pass, with no shuffle or collect.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from muster.llm.frames import broadcast_model, select_id_and_text, deduplicate_by_id
from muster.llm.tokenizing import TextEncoder

_ID_BYTES = 4
_PIECES_PER_BATCH = 2000
_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(_INT_COLUMNS, pa.int64()) | {"ids": pa.binary()}
)


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    capacity: int = 2048,
    min_fill: float = 0.98,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and pack the resulting pieces into sequences.

    If a piece would fill its size class's sequences to less than `min_fill`, it is split at the
    next smaller class size and the remainder is packed the same way. This keeps padding near
    `1 - min_fill`. A `min_fill` of 0 gives standard Harmonic packing, which splits only documents
    longer than `capacity` and a task's leftover pieces.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`,
    `sequence_id`, `offset` within that sequence, and the token `ids` as little-endian uint32.
    Sequence ids are unique but not consecutive. Packing depends on the input partitioning but not
    on row order within a partition, so task retries produce the same sequences. A null or empty
    text yields only `end_id`. Rows with a null id are dropped, duplicate ids are deduplicated by
    keeping the maximum text, and other columns are ignored.
    """
    if capacity < 1 or not 0 <= min_fill <= 1:
        raise ValueError("capacity must be positive and min_fill between 0 and 1.")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)
    end_bytes = end_id.to_bytes(_ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        documents = (
            Piece(
                doc_id,
                0,
                len(ids) + 1,
                ids.astype("<u4", copy=False).tobytes() + end_bytes,
            )
            for batch in itertools.chain([first_batch], batches)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                broadcast_encoder.value.encode(batch["text"]),
            )
        )
        first_sequence_id = first_batch["partition"][0].as_py() << 32
        rows = _rows(
            harmonic_bin_pack(documents, capacity, min_fill), first_sequence_id
        )
        while batch_rows := list(itertools.islice(rows, _PIECES_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), schema=_PIECES_SCHEMA
            )

    corpus = deduplicate_by_id(select_id_and_text(docs)).sortWithinPartitions("doc_id")
    # Unlike the task's partition index, this column stays distinct after a downstream coalesce.
    with_partition_id = corpus.withColumn("partition", spark_partition_id())
    return with_partition_id.mapInArrow(
        pack_partition, from_arrow_schema(_PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of `pack_documents` into one row per sequence for a training data loader.

    Returns `sequence_id`, the token `ids` padded to `capacity`, and the ordered `doc_ids` and
    `lengths` of the pieces, from which attention masks and position ids can be derived.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    padding = lit(np.full(capacity, pad_id, "<u4").tobytes())
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            substring(concat(concatenated_ids, padding), 1, capacity * _ID_BYTES).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at token offset `start`."""

    doc_id: int
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, length: int) -> Self:
        """Return the slice of `length` tokens at offset `start` within this piece."""
        ids = self.ids[start * _ID_BYTES : (start + length) * _ID_BYTES]
        return Piece(self.doc_id, self.start + start, self.doc_tokens, ids)


def harmonic_bin_pack(
    documents: Iterator[Piece], capacity: int, min_fill: float
) -> Iterator[list]:
    """Yield sequences of pieces, keeping one open bin per size class `k` until it has `k` pieces."""
    open_bins = defaultdict(list)
    for document in documents:
        start = 0
        for length in _split_into_piece_lengths(document.length, capacity, min_fill):
            k = capacity // length
            open_bins[k].append(document.part(start, length))
            start += length
            if len(open_bins[k]) == k:
                yield open_bins.pop(k)
    yield from _merge_partial_bins(
        [piece for k in sorted(open_bins) for piece in open_bins[k]], capacity
    )


def _split_into_piece_lengths(
    remaining: int, capacity: int, min_fill: float
) -> Iterator[int]:
    while remaining:
        k = capacity // remaining
        fits = k and (
            k * remaining >= min_fill * capacity or remaining == capacity // k
        )
        length = remaining if fits else capacity // (k + 1)
        yield length
        remaining -= length


def _merge_partial_bins(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Merge partial bins so a task emits at most one short sequence instead of one per size class."""
    sequence, free_space = [], capacity
    for piece in pieces:
        if piece.length >= free_space:
            yield [*sequence, piece.part(0, free_space)]
            piece = piece.part(free_space, piece.length - free_space)
            sequence = []
            free_space = capacity
        if piece.length:
            sequence.append(piece)
            free_space -= piece.length
    if sequence:
        yield sequence


def _rows(sequences: Iterator[list[Piece]], first_sequence_id: int) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_sequence_id):
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            length = len(ids) // _ID_BYTES
            yield doc_id, start, length, doc_tokens, sequence_id, offset, ids
            offset += length
