"""Vectorized tokenization and hashing of text batches, without a Python object per token."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from muster.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    expand_group_indices,
    find,
    mix_hash,
    concat_ranges,
    slice_by_weight,
)

CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_WORD_BYTE_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))


def clean_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def iter_text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, bounded in row count and size to fit in the CPU cache."""
    return slice_by_weight(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 256, max_bytes
    )


def iter_text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by applying `iter_text_slices` to their `text` column."""
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            yield batch[chunk]


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply `kernel` to chunks of cleaned text as an Arrow UDF that returns `return_type`."""

    @arrow_udf(return_type)
    def per_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    return per_text(clean_text(text))


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at each offset of `data`, including its end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span."""
    uint64_view = sliding_uint64(data)
    hashes = mix_hash(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths + 1
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        n_blocks = (lengths[long_spans] - 1) >> 3
        span_indices, block_indices = expand_group_indices(n_blocks)
        span_indices = long_spans[span_indices]
        byte_offsets = 8 * block_indices + 8
        blocks = uint64_view[starts[span_indices] + byte_offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - byte_offsets, 8)]
        hashes[long_spans] += np.add.reduceat(
            mix_hash(blocks, -byte_offsets), sizes_to_offsets(n_blocks)[:-1]
        )
    return hashes


@dataclass(frozen=True)
class TextBuffer:
    """Texts in one contiguous byte buffer: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Create a view of a string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def translate(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-entry lookup table."""
        return np.frombuffer(bytearray(self.data).translate(table), np.uint8)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def runs(self, mask: np.ndarray) -> "Tokens":
        """Return the maximal runs of bytes selected by `mask` within each text."""
        is_start, is_end = mask.copy(), mask.copy()
        is_start[1:] &= ~mask[:-1]
        is_end[:-1] &= ~mask[1:]
        inner_bounds = self.bounds[(self.bounds > 0) & (self.bounds < len(mask))]
        is_start[inner_bounds], is_end[inner_bounds - 1] = (
            mask[inner_bounds],
            mask[inner_bounds - 1],
        )
        starts = np.flatnonzero(is_start)
        lengths = np.flatnonzero(is_end) + 1 - starts
        return Tokens(self, starts, lengths, np.searchsorted(starts, self.bounds))

    def split(self) -> "Tokens":
        """Split each text on ASCII whitespace."""
        return self.runs(self.translate(_NON_SPACE_TABLE).view(bool))

    def words(self) -> "Tokens":
        """Return the runs of letters, digits and combining marks, in any script."""
        is_word_byte = self.translate(_WORD_BYTE_TABLE).view(bool)
        lead_offsets = np.flatnonzero(self.data >= 0xC0)
        widths = (
            2 + (self.data[lead_offsets] >= 0xE0) + (self.data[lead_offsets] >= 0xF0)
        )
        characters = sliding_uint64(self.data)[lead_offsets] & _LOW_BYTE_MASKS[widths]
        separators = [
            code
            for code in np.unique(characters).tolist()
            if not _is_word_character(code)
        ]
        separator_rows, _ = find(np.array(separators, np.uint64), characters)
        is_word_byte[
            concat_ranges(lead_offsets[separator_rows], widths[separator_rows])
        ] = False
        return self.runs(is_word_byte)


def _is_word_character(packed_utf8: int) -> bool:
    character = packed_utf8.to_bytes(4, "little").decode(errors="replace")[0]
    return unicodedata.category(character)[0] in "LMN"


@dataclass(frozen=True)
class Tokens:
    """Token spans in `source`. Text `i` has the tokens from `bounds[i]` up to `bounds[i + 1]`."""

    source: TextBuffer
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each token."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_spans(self.source.data, self.starts, self.lengths)


def tokenize_lowercase(texts: pa.Array) -> Tokens:
    """Lowercase each text and split it into words."""
    return TextBuffer.of(pc.utf8_lower(texts)).words()


class RollingHash:
    """Constant-time Karp-Rabin hashes for any range of a sequence of token hashes.

    The hash of two concatenated ranges is `first + second * powers[length of the first]`.
    """

    def __init__(self, token_hashes: np.ndarray):
        self.powers = _compute_powers(int(GOLDEN_RATIO_64), len(token_hashes))
        self._inverses = _compute_powers(
            pow(int(GOLDEN_RATIO_64), -1, 1 << 64), len(token_hashes)
        )
        self._sums = np.zeros(len(token_hashes) + 1, np.uint64)
        np.cumsum(token_hashes * self.powers[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each range, or 0 for an empty range."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of `width` tokens, indexed by its start."""
        return (self._sums[width:] - self._sums[:-width]) * self._inverses[:-width]


def _compute_powers(base: int, max_exponent: int) -> np.ndarray:
    powers = np.full(max_exponent + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, out=powers)


def hash_shingles(words: Tokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of `width` words, and the shingle count of each text.

    A text with fewer than `width` words forms a single shingle. A text with no words has none.
    """
    n_words = words.counts()
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    ends = starts + np.repeat(np.minimum(n_words, width), n_shingles)
    return mix_hash(RollingHash(words.hashes()).of(starts, ends)), n_shingles
