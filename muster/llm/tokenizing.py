"""Turning batches of texts into token ids with a vocabulary file of the `tokenizers` library."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from muster.llm.arrays import sizes_to_offsets, find, concat_ranges
from muster.llm.text import TextBuffer, hash_spans, iter_text_slices

MAX_CACHE_BYTES = 64 << 20

_BYTES_PER_LOOKUP = 4 << 20
_PROBE_TEXT = "Two  words,\tthen\nmore: it's 42. And so on.,."
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class TextEncoder:
    """A tokenizer that travels to executors with its vocabulary, so they need no copy of the file.

    `by_word` is for vocabularies that drop white space, and merge neither across it nor from a
    letter into a stop or comma. Each distinct word is then tokenized once and remembered, which
    gives the same ids several times faster.
    """

    def __init__(self, path: str, *, by_word: bool = False):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = _WordCache() if by_word else None
        probe = pa.array([_PROBE_TEXT])
        if not np.array_equal(next(self.encode(probe)), self._tokenize(probe)[0]):
            raise ValueError(f"The tokens of {path} depend on white space.")

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The 32-bit ids of each text, without special tokens around them."""
        # A task has one core. Left alone, the library would start a thread for each on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if self._cache:
            for part in iter_text_slices(texts, _BYTES_PER_LOOKUP):
                yield from self._encode_by_word(texts[part])
            pa.default_memory_pool().release_unused()
        else:
            for part in iter_text_slices(texts):
                ids, sizes = self._tokenize(texts[part])
                yield from np.split(ids, sizes_to_offsets(sizes)[1:-1])

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = _split(texts)
        first_words = words.offsets.to_numpy()
        words = words.flatten().dictionary_encode()
        if self._cache.n_bytes > MAX_CACHE_BYTES:
            self._cache = _WordCache()
        entries = self._cache.look_up(words.dictionary)
        if len(new := words.dictionary.filter(entries < 0)):
            encoded = zip(
                *(self._tokenize(new[part]) for part in iter_text_slices(new))
            )
            entries[entries < 0] = self._cache.add(new, *map(np.concatenate, encoded))
        starts, sizes = self._cache.ids.places(entries)
        for part in iter_text_slices(texts):
            cuts = first_words[part.start : part.stop + 1]
            chosen = words.indices[cuts[0] : cuts[-1]].to_numpy()
            ids = self._cache.ids.read(starts[chosen], sizes[chosen])
            yield from np.split(
                ids, sizes_to_offsets(sizes[chosen])[cuts[1:-1] - cuts[0]]
            )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        sizes = np.fromiter(map(len, ids), np.int32)
        return np.fromiter(chain.from_iterable(ids), np.uint32), sizes


def _split(texts: pa.Array) -> pa.ListArray:
    """Each text cut at ASCII white space, and before every stop or comma that follows a letter."""
    source = TextBuffer.of(texts)
    marks = np.flatnonzero((source.data == ord(".")) | (source.data == ord(",")))
    marks = marks[_IS_LETTER[source.data[marks - 1]]]
    data = np.insert(source.data, marks, ord(" "))
    bounds = source.bounds + np.searchsorted(marks, source.bounds)
    return pc.ascii_split_whitespace(_to_string_array(data, bounds))


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    )


class _ListBuffer:
    """Numbered lists of one type, end to end in buffers that grow in place."""

    def __init__(self, dtype: type):
        self._dtype = dtype
        self._values = bytearray()
        self._bounds = bytearray(8)

    @property
    def nbytes(self) -> int:
        return len(self._values) + len(self._bounds)

    def append(self, values: np.ndarray, sizes: np.ndarray) -> None:
        n_values = len(self._values) // values.itemsize
        self._bounds += (n_values + sizes_to_offsets(sizes)[1:]).tobytes()
        self._values += values.tobytes()

    def places(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.frombuffer(self._bounds, np.int64)
        return bounds[numbers], bounds[numbers + 1] - bounds[numbers]

    def read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.frombuffer(self._values, self._dtype)[concat_ranges(starts, sizes)]


class _WordCache:
    """Numbered entries of a word and its `ids`, at a few dozen bytes each."""

    def __init__(self):
        self.ids = _ListBuffer(np.uint32)
        self._words = _ListBuffer(np.uint8)
        self._hashes = np.zeros(0, np.uint64)
        self._entries = np.zeros(0, np.int32)

    @property
    def n_bytes(self) -> int:
        return sum(part.nbytes for part in vars(self).values())

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Each word's entry, or -1. Hashes find the entry, and its text confirms it."""
        hashes, order = _sorted_hashes(words)
        found, places = find(self._hashes, hashes)
        rows = order[found]
        candidates = self._entries[places]
        starts, sizes = self._words.places(candidates)
        stored = _to_string_array(
            self._words.read(starts, sizes), sizes_to_offsets(sizes)
        )
        is_same = np.asarray(pc.equal(words.take(rows), stored))
        entries = np.full(len(words), -1)
        entries[rows[is_same]] = candidates[is_same]
        return entries

    def add(self, words: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Remember words with `sizes` ids each, and return their entries."""
        entries = len(self._entries) + np.arange(len(words))
        source = TextBuffer.of(words)
        hashes, order = _sorted_hashes(words)
        places = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, places, hashes)
        self._entries = np.insert(self._entries, places, entries[order])
        self._words.append(source.data, np.diff(source.bounds))
        self.ids.append(ids, sizes)
        return entries


def _sorted_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    source = TextBuffer.of(words)
    hashes = hash_spans(source.data, source.bounds[:-1], np.diff(source.bounds))
    order = np.argsort(hashes)
    return hashes[order], order
