import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from muster.llm.packing import Piece, harmonic_bin_pack
from tests.support import to_pandas

FRAGMENTS = [
    "It",
    ".",
    ",",
    "'s",
    "ΟΣ",
    "42",
    "<|endoftext|>",
    *" \n\t\r\x0b\x0c\x1c\xa0é́",
]


def pack_lengths(
    lengths: list[int], capacity: int, min_fill: float
) -> list[list[Piece]]:
    token_arrays = (np.arange(size, dtype="<u4") for size in lengths)
    documents = (
        Piece(n, 0, len(tokens), tokens.tobytes())
        for n, tokens in enumerate(token_arrays)
    )
    return list(harmonic_bin_pack(documents, capacity, min_fill))


def test_zero_min_fill_packs_k_documents_per_bin_for_size_class_k():
    bins = pack_lengths([7, 5, 4, 6, 4, 4, 12], 12, min_fill=0)
    assert [[piece.length for piece in pieces] for pieces in bins] == [
        [7],
        [5, 6],
        [4, 4, 4],
        [12],
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 300)), st.integers(1, 128), st.sampled_from([0, 0.9, 1]))
def test_every_token_is_packed_exactly_once(lengths, capacity, min_fill):
    bins = pack_lengths(lengths, capacity, min_fill)
    assert all(0 < sum(piece.length for piece in pieces) <= capacity for pieces in bins)
    pieces = sorted(piece for pieces in bins for piece in pieces)
    assert all(np.frombuffer(piece.ids, "<u4")[0] == piece.start for piece in pieces)
    token_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4")
    assert token_ids.tolist() == [n for size in lengths for n in range(size)]
