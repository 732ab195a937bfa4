import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from muster.llm.arrays import mix_hash
from muster.llm.decontamination import (
    greedy_string_tiling,
)

TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=45)


def brute_force_tiles(a: list, b: list, min_tile: int) -> list:
    a, b, tiles = list(a), list(b), []

    def match_length(i: int, j: int) -> int:
        return next(
            n for n, (x, y) in enumerate(zip([*a[i:], "a"], [*b[j:], "b"])) if x != y
        )

    while a and b:
        length, i, j = min(
            (-match_length(i, j), i, j) for i in range(len(a)) for j in range(len(b))
        )
        if (length := -length) < min_tile:
            break
        a[i : i + length], b[j : j + length] = "a" * length, "b" * length
        tiles.append((i, j, length))
    return sorted(tiles)


@settings(deadline=None, max_examples=300)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 5))
def test_greedy_string_tiling_matches_brute_force(a, b, min_tile):
    hashes = (mix_hash(np.array(tokens, np.int64)) for tokens in (a, b))
    assert greedy_string_tiling(*hashes, min_tile) == brute_force_tiles(a, b, min_tile)
