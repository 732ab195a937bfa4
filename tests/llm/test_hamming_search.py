import numpy as np
import pytest
from muster.llm import hamming_search
from muster.llm.hamming_search import MultiIndex
from tests.support import values


def brute_force_top_k(queries: dict, items: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, bits in queries.items():
        ranked = sorted(
            (int((bits != item_bits).sum()), item_id)
            for item_id, item_bits in items.items()
        )
        rows += [
            (query_id, rank, item_id, d)
            for rank, (d, item_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(rows)


def make_clustered_bits(n: int, n_bits: int) -> np.ndarray:
    rng = np.random.default_rng(n_bits)
    centres = rng.random((6, n_bits)) < 0.5
    noise = rng.random((n, n_bits)) < rng.choice([0, 0.02, 0.5], (n, 1))
    return centres[rng.integers(6, size=n)] ^ noise


@pytest.mark.parametrize(("n_bits", "k"), [(64, 1), (64, 40), (192, 7)])
def test_multi_index_matches_brute_force_with_duplicates_and_ties(
    monkeypatch, n_bits, k
):
    monkeypatch.setattr(hamming_search, "_ROWS_PER_STEP", 500)
    bits = make_clustered_bits(900, n_bits)
    packed = np.packbits(bits, axis=1).view(np.uint64)
    distances, indices = MultiIndex(packed, k).search(packed[:30])
    actual = [
        (q, r + 1, indices[q, r], distances[q, r]) for q in range(30) for r in range(k)
    ]
    assert actual == brute_force_top_k(
        dict(enumerate(bits[:30])), dict(enumerate(bits)), k
    )
