import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from muster.llm.arrays import mix_hash
from muster.llm.dart_minhash import compute_signatures


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    def count_shingles(text: str) -> Counter:
        words = re.findall(r"[^\W_]+", text.lower())
        return Counter(tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4)))

    counts, clusters = {doc: count_shingles(text) for doc, text in texts.items()}, {
        doc: doc for doc in texts
    }
    for a, b in itertools.combinations(texts, 2):
        intersection = sum(
            min(counts[a][s], counts[b][s]) for s in counts[a].keys() & counts[b].keys()
        )
        if 5 * intersection >= 4 * (
            counts[a].total() + counts[b].total() - intersection
        ):
            min_id, max_id = sorted((clusters[a], clusters[b]))
            clusters = {
                doc: min_id if cluster == max_id else cluster
                for doc, cluster in clusters.items()
            }
    return clusters


@pytest.mark.parametrize(
    ("n_elements", "scale"), [(3, 0.01), (3, 500), (200, 1), (9000, 3)]
)
def test_signatures_estimate_weighted_jaccard_similarity(n_elements, scale):
    a, b = np.random.default_rng(n_elements).exponential(scale, (2, n_elements))
    b = (a + b) / 2
    elements = np.tile(mix_hash(np.arange(n_elements)), 2)
    signatures = compute_signatures(
        elements, np.append(a, b), np.array([n_elements] * 2), 4096
    )
    similarity = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.03
    )
    b_only = compute_signatures(
        elements[:n_elements][::-1], b[::-1], np.array([0, n_elements]), 4096
    )
    assert np.array_equal(b_only[1], signatures[1])
