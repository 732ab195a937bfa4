import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from muster.llm.suffix_sort import SuffixArray, Suffixes


def brute_force_substring_dedup(texts: dict[int, str | None], min_length: int) -> dict:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(b for b, removed in zip(data, mask) if not removed),
        )
    return results


@pytest.fixture
def tiny_shards(monkeypatch):
    limits = {"SHARD_BYTES": 4000, "MIN_CROWD": 4, "MAX_CROWD": 4}
    limits |= {"_WINDOWS_PER_BLOCK": 700, "_SITES_PER_SORT": 60, "_SITES_PER_BATCH": 90}
    for name, value in limits.items():
        monkeypatch.setattr(f"muster.llm.substring_dedup.{name}", value)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sampled_from([b"\0", b"\xff", b"a" * 40, b"ab" * 17])), st.randoms())
def test_suffix_array_sorts_within_buckets_and_computes_lcp(parts, rng):
    data = b"".join(parts)
    starts = np.arange(len(data) + 1)
    lengths = np.minimum(len(data) - starts, rng.choice([5, 28, 90]))
    buckets = starts % rng.choice([1, 3])
    suffix_array = SuffixArray.build(
        Suffixes(np.frombuffer(data, np.uint8), starts, lengths), buckets
    )
    ordered = [
        (buckets[n], data[n : n + lengths[n]]) for n in np.argsort(suffix_array.rank)
    ]
    assert ordered == sorted(ordered)
    pairs = zip(ordered, ordered[1:])
    expected_lcp = [
        len(os.path.commonprefix([a[1], b[1]])) * (a[0] == b[0]) for a, b in pairs
    ]
    assert suffix_array.lcp.tolist() == [0, *expected_lcp, 0]
