import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from muster.llm.line_dedup import is_within_edit_distance


def distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def brute_force_duplicate_lines(
    texts: dict[int, str], max_edits: int, min_words: int
) -> dict:
    first_seen, duplicates = {}, {}
    for doc_id in sorted(texts):
        for line_no, line in enumerate(texts[doc_id].split("\n")):
            if not (words := tuple(line.split())):
                continue
            near_matches = (
                location
                for candidate, location in first_seen.items()
                if min(len(words), len(candidate)) >= min_words
                and len(set(words) - set(candidate)) <= max_edits
                and distance(words, candidate) <= max_edits
            )
            if duplicate_of := first_seen.get(words) or next(near_matches, None):
                duplicates[doc_id, line_no] = duplicate_of
            first_seen.setdefault(words, (doc_id, line_no))
    return duplicates


@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
def test_is_within_edit_distance_matches_levenshtein(a, b, max_edits):
    assert is_within_edit_distance(a, b, max_edits) == (distance(a, b) <= max_edits)
