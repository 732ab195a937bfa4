import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from muster.llm.arrays import slice_by_weight
from muster.llm.text import TextBuffer, RollingHash, tokenize_lowercase, hash_shingles

TEXTS = st.lists(st.text("abZ9 \n\t\0_.é—’́猫😀\xa0", max_size=30), max_size=6)


def token_bytes_per_doc(tokens) -> list[list[bytes]]:
    data = tokens.source.data.tobytes()
    token_bytes = [
        data[start : start + n] for start, n in zip(tokens.starts, tokens.lengths)
    ]
    return [
        token_bytes[start:end] for start, end in zip(tokens.bounds, tokens.bounds[1:])
    ]


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_python_reference(texts):
    buffer = TextBuffer.of(pa.array(["sliced off", *texts])[1:])
    assert token_bytes_per_doc(buffer.split()) == [
        text.encode().split() for text in texts
    ]
    doc_words = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text) for text in texts]
    assert token_bytes_per_doc(buffer.words()) == [
        [word.encode() for word in words] for words in doc_words
    ]


@settings(deadline=None)
@given(st.lists(st.text("a\0", min_size=1, max_size=26), max_size=40))
def test_token_hashes_are_consistent_and_collision_free(words):
    hashes = TextBuffer.of(pa.array([" ".join(words)])).split().hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes)))


def test_rolling_hash_depends_on_content_and_order_but_not_position():
    window_hashes = RollingHash(
        tokenize_lowercase(pa.array(["a b c A B c b a"])).hashes()
    ).windows(2)
    assert np.unique(window_hashes, return_index=True)[1].size == 5
    assert window_hashes[0] == window_hashes[3] != window_hashes[6]


def test_short_text_yields_one_shingle_and_text_without_words_yields_none():
    _, counts = hash_shingles(
        tokenize_lowercase(pa.array(["a b c d e f g", "a b", "?!", ""])), 5
    )
    assert counts.tolist() == [3, 1, 0, 0]


def test_slice_by_weight_covers_all_rows_and_isolates_oversized_row():
    bounds = [
        (part.start, part.stop)
        for part in slice_by_weight(np.array([2, 2, 9, 0, 4, 1]), 4)
    ]
    assert bounds == [(0, 2), (2, 3), (3, 5), (5, 6)]
