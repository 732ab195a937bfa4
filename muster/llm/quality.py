"""Text quality scoring with k-nearest neighbours in a latent semantic analysis (LSA) space.

Each document is represented as a bag of hashed terms: words, token shapes, and repetition counts
for tokens and trigrams. A truncated SVD of the labelled documents' term matrix defines the latent
space. The labelled vectors are broadcast, and each document is compared against all of them.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from muster.llm.arrays import expand_group_indices, group_sums, mix_hash
from muster.llm.frames import broadcast_model, sample_labelled_docs
from muster.llm.text import (
    TextBuffer,
    Tokens,
    tokenize_lowercase,
    map_texts,
    hash_shingles,
)

# Number of hash buckets for the word and token shape features.
_WORDS, _SHAPES = 1024, 384
_MAX_PERIOD = 4
_N_TERMS = _WORDS + _SHAPES + _MAX_PERIOD + 2
_WORD_WEIGHT = 0.5
_DOCS_PER_BLOCK = 128

# Translation table for token shapes: lowercase and non-ASCII bytes map to "a", uppercase to "A"
# and digits to "0". Punctuation is unchanged.
_SHAPE_OF_BYTE = bytes(
    ord(
        "a"
        if byte > 127 or c.islower()
        else "A" if c.isupper() else "0" if c.isdigit() else c
    )
    for byte, c in ((byte, chr(byte)) for byte in range(256))
)


@dataclass(frozen=True)
class QualityClassifier:
    """A k-NN classifier with a term-to-latent `projection` and L2-normalized labelled `vectors`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_labelled: int = 8000,
        n_dimensions: int = 48,
        n_neighbours: int = 9,
    ) -> Self:
        """Fit on the documents labelled 1 (good) or 0 in `labels`, joined on `doc_id`.

        At most `max_labelled` documents are sampled, which bounds the training cost, broadcast size
        and per-document scoring cost. Identical texts are deduplicated and blank texts are ignored.
        """
        sample = sample_labelled_docs(docs, labels, label, max_labelled)
        rows = sorted(
            sample.select(
                map_texts(_serialize_term_vectors, "text", "binary"), "label"
            ).collect()
        )
        term_matrix = np.zeros((len(rows), _N_TERMS), np.float32)
        for term_vector, (serialized, _) in zip(term_matrix, rows):
            term_vector[:] = np.frombuffer(serialized, np.float16)
        has_terms = term_matrix.any(axis=1)
        projection = _top_singular_vectors(term_matrix, n_dimensions)
        vectors = _normalize_rows(term_matrix @ projection)[has_terms]
        train_labels = np.array([row.label for row in rows], np.float32)[has_terms]
        return cls(projection, vectors, train_labels, n_neighbours)

    def transform(self, docs: DataFrame, output: str = "score") -> DataFrame:
        """Add a score from 0 to 1: the similarity-weighted fraction of neighbours labelled good.

        Ties with the kth neighbour are included. Null or blank texts score 0. A text with no similar
        labelled document gets the mean training label, or 0.5 if the training set was empty.
        All rows and other columns are preserved, and an existing `output` column is overwritten.
        """
        broadcast_classifier = broadcast_model(docs.sparkSession, self)
        score = map_texts(
            lambda texts: pa.array(broadcast_classifier.value.scores(texts)),
            "text",
            "double",
        )
        return docs.withColumn(output, score)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of non-null texts."""
        term_matrix = build_term_matrix(texts)
        vectors = _normalize_rows(term_matrix @ self.projection)
        scores = np.full(
            len(texts), self.labels.mean(dtype=float) if len(self.labels) else 0.5
        )
        k = min(self.n_neighbours, len(self.labels))
        for start in range(0, len(texts) if k else 0, _DOCS_PER_BLOCK):
            similarities = vectors[start : start + _DOCS_PER_BLOCK] @ self.vectors.T
            min_similarity = np.maximum(
                np.partition(similarities, -k, axis=1)[:, -k], np.float32(1e-6)
            )
            doc_indices, neighbour_indices = np.nonzero(
                similarities >= min_similarity[:, None]
            )
            weights = similarities[doc_indices, neighbour_indices]
            positive_weights = np.bincount(
                doc_indices, weights * self.labels[neighbour_indices]
            )
            scores[start + doc_indices] = (
                positive_weights[doc_indices]
                / np.bincount(doc_indices, weights)[doc_indices]
            )
        return scores * term_matrix.any(axis=1)


def build_term_matrix(texts: pa.Array) -> np.ndarray:
    """Build one row per text of square-rooted relative term frequencies, normalizing for length."""
    buffer = TextBuffer.of(texts)
    words = tokenize_lowercase(texts)
    tokens = buffer.split()
    feature_groups = [
        _WORD_WEIGHT * _sqrt_frequencies(_bucket_counts(words, words.hashes(), _WORDS)),
        _sqrt_frequencies(_bucket_counts(tokens, _hash_token_shapes(tokens), _SHAPES)),
        _sqrt_frequencies(_repeat_counts(tokens)),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _serialize_term_vectors(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            term_vector.tobytes()
            for term_vector in build_term_matrix(texts).astype(np.float16)
        ]
    )


def _bucket_counts(tokens: Tokens, hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    flat_indices = tokens.owners() * n_buckets + (
        ((hashes >> 32) * n_buckets) >> 32
    ).view(np.int64)
    return np.bincount(
        flat_indices, minlength=len(tokens.counts()) * n_buckets
    ).reshape(-1, n_buckets)


def _hash_token_shapes(tokens: Tokens) -> np.ndarray:
    """Hash the character classes of each token's first byte and last two, plus a long-token flag."""
    char_classes = tokens.source.translate(_SHAPE_OF_BYTE)
    last_positions = tokens.starts + tokens.lengths - 1
    shapes = (tokens.lengths > 24).astype(np.int64)
    for positions in (
        tokens.starts,
        np.maximum(last_positions - 1, tokens.starts),
        last_positions,
    ):
        shapes = (shapes << 8) | char_classes[positions]
    return mix_hash(shapes)


def _repeat_counts(tokens: Tokens) -> np.ndarray:
    """Count, per text, token repeats at each short period, then repeated and distinct trigrams."""
    keys = mix_hash(tokens.hashes(), tokens.owners())
    columns = []
    for period in range(1, _MAX_PERIOD + 1):
        is_repeat = np.zeros(len(keys), bool)
        is_repeat[period:] = keys[period:] == keys[:-period]
        columns.append(group_sums(is_repeat, tokens.bounds))
    trigrams, sizes = hash_shingles(tokens, 3)
    doc_indices = expand_group_indices(sizes)[0]
    sorted_keys = np.sort((doc_indices << 44) | (trigrams >> 20).view(np.int64))
    n_repeated = np.bincount(
        doc_indices[1:][sorted_keys[1:] == sorted_keys[:-1]], minlength=len(sizes)
    )
    return np.column_stack([*columns, n_repeated, sizes - n_repeated])


def _sqrt_frequencies(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _top_singular_vectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Return the top `n_components` right singular vectors as columns, using subspace iteration."""
    gram = (matrix.T @ matrix).astype(float)
    basis = np.random.default_rng(0).standard_normal((len(gram), 2 * n_components))
    for _ in range(8):
        basis = np.linalg.qr(gram @ basis).Q
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram @ basis)
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    return (basis @ (eigenvectors * is_significant)[:, ::-1][:, :n_components]).astype(
        np.float32
    )
