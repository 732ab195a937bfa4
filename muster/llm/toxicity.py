"""Toxicity scoring with calibrated gradient-boosted trees over a few dense per-text features.

The features are term densities for a predefined and a learned lexicon, the proximity of those terms
to second-person pronouns, and the rates of capitals, punctuation and obfuscated spellings. The
learned lexicon adapts the model to the languages and slang of the labelled documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from muster.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    find,
    group_sums,
    to_list_array,
)
from muster.llm.boosting import CalibratedTrees
from muster.llm.frames import broadcast_model, freeing_shuffles, sample_labelled_docs
from muster.llm.text import (
    TextBuffer,
    Tokens,
    tokenize_lowercase,
    map_texts,
    hash_shingles,
    hash_spans,
    iter_text_chunks,
)
from muster.workspace import materialise

# Common English insults and swear words.
INSULTS = tuple(
    """asshole bastard bitch clown coward creep cretin disgusting dumb fool freak fuck fucking
    garbage hate idiot idiots imbecile jerk liar loser losers moron morons pathetic scum scumbag
    shit stupid trash ugly useless vile worthless""".split()
)
# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON = tuple(
    "you your yours yourself u ur tu toi vous votre du dich dir dein euch tú usted vosotros".split()
)
# Leetspeak digits and symbols, and the letters they replace.
DISGUISES = b"013457@$"
DISGUISED_LETTERS = b"oieastas"

_STEM_BYTES = 6
_STRENGTH_TIERS = (0.12, 0.21, 0.35, 0.5, 0.7)
_OFFENSIVE_STRENGTH = 0.5
_NEAR_WORDS = 3
_FILTER_BITS = 18
_DEOBFUSCATION_TABLE = bytes.maketrans(DISGUISES, DISGUISED_LETTERS)
_LETTER = 1
_CAPITAL = 2
_SIGN = 4
_PUNCTUATION = 8
_EXCLAMATION = 16
_BYTE_KINDS = bytes(
    _LETTER * c.isalpha()
    + _CAPITAL * c.isupper()
    + _SIGN * (c in DISGUISES + b"*!#")
    + _PUNCTUATION * (b"!" <= c <= b"~" and not c.isalnum())
    + _EXCLAMATION * (c in b"!?")
    for c in (bytes([byte]) for byte in range(256))
)


def _wilson_lower_bound(n_toxic, n_clean):
    """Return the Wilson score lower bound (z = 2) for a term's proportion of toxic texts."""
    n = n_toxic + n_clean + 1e-9
    return (n_toxic + 2 - 2 * (n_toxic * n_clean / n + 1) ** 0.5) / (n + 4)


class _TermSet:
    """A set of term hashes with a bitmap prefilter that rejects most non-members in one lookup."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = hashes
        self._may_hold = np.zeros(1 << _FILTER_BITS, bool)
        self._may_hold[hashes >> 64 - _FILTER_BITS] = True

    @classmethod
    def of(cls, words: Sequence[str]) -> Self:
        return cls(np.unique(tokenize_lowercase(pa.array(words, pa.string())).hashes()))

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matching terms and their indices in the set."""
        candidates = np.flatnonzero(
            self._may_hold[(terms >> 64 - _FILTER_BITS).view(np.int64)]
        )
        matches, indices = find(self._hashes, terms[candidates])
        return candidates[matches], indices


@dataclass(frozen=True)
class ToxicityFeatures:
    """Lexicon-based feature extractor, with toxic and clean text counts per learned word or stem.

    Terms with a strength at or below `cutoff` are ignored, because only some of them fit within the
    lexicon's size limit.
    """

    insults: _TermSet
    pronouns: _TermSet
    learned: _TermSet
    n_toxic: np.ndarray
    n_clean: np.ndarray
    cutoff: float

    @classmethod
    def learn(cls, sample: DataFrame, insults: Sequence[str], max_terms: int) -> Self:
        """Count the sample's terms by `label` and keep those most predictive of toxicity.

        Toxic texts containing a predefined insult are not counted: the insult already explains the
        label, so they provide no evidence about their other words.
        """
        insult_terms = _TermSet.of(insults)
        count_terms = partial(_count_terms, insults=insult_terms)
        toxic, clean = col("n_toxic"), col("n_clean")
        leave_one_out_strength = _wilson_lower_bound(toxic, greatest(clean - 1, lit(0)))
        counts = (
            sample.mapInArrow(count_terms, "term long, n_toxic long, n_clean long")
            .groupBy("term")
            .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
            .where(leave_one_out_strength >= _STRENGTH_TIERS[0])
            .orderBy(_wilson_lower_bound(toxic, clean).desc(), "term")
            .limit(max_terms)
            .toArrow()
        )
        terms, n_toxic, n_clean = (values.to_numpy() for values in counts.columns)
        order = np.argsort(terms.view(np.uint64))
        lexicons = (
            insult_terms,
            _TermSet.of(SECOND_PERSON),
            _TermSet(terms.view(np.uint64)[order]),
        )
        cutoff = (
            _wilson_lower_bound(n_toxic, n_clean).min(initial=1)
            if len(terms) == max_terms
            else 0
        )
        return cls(*lexicons, n_toxic[order], n_clean[order], cutoff)

    def measure(
        self, texts: pa.Array, labels: np.ndarray | None = None
    ) -> dict[str, np.ndarray]:
        """Compute all features for a batch of texts, keyed by feature name.

        Pass `labels` for texts the lexicon was learned from to get leave-one-out features. This
        prevents target leakage: the trees would otherwise overfit to words unique to one text.
        """
        words = tokenize_lowercase(texts)
        text_ids = words.owners()
        n_words = np.maximum(words.counts(), 1)
        terms = _hash_terms(words)
        pronouns = self.pronouns.find(terms["word"])[0]
        insults = self.insults.find(terms["word"])[0]
        offences = [insults]
        matches = {"insults": insults, "second_person": pronouns}
        evidence = (
            np.zeros((2, len(texts)))
            if labels is None
            else _class_evidence_flags(labels, text_ids[insults])
        )
        for term_type, hashes in terms.items():
            positions, term_ids = self.learned.find(hashes)
            toxic, clean = evidence[:, text_ids[positions]]
            strength = _wilson_lower_bound(
                self.n_toxic[term_ids] - toxic, self.n_clean[term_ids] - clean
            )
            strength[strength <= self.cutoff] = 0
            is_first = np.zeros(len(positions), bool)
            is_first[
                np.unique((text_ids[positions] << 32) | term_ids, return_index=True)[1]
            ] = True
            for tier in _STRENGTH_TIERS:
                matches[f"{term_type}s_above_{tier}"] = positions[
                    is_first & (strength >= tier)
                ]
            offences.append(positions[strength >= _OFFENSIVE_STRENGTH])
        matches["aimed_offences"] = _filter_nearby_positions(
            np.unique(np.concatenate(offences)), pronouns, text_ids
        )
        counts = {
            name: np.bincount(text_ids[pos], None, len(texts))
            for name, pos in matches.items()
        }
        buffer = TextBuffer.of(texts)
        byte_flags = buffer.translate(_BYTE_KINDS)
        counts |= self._obfuscation(buffer, byte_flags, texts, counts["insults"])
        n_bytes = np.maximum(np.diff(buffer.bounds), 1)
        bitmasks = {
            "capitals": _CAPITAL,
            "punctuation": _PUNCTUATION,
            "exclamations": _EXCLAMATION,
        }
        densities = {
            f"{name}_density": values / n_words for name, values in counts.items()
        }
        rates = {
            f"{name}_rate": buffer.count(byte_flags & bit > 0) / n_bytes
            for name, bit in bitmasks.items()
        }
        return densities | counts | rates

    def matrix(self, texts: pa.Array, labels: np.ndarray | None = None) -> np.ndarray:
        """Return the features from `measure` as a matrix with one row per text."""
        return np.column_stack(list(self.measure(texts, labels).values()))

    def _obfuscation(
        self,
        buffer: TextBuffer,
        byte_flags: np.ndarray,
        texts: pa.Array,
        n_insults: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """Count symbols inside words (as in `st*pid`) and insults revealed by deobfuscation."""
        is_letter = byte_flags & _LETTER > 0
        is_symbol = byte_flags & _SIGN > 0
        before_letter = np.roll(is_letter, -1) | np.roll(is_symbol, -1) & np.roll(
            is_letter, -2
        )
        is_embedded = is_symbol & np.roll(is_letter, 1) & before_letter
        # Exclude bytes at text boundaries, since their neighbours belong to other texts.
        boundaries = np.concatenate(
            [buffer.bounds, buffer.bounds - 1, buffer.bounds - 2]
        )
        is_embedded[boundaries[(boundaries >= 0) & (boundaries < len(is_embedded))]] = (
            False
        )
        n_embedded = buffer.count(is_embedded)
        n_obfuscated = np.zeros(len(texts), np.int64)
        candidates = np.flatnonzero(n_embedded)
        lowercased = tokenize_lowercase(texts.take(candidates)).source
        deobfuscated = TextBuffer(
            lowercased.translate(_DEOBFUSCATION_TABLE), lowercased.bounds
        ).words()
        text_ids = deobfuscated.owners()[self.insults.find(deobfuscated.hashes())[0]]
        n_matches = np.bincount(text_ids, minlength=len(candidates))
        n_obfuscated[candidates] = np.maximum(n_matches - n_insults[candidates], 0)
        return {"signs_in_words": n_embedded, "disguised_insults": n_obfuscated}


@dataclass(frozen=True)
class ToxicityClassifier:
    """A toxicity classifier that applies calibrated boosted trees to lexicon-based features."""

    features: ToxicityFeatures
    trees: CalibratedTrees

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_labelled: int = 20_000,
        insults: Sequence[str] = INSULTS,
        max_terms: int = 5000,
        n_trees: int = 60,
        depth: int = 3,
    ) -> Self:
        """Train on the documents labelled 1 (toxic) or 0 in `labels`, joined on `doc_id`.

        Uses at most `max_labelled` documents and learns at most `max_terms` terms. Most
        near-duplicates are removed; otherwise every word of a widely copied text would look toxic.
        """
        with freeing_shuffles(docs.sparkSession):
            sample = sample_labelled_docs(docs, labels, label, max_labelled)
            with_minhash = sample.withColumn(
                "family", map_texts(_min_shingle_hashes, "text", "long")
            )
            deduplicated = with_minhash.groupBy("family", "label").agg(
                F.max("text").alias("text")
            )
            sample = materialise(deduplicated)
            features = ToxicityFeatures.learn(sample, insults, max_terms)
        n_features = len(features.measure(pa.array([""])))

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                x = features.matrix(chunk["text"], chunk["label"].to_numpy())
                vectors = to_list_array(x.ravel(), np.full(len(x), n_features))
                yield chunk.drop_columns("text").append_column("x", vectors)

        rows = sample.mapInArrow(
            extract_features, "family long, label int, x array<double>"
        ).toArrow()
        rows = rows.sort_by([("family", "ascending"), ("label", "ascending")])
        x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
        return cls(
            features, CalibratedTrees.fit(x, rows["label"].to_numpy(), n_trees, depth)
        )

    def transform(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with each row's probability of being toxic.

        Null or empty texts score 0. If training found no labelled documents, all other texts score
        0.5. All input rows and columns are preserved, except that an existing `output_col` is
        overwritten.
        """
        broadcast = broadcast_model(docs.sparkSession, self)
        score = map_texts(
            lambda texts: pa.array(broadcast.value.scores(texts)), "text", "double"
        )
        return docs.withColumn(output_col, score)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of non-null texts."""
        has_text = np.diff(TextBuffer.of(texts).bounds) > 0
        return self.trees.predict(self.features.matrix(texts)) * has_text


def _hash_terms(words: Tokens) -> dict[str, np.ndarray]:
    """Hash each word and its stem, a prefix shared by the word's inflected forms."""
    stems = hash_spans(
        words.source.data, words.starts, np.minimum(words.lengths, _STEM_BYTES)
    )
    return {"word": words.hashes(), "stem": ~stems}


def _filter_nearby_positions(
    positions: np.ndarray, anchors: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the word positions within `_NEAR_WORDS` of any of `anchors` in the same text."""
    padded_positions, padded_anchors = (
        pos + text_ids[pos] * _NEAR_WORDS for pos in (positions, anchors)
    )
    start, end = (
        np.searchsorted(padded_anchors, padded_positions + offset)
        for offset in (-_NEAR_WORDS, _NEAR_WORDS + 1)
    )
    return positions[end > start]


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    hashes, sizes = hash_shingles(tokenize_lowercase(texts), 5)
    min_hashes = np.zeros(len(texts), np.uint64)
    min_hashes[sizes > 0] = np.minimum.reduceat(
        hashes, sizes_to_offsets(sizes[sizes > 0])[:-1]
    )
    return pa.array(min_hashes.view(np.int64))


def _class_evidence_flags(
    labels: np.ndarray, insult_text_ids: np.ndarray
) -> np.ndarray:
    """Return two masks: whether each text adds to the toxic and the clean counts of its terms."""
    flags = np.array([labels == 1, labels == 0])
    flags[0, insult_text_ids] = False
    return flags


def _count_terms(
    batches: Iterator[pa.RecordBatch], insults: _TermSet
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = tokenize_lowercase(chunk["text"])
        text_ids, term_hashes = words.owners(), _hash_terms(words)
        evidence = _class_evidence_flags(
            chunk["label"].to_numpy(), text_ids[insults.find(term_hashes["word"])[0]]
        )
        for hashes in term_hashes.values():
            order = np.argsort(hashes, kind="stable")
            distinct_idx = order[find_equal_runs(hashes[order], text_ids[order])[0]]
            run_starts, n_texts = find_equal_runs(hashes[distinct_idx])
            n_toxic, n_clean = (
                group_sums(e[text_ids[distinct_idx]], sizes_to_offsets(n_texts))
                for e in evidence
            )
            terms = hashes[distinct_idx[run_starts]].view(np.int64)
            yield pa.record_batch(
                {"term": terms, "n_toxic": n_toxic, "n_clean": n_clean}
            )
