"""Secret detection using regexes for known formats and a conditional random field (CRF) otherwise.

The tagger assigns a BIO (begin, inside, outside) tag to each alphanumeric token. Its features
include the token's shape, the surrounding words and separators, and the document type.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import nvl2

from muster.llm.arrays import GOLDEN_RATIO_64, group_sums
from muster.llm.crf import BEGIN, INSIDE, OUTSIDE, ChainCrf
from muster.llm.frames import broadcast_model
from muster.llm.secret_examples import generate_synthetic_examples
from muster.llm.text import TextBuffer, Tokens, map_texts, hash_spans

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
TAGGED_KIND = "tagged"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_FEATURE_BITS = 20
_LENGTH_CLASSES = np.searchsorted(
    [1, 2, 3, 4, 6, 9, 12, 15, 19, 23, 27, 31], np.arange(33)
)
_SMALL = 1
_CAPITAL = 2
_DIGIT = 4
_NOT_HEX = 8
_FOREIGN = 16
_BYTE_KINDS = bytes(
    _SMALL * c.islower()
    + _CAPITAL * c.isupper()
    + _DIGIT * c.isdigit()
    + _NOT_HEX * (c.isalpha() and c.lower() > b"f")
    + _FOREIGN * (not c.isascii())
    for c in (bytes([byte]) for byte in range(256))
)


@dataclass(frozen=True)
class SecretTagger:
    """A trained CRF sequence tagger for secrets."""

    crf: ChainCrf

    @classmethod
    def fit(
        cls, examples: Iterable[tuple[str, list[tuple[int, int]]]] | None = None
    ) -> Self:
        """Train on short texts annotated with secret spans. Defaults to synthetic examples."""
        texts, spans = zip(
            *(generate_synthetic_examples() if examples is None else examples)
        )
        tokens = TextBuffer.of(pa.array(texts)).words()
        starts = _to_code_point_offsets(tokens.source, tokens.owners(), tokens.starts)
        tags = np.full(len(starts), OUTSIDE)
        for doc_start, doc_end, doc_spans in zip(
            tokens.bounds, tokens.bounds[1:], spans
        ):
            for span in doc_spans:
                low, high = doc_start + np.searchsorted(starts[doc_start:doc_end], span)
                tags[low:high] = [BEGIN, *[INSIDE] * (high - low)][: high - low]
        return cls(
            ChainCrf.fit(
                _extract_feature_indices(tokens),
                tags,
                tokens.counts(),
                1 << _FEATURE_BITS,
            )
        )

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Return each tagged secret's text index, start and exclusive end, as code point offsets."""
        tokens = TextBuffer.of(texts).words()
        tags = self.crf.decode(_extract_feature_indices(tokens), tokens.counts())
        doc_indices = tokens.owners()
        is_continuation = np.zeros(len(tags) + 1, bool)
        is_continuation[1:-1] = (tags[1:] == INSIDE) & (tags[:-1] != OUTSIDE)
        is_continuation[tokens.bounds] = False
        first_tokens = np.flatnonzero((tags != OUTSIDE) & ~is_continuation[:-1])
        last_tokens = np.flatnonzero((tags != OUTSIDE) & ~is_continuation[1:])
        byte_offsets = np.stack(
            [
                tokens.starts[first_tokens],
                tokens.starts[last_tokens] + tokens.lengths[last_tokens],
            ]
        )
        starts, ends = _to_code_point_offsets(
            tokens.source, doc_indices[first_tokens], byte_offsets
        ).tolist()
        return zip(doc_indices[first_tokens].tolist(), starts, ends)


def scan_secrets(
    docs: DataFrame,
    tagger: SecretTagger,
    output: str = "secrets",
    whole_matches: bool = False,
) -> DataFrame:
    """Add a column of the secrets in `text`, as an array of `kind`, `start` and exclusive `end`.

    Offsets are in code points. Each regex in `PATTERNS` contributes its leftmost non-overlapping
    matches that meet the minimum length, and the tagger contributes spans of kind `tagged`. Spans
    of different kinds may overlap. Spans are sorted by start, then by kind. Null and empty texts
    yield no spans. All rows and other columns are preserved, and an existing `output` column is
    overwritten.

    For assignments, the span covers only the value. With `whole_matches`, it starts at the keyword.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _find_secrets(texts, broadcast_tagger.value, whole_matches), _SPANS_TYPE
        )

    return_type = "array<struct<kind:string,start:long,end:long>>"
    return docs.withColumn(output, map_texts(scan_batch, "text", return_type))


def redact_secrets(
    docs: DataFrame, tagger: SecretTagger, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace the secrets that `scan_secrets` finds in `text` with `mask`, merging overlapping spans.

    Null texts remain null. All rows and other columns are preserved.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)

    def redact_text(text: str, spans: list[tuple[str, int, int]]) -> str:
        parts, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                redact_text,
                texts.to_pylist(),
                _find_secrets(texts, broadcast_tagger.value),
            )
        )

    return docs.withColumn(
        "text", nvl2("text", map_texts(redact_batch, "text", "string"), "text")
    )


def _find_secrets(
    texts: pa.Array, tagger: SecretTagger, whole_matches: bool = False
) -> list[list[tuple[str, int, int]]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, (pattern, min_length) in PATTERNS.items():
        regex = re.compile(pattern, re.ASCII)
        # Prefilter with Arrow's regex engine, which rejects most texts much faster than Python's `re`.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            spans_by_row[row] += [
                (kind, *match.span(0 if whole_matches else regex.groups))
                for match in regex.finditer(texts[row].as_py())
                if len(match[regex.groups]) >= min_length
            ]
    for row, start, end in tagger.spans(texts):
        spans_by_row[row].append((TAGGED_KIND, start, end))
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _to_code_point_offsets(
    source: TextBuffer, doc_indices: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    """Convert byte offsets in `source` to code point offsets relative to the start of each text."""
    continuation_positions = np.flatnonzero(source.data >> 6 == 2)
    doc_starts = source.bounds[doc_indices]
    n_continuation_bytes = np.searchsorted(
        continuation_positions, byte_offsets
    ) - np.searchsorted(continuation_positions, doc_starts)
    return byte_offsets - doc_starts - n_continuation_bytes


def _extract_feature_indices(tokens: Tokens) -> Iterator[np.ndarray]:
    """For each feature slot, yield every token's hashed index into the weight table."""
    if not len(tokens.starts):
        return
    source, counts = tokens.source, tokens.counts()
    first_tokens = tokens.bounds[:-1][counts > 0]
    last_tokens = tokens.bounds[1:][counts > 0] - 1

    def shift(values: np.ndarray, step: int) -> np.ndarray:
        shifted = np.roll(values, -step)
        shifted[first_tokens if step < 0 else last_tokens] = 0
        return shifted

    byte_flags = source.translate(_BYTE_KINDS)
    token_flags = np.bitwise_or.reduceat(byte_flags, tokens.starts).astype(np.int64)
    char_classes = byte_flags & (_SMALL | _CAPITAL | _DIGIT)
    # Random strings switch between lowercase, uppercase and digits far more often than identifiers.
    transitions = np.flatnonzero(
        (char_classes[1:] != char_classes[:-1])
        & (char_classes[1:] * char_classes[:-1] > 0)
    )
    token_indices = np.searchsorted(tokens.starts, transitions, "right") - 1
    transition_rate = (
        6 * np.bincount(token_indices, minlength=len(token_flags)) // tokens.lengths
    )
    shape = (token_flags << 4 | _LENGTH_CLASSES[np.minimum(tokens.lengths, 32)]).view(
        np.uint64
    )
    word = hash_spans(source.data | 0x20, tokens.starts, tokens.lengths)
    ends = tokens.starts + tokens.lengths
    separator_ends = np.roll(tokens.starts, -1)
    separator_ends[last_tokens] = source.bounds[1:][counts > 0]
    next_separator = hash_spans(source.data, ends, np.minimum(separator_ends - ends, 4))
    prev_separator = shift(next_separator, -1)
    prev_word = shift(word, -1)
    joined_to_next = (
        (separator_ends - ends == 1) & (source.data[separator_ends - 1] > 32)
    ).astype(np.uint64)
    joined_to_prev = shift(joined_to_next, -1)
    features = (
        shape,
        (token_flags << 4 | transition_rate << 1 | (tokens.lengths > 9)).view(
            np.uint64
        ),
        word,
        prev_word,
        shift(prev_word, -1),
        shift(word, 1),
        prev_separator,
        next_separator,
        prev_word + prev_separator,
        shift(shape, -1) << 1 | joined_to_prev,
        shift(shape, 1) << 1 | joined_to_next,
        np.repeat(_classify_texts(tokens, token_flags), counts).view(np.uint64) << 5
        | token_flags.view(np.uint64),
    )
    for slot, values in enumerate(features):
        yield (((values + (slot << 32)) * GOLDEN_RATIO_64) >> 64 - _FEATURE_BITS).view(
            np.int64
        )


def _classify_texts(tokens: Tokens, token_flags: np.ndarray) -> np.ndarray:
    """Classify each text by its density of assignments and of tokens containing digits."""
    data = tokens.source.data
    n_tokens = np.maximum(tokens.counts(), 1)
    assignment_density = (
        tokens.source.count((data == ord("=")) | (data == ord(":"))) / n_tokens
    )
    digit_density = group_sums(token_flags & _DIGIT > 0, tokens.bounds) / n_tokens
    return 2 * (assignment_density > 0.15).astype(np.int64) + (digit_density > 0.3)
