"""Line-level deduplication: remove exact and near duplicates of earlier lines.

Near duplicates are found with a deletion-neighbourhood join (Bocek, Hunt and Stiller, 2007). Two
lines within `k` edits become equal after deleting at most `k` words from each, so every line emits
the hashes of all its deletion variants, which serve as the join key.

The join avoids enumerating all pairs within a group. A variant and its `k` gap positions form a
pattern whose lines are all within `k` edits of each other, so each line is verified against the
earliest one only. Two lossless filters stop most lines from emitting variants: exact duplicates are
resolved first, and a line that shares none of its `k + 1` segments with another line is pruned.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from muster.llm.arrays import (
    expand_group_indices,
    group_sums,
    to_list_array,
    mix_hash,
    slice_by_weight,
)
from muster.llm.bloom import bloom_inner_join, filter_by_id, filter_duplicate_keys
from muster.llm.frames import (
    freeing_shuffles,
    select_id_and_text,
    deduplicate_by_id,
    salted_join,
    unique_column_name,
)
from muster.llm.text import TextBuffer, RollingHash, clean_text, iter_text_chunks
from muster.operators.joins import KEY_ROWS, Lookup, broadcast_limit
from muster.workspace import materialise

_LINE_KEY = ["doc_id", "line_no"]
_EARLIER_LINE_KEY = ["earlier_doc_id", "earlier_line_no"]
_FINGERPRINT_COLUMNS = ["hash_1", "hash_2"]
_VARIANTS_PER_BATCH = 200_000
_BYTES_PER_REPEAT = 48


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_words: int = 8,
    output: str = "removed_lines",
    *,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the lines reported by `find_repeated_lines` from each `text`.

    Returns one row per document, with the sorted numbers of the removed lines in `output` and other
    columns unchanged. A text with no removed lines is preserved as is, even if null. A document
    whose words are all removed is left blank, or dropped if `drop_emptied` is set. Rows with a null
    id are dropped, and duplicate ids are resolved by keeping the row with the maximum text.
    """
    unique_docs = deduplicate_by_id(docs)
    duplicates = _compute_repeated_lines(
        select_id_and_text(unique_docs), max_edits, min_words
    )
    can_broadcast = duplicates.count() * _BYTES_PER_REPEAT <= broadcast_limit(
        docs.sparkSession
    )
    id_col = unique_column_name(docs, "_owner")
    removed_col = unique_column_name(docs, "_lost")
    removed_by_doc = duplicates.groupBy(col("doc_id").alias(id_col)).agg(
        sort_array(collect_list("line_no")).alias(removed_col)
    )
    removed_by_doc = removed_by_doc.hint(
        "broadcast" if can_broadcast else "shuffle_hash"
    )
    text_to_edit = when(col(removed_col).isNotNull(), clean_text("text"))
    output_columns = {
        "text": coalesce(
            arrow_udf(_drop_lines, "string")(text_to_edit, removed_col), "text"
        ),
        output: coalesce(removed_col, array().cast("array<int>")),
    }
    joined_df = unique_docs.join(removed_by_doc, col("doc_id") == col(id_col), "left")
    if drop_emptied:
        non_blank_lines = F.filter(split("text", "\n"), lambda line: line.rlike(r"\S"))
        joined_df = joined_df.where(
            col(removed_col).isNull() | (size(non_blank_lines) > size(removed_col))
        )
    return joined_df.withColumns(output_columns).drop(id_col, removed_col)


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Find the lines that are within `max_edits` word edits of an earlier line in the input.

    Lines are split on line feeds, numbered from 0 and ordered by (`doc_id`, `line_no`). Words are
    split on ASCII whitespace and compared exactly; an edit inserts, deletes or replaces one word.
    A line with fewer than `min_words` words only matches lines with the same words, and blank
    lines never match.

    Returns `doc_id`, `line_no`, `earlier_doc_id` and `earlier_line_no`. The last two identify the
    line's first exact occurrence, or otherwise its earliest near duplicate. Null texts have no
    lines. Rows with a null id are dropped, duplicate ids are resolved by keeping the maximum text,
    and other columns are ignored.
    """
    return _compute_repeated_lines(
        deduplicate_by_id(select_id_and_text(docs)), max_edits, min_words
    )


def is_within_edit_distance(a: Sequence, b: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most `max_edits`."""
    if abs(len(a) - len(b)) > max_edits:
        return False
    first_diff = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), None)
    if first_diff is None:
        return True
    edits = ((1, 1), (1, 0), (0, 1))
    return any(
        is_within_edit_distance(a[first_diff + i :], b[first_diff + j :], max_edits - 1)
        for i, j in edits
    )


def _compute_repeated_lines(
    corpus: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words.")
    with freeing_shuffles(corpus.sparkSession):
        fingerprint_batches = partial(
            _fingerprint_lines, max_edits=max_edits, min_words=min_words
        )
        schema = (
            "doc_id long, line_no int, hash_1 long, hash_2 long, segments array<long>"
        )
        lines = materialise(corpus.mapInArrow(fingerprint_batches, schema))
        first_line = F.min(struct(*_LINE_KEY, "segments")).alias("first")
        distinct_lines = lines.groupBy(*_FINGERPRINT_COLUMNS).agg(
            count("*").alias(KEY_ROWS), first_line
        )
        distinct_lines = materialise(
            distinct_lines.select(*_FINGERPRINT_COLUMNS, KEY_ROWS, "first.*")
        )
        originals = distinct_lines.where(col(KEY_ROWS) > 1).drop("segments")
        originals = originals.withColumnsRenamed(
            dict(zip(_LINE_KEY, _EARLIER_LINE_KEY))
        )
        duplicates = _match_to_earliest(
            lines.drop("segments"), Lookup.store(originals, _FINGERPRINT_COLUMNS)
        )
        if max_edits:
            duplicates = duplicates.union(
                _find_near_duplicate_lines(
                    _find_candidate_lines(corpus, distinct_lines), max_edits
                )
            )
        return materialise(duplicates)


def _match_to_earliest(lines: DataFrame, earliest: Lookup) -> DataFrame:
    """Join each line to the earliest line with the same key, excluding self-matches."""
    pairs = bloom_inner_join(earliest, lines).select(*_LINE_KEY, *_EARLIER_LINE_KEY)
    return pairs.where("doc_id <> earlier_doc_id OR line_no <> earlier_line_no")


def _find_candidate_lines(corpus: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the distinct lines that share a segment with another line, with their `text`."""
    segments = distinct_lines.select(*_LINE_KEY, explode("segments").alias("segment"))
    candidate_keys = materialise(
        filter_duplicate_keys(segments, "segment").select(*_LINE_KEY).distinct()
    )
    lines = filter_by_id(corpus, candidate_keys, keep=True).select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "text")
    )
    return materialise(
        lines.join(candidate_keys.hint("shuffle_hash"), _LINE_KEY, "left_semi")
    )


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    gap_cols = [f"gap_{n}" for n in range(max_edits)]
    schema_fields = [
        "doc_id long, line_no int, variant long, n_words int",
        *(f"{g} int" for g in gap_cols),
    ]
    variants = lines.mapInArrow(
        partial(_generate_deletion_variants, max_edits=max_edits),
        ", ".join(schema_fields),
    )
    shared_variants = filter_duplicate_keys(variants, "variant")
    # Each unused edit allows a matching line to have one extra word at any position.
    all_positions = sequence(lit(0), "n_words")
    for gap_col in gap_cols:
        positions = when(col(gap_col).isNull(), all_positions).otherwise(array(gap_col))
        shared_variants = shared_variants.withColumn(gap_col, explode(positions))
    pattern = xxhash64("variant", sort_array(array(*gap_cols))).alias("pattern")
    patterns = materialise(shared_variants.select(*_LINE_KEY, pattern))
    first_line = F.min(struct(*_LINE_KEY))
    first_line_cols = [
        first_line[name].alias(alias)
        for name, alias in zip(_LINE_KEY, _EARLIER_LINE_KEY)
    ]
    earliest = Lookup.aggregate(patterns, ["pattern"], *first_line_cols, min_rows=2)
    pairs = materialise(_match_to_earliest(patterns, earliest).distinct())

    @arrow_udf("boolean")
    def is_near_duplicate(texts: pa.Array, earlier_texts: pa.Array) -> pa.Array:
        text_pairs = zip(
            texts.cast(pa.binary()).to_pylist(),
            earlier_texts.cast(pa.binary()).to_pylist(),
        )
        return pa.array(
            [
                is_within_edit_distance(a.split(), b.split(), max_edits)
                for a, b in text_pairs
            ],
            "bool",
        )

    pairs = salted_join(
        pairs,
        lines.toDF(*_EARLIER_LINE_KEY, "earlier_text"),
        _EARLIER_LINE_KEY,
        _LINE_KEY,
    )
    verified = pairs.join(lines.hint("shuffle_hash"), _LINE_KEY).where(
        is_near_duplicate("text", "earlier_text")
    )
    earliest_matches = verified.groupBy(*_LINE_KEY).agg(
        F.min(struct(*_EARLIER_LINE_KEY)).alias("earlier")
    )
    return earliest_matches.select(*_LINE_KEY, "earlier.*")


def _fingerprint_lines(
    batches: Iterator[pa.RecordBatch], max_edits: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Compute a 128-bit fingerprint and the segment hashes for every non-blank line."""
    for chunk in iter_text_chunks(batches):
        lines = pc.split_pattern(chunk["text"], "\n")
        doc_indices, line_no = expand_group_indices(
            pc.list_value_length(lines).to_numpy()
        )
        words = TextBuffer.of(lines.flatten()).split()
        hashes, counts = words.hashes(), words.counts()
        rolling_hash = RollingHash(hashes)
        has_min_words = counts >= min_words
        segments = np.sort(
            _segments(
                rolling_hash,
                words.bounds[:-1][has_min_words],
                counts[has_min_words],
                max_edits,
            )
        )
        is_distinct = np.ones(segments.shape, bool)
        is_distinct[:, 1:] = segments[:, 1:] != segments[:, :-1]
        n_segments = np.zeros_like(counts)
        n_segments[has_min_words] = is_distinct.sum(axis=1)
        columns = {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "line_no": line_no.astype(np.int32),
            "hash_1": rolling_hash.of(words.bounds[:-1], words.bounds[1:]).view(
                np.int64
            ),
            "hash_2": group_sums(
                mix_hash(hashes, expand_group_indices(counts)[1]), words.bounds
            ).view(np.int64),
            "segments": to_list_array(segments[is_distinct].view(np.int64), n_segments),
        }
        yield pa.record_batch(columns).filter(counts > 0)


def _segments(
    rolling_hash: RollingHash, starts: np.ndarray, counts: np.ndarray, k: int
) -> np.ndarray:
    """Return a row of segment hashes per line, such that lines within `k` edits share a hash.

    If the shorter line is split into `k + 1` segments, some segment `i` is unedited, with at most
    `i` edits before it and `k - i` after it, which bounds its shift in the longer line (Li, Deng,
    Wang and Feng, 2011). Each line is hashed as the longer line for every possible length difference.
    """
    columns, ends = [], starts + counts
    for length_diff in range(k + 1):
        boundaries = [
            starts + (counts - length_diff) * i // (k + 1) for i in range(k + 2)
        ]
        for i in range(k + 1):
            for shift in range(
                max(-i, length_diff - (k - i)), min(i, length_diff + (k - i)) + 1
            ):
                start, end = np.clip(
                    [boundaries[i] + shift, boundaries[i + 1] + shift], starts, ends
                )
                columns.append(mix_hash(rolling_hash.of(start, end), i))
    return np.column_stack(columns)


def _generate_deletion_variants(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the hash and gap positions of every line variant with up to `max_edits` words deleted."""
    for chunk in iter_text_chunks(batches):
        words = TextBuffer.of(chunk["text"]).split()
        rolling_hash = RollingHash(words.hashes())
        all_lines = np.arange(chunk.num_rows)
        empty_hashes = np.zeros(len(all_lines), np.uint64)
        variants = _expand_deletions(
            rolling_hash,
            words.bounds,
            all_lines,
            words.bounds[:-1],
            empty_hashes,
            [],
            max_edits,
        )
        for line_indices, variant_hashes, gaps in variants:
            null_padding = [pa.nulls(len(line_indices), pa.int32())] * (
                max_edits - len(gaps)
            )
            gap_arrays = [gap.astype(np.int32) for gap in gaps] + null_padding
            yield pa.record_batch(
                {name: chunk[name].take(line_indices) for name in _LINE_KEY}
                | {"variant": variant_hashes.view(np.int64)}
                | {
                    "n_words": (words.counts()[line_indices] - len(gaps)).astype(
                        np.int32
                    )
                }
                | {f"gap_{n}": gap_array for n, gap_array in enumerate(gap_arrays)}
            )


def _expand_deletions(
    rolling_hash: RollingHash,
    bounds: np.ndarray,
    line_indices: np.ndarray,
    suffix_start: np.ndarray,
    prefix_hash: np.ndarray,
    gaps: list[np.ndarray],
    max_edits: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Recursively yield variants that extend `prefix_hash`, deleting words from `suffix_start` on."""
    end = bounds[line_indices + 1]
    n_kept = suffix_start - bounds[line_indices] - len(gaps)
    yield line_indices, prefix_hash + rolling_hash.of(
        suffix_start, end
    ) * rolling_hash.powers[n_kept], gaps
    if len(gaps) == max_edits:
        return
    for batch_slice in slice_by_weight(end - suffix_start, _VARIANTS_PER_BATCH):
        row, offset = expand_group_indices((end - suffix_start)[batch_slice])
        row += batch_slice.start
        deleted_pos = suffix_start[row] + offset
        next_hash = (
            prefix_hash[row]
            + rolling_hash.of(suffix_start[row], deleted_pos)
            * rolling_hash.powers[n_kept[row]]
        )
        next_gaps = [*(gap[row] for gap in gaps), n_kept[row] + offset]
        yield from _expand_deletions(
            rolling_hash,
            bounds,
            line_indices[row],
            deleted_pos + 1,
            next_hash,
            next_gaps,
            max_edits,
        )


def _drop_lines(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    doc_indices = pc.list_parent_indices(numbers).to_numpy()
    keep_mask = np.ones(len(lines.values), bool)
    keep_mask[lines.offsets.to_numpy()[doc_indices] + numbers.flatten().to_numpy()] = (
        False
    )
    remaining_lines = to_list_array(
        lines.values.filter(keep_mask), group_sums(keep_mask, lines.offsets.to_numpy())
    )
    return pc.if_else(texts.is_valid(), pc.binary_join(remaining_lines, "\n"), None)
