"""Synthetic documents and helpers for the corpus tests."""

import random

from pyspark.sql import DataFrame

# Names that the operators use for their own intermediate and output columns.
COLLIDING_COLUMN_NAMES = """key n shard score tile pivot node weight line_no count row listed_id _salt _hit
    _lost _owner _route _hot _key_rows label start length class_id item_id odd.name""".split()


def random_words(rng: random.Random, n: int) -> list[str]:
    syllables = "ka lo mi ne su ta ré vo zu pi ño ch".split()
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n)]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with `n_edits` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randint(0, len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_deleted] = random_words(rng, n_inserted)
    return words


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each `doc_id` to its column value, or a tuple of values. Asserts that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
