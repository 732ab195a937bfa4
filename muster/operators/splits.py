"""Reproducible samples, holdouts and folds of exact size.

Rows are ordered by a seeded hash of their id. Only the hash values at the split boundaries are
looked up, so split assignment is a per-row comparison: it needs no sort or shuffle, and the
result does not depend on the table's partitioning or storage layout.
"""

import math
import warnings
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from muster.functions.binning import bin_index
from muster.functions.categories import case_when
from muster.functions.randomness import draw_sql
from muster.operators.ordering import top_n_rows
from muster.operators.quantiles import SortedColumns

MAX_CLASSES = 100


def sample_exactly(df: DataFrame, id_col: str, n: int, seed: int) -> DataFrame:
    """Sample `n` rows without replacement, or all if there are fewer, numbered in `draw_no`."""
    hashed_df = df.withColumn("_draw", expr(draw_sql(id_col, "sample", seed)))
    return top_n_rows(hashed_df, ["_draw", id_col], n, "draw_no").drop("_draw")


def holdout_flag(df: DataFrame, id_col: str, fraction: float, seed: int) -> Column:
    """Return a column that is true for exactly `ceil(fraction * row count)` random rows of `df`."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The holdout share must lie between 0 and 1, not {fraction}.")

    def compute_sizes(n_rows: int) -> list[int]:
        n_holdout = math.ceil(n_rows * Fraction(str(fraction)))
        return [n_holdout, n_rows - n_holdout]

    return (
        _random_split_index(df, draw_sql(id_col, "holdout", seed), compute_sizes) == 1
    )


def shuffled_fold(df: DataFrame, id_col: str, n_folds: int, seed: int) -> Column:
    """Assign rows to random folds 1 to `n_folds`, whose sizes differ by at most 1."""
    return _random_split_index(
        df, draw_sql(id_col, "folds", seed), lambda n: _even_split_sizes(n, n_folds)
    )


def stratified_fold(
    df: DataFrame, id_col: str, label_col: str, n_folds: int, seed: int
) -> Column:
    """Assign rows to folds 1 to `n_folds`, whose sizes differ by at most 1 per class and overall."""
    classes = [
        row[0]
        for row in df.select(label_col).distinct().limit(MAX_CLASSES + 1).collect()
    ]
    if len(classes) > MAX_CLASSES:
        raise ValueError(
            f"Cannot stratify by {label_col}: it has more than {MAX_CLASSES} classes."
        )
    class_filters = {
        f"class_{i}": col(label_col).eqNullSafe(value)
        for i, value in enumerate(sorted(classes, key=repr))
    }
    hash_sql = draw_sql(id_col, "stratified folds", seed)
    class_hashes_df = df.select(
        *[
            when(cond, expr(hash_sql)).alias(name)
            for name, cond in class_filters.items()
        ]
    )
    sorted_hashes = SortedColumns(class_hashes_df, list(class_filters))
    # Assign remainder rows round-robin, starting each class where the previous one stopped.
    offsets = accumulate(sorted_hashes.counts.values(), initial=0)
    fold_sizes = {
        name: _even_split_sizes(n_rows, n_folds, first_spare=offset)
        for (name, n_rows), offset in zip(sorted_hashes.counts.items(), offsets)
    }
    folds = _assign_splits(sorted_hashes, hash_sql, fold_sizes)
    return case_when(
        [(class_filters[name], fold) for name, fold in folds.items()]
    ).cast("int")


def _random_split_index(
    df: DataFrame, hash_sql: str, compute_sizes: Callable[[int], list[int]]
) -> Column:
    """Return each row's 1-based split index. `compute_sizes` maps the row count to split sizes."""
    sorted_hashes = SortedColumns(df.selectExpr(f"{hash_sql} AS draw"), ["draw"])
    return _assign_splits(
        sorted_hashes, hash_sql, {"draw": compute_sizes(sorted_hashes.counts["draw"])}
    )["draw"]


def _even_split_sizes(n_rows: int, n_splits: int, first_spare: int = 0) -> list[int]:
    if n_splits < 2:
        raise ValueError(f"At least two folds are needed, not {n_splits}.")
    base_size, remainder = divmod(n_rows, n_splits)
    return [
        base_size + ((i - first_spare) % n_splits < remainder) for i in range(n_splits)
    ]


def _assign_splits(
    sorted_hashes: SortedColumns,
    hash_sql: str,
    split_sizes: Mapping[str, Sequence[int]],
) -> dict[str, Column]:
    """Return a 1-based split index expression per hash column, filling splits in hash order."""
    boundary_ranks = {
        name: list(accumulate(sizes[:-1])) for name, sizes in split_sizes.items()
    }
    boundary_values = sorted_hashes.at(
        {
            name: [rank for rank in ranks if rank]
            for name, ranks in boundary_ranks.items()
        }
    )
    split_indices = {}
    for name, ranks in boundary_ranks.items():
        cut_points = [boundary_values[name][rank] for rank in ranks if rank]
        split_indices[name] = bin_index(hash_sql, cut_points) + ranks.count(0) + 1
    return split_indices


@dataclass(frozen=True)
class Examples:
    """Feature and label DataFrames keyed by the same id. `labels` is None for unlabelled data."""

    features: DataFrame
    labels: DataFrame | None


@dataclass(frozen=True)
class Dataset:
    """A table prepared for training. Without a split, `fitting` and `holdout` are None."""

    rows: DataFrame
    everything: Examples
    fitting: Examples | None = None
    holdout: Examples | None = None


def split_dataset(
    df: DataFrame,
    id_col: str,
    label_col: str,
    *,
    holdout_share: float = 0.3,
    seed: int = 123,
    keep_label: bool = False,
    predict_only: bool = False,
) -> Dataset:
    """Separate features from labels and split off a holdout set, flagged as `held_out` in `rows`.

    No holdout is created if the label column is absent or `predict_only` is set.
    `keep_label` retains the label in the features, for stages that are fitted on it.
    """
    if label_col not in df.columns:
        return Dataset(df, Examples(df, None))
    if keep_label:
        warnings.warn(
            f"{label_col} stays among the features; drop it before training.",
            stacklevel=2,
        )

    def to_examples(split_df: DataFrame) -> Examples:
        return Examples(
            split_df if keep_label else split_df.drop(label_col),
            split_df.select(id_col, label_col),
        )

    if predict_only:
        return Dataset(df, to_examples(df))
    is_holdout = holdout_flag(df, id_col, holdout_share, seed)
    return Dataset(
        df.withColumn("held_out", is_holdout),
        to_examples(df),
        fitting=to_examples(df.where(~is_holdout)),
        holdout=to_examples(df.where(is_holdout)),
    )
