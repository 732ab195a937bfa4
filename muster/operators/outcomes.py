"""Breakdowns of a binary label by feature, cohort and group."""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from muster.functions.arithmetic import percent
from muster.functions.missing import level_text
from muster.operators.joins import Lookup
from muster.operators.profiling import aggregate_to_rows
from muster.operators.reshape import melt_levels
from muster.workspace import materialise

MISSING_LEVEL = "(missing)"
MAX_CROSSTAB_COLUMNS = 1000


def rate_by_combination(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return `n_rows` and the mean label, `rate`, for each observed combination of the features."""
    return df.groupBy(*features).agg(
        count("*").alias("n_rows"), avg(label).alias("rate")
    )


def rate_by_feature(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Return `n_rows` and `rate` per level of each feature. Missing values form their own level."""
    levels = melt_levels(df, features, [label]).fillna({"level_text": MISSING_LEVEL})
    return rate_by_combination(levels, ["feature", "level_text"], label)


def rate_by_pair(
    df: DataFrame, features: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return `n_labelled` and `rate` for each feature pair and each pair of non-missing levels.

    The input is pre-aggregated to one row per combination of all features, so only those rows are
    exploded into pairs.
    """
    cells = df.groupBy(*by, *features).agg(
        count(label).alias("_n"), F.sum(label).alias("_positives")
    )
    level_exprs = {name: level_text(df.schema[name]) for name in features}
    pairs = [
        struct(
            lit(a).alias("feature_a"),
            lit(b).alias("feature_b"),
            level_exprs[a].alias("level_a"),
            level_exprs[b].alias("level_b"),
        )
        for a, b in combinations(features, 2)
    ]
    return (
        cells.select(*by, inline(array(*pairs)), "_n", "_positives")
        .dropna(subset=["level_a", "level_b"])
        .groupBy(*by, "feature_a", "feature_b", "level_a", "level_b")
        .agg(
            F.sum("_n").alias("n_labelled"),
            try_divide(F.sum("_positives"), F.sum("_n")).alias("rate"),
        )
    )


def class_balance(
    df: DataFrame, cohorts: Mapping[str, Column], label: str
) -> DataFrame:
    """Return the count and percentage of both classes in each named cohort. Cohorts may overlap."""
    rows = []
    for name, is_member in cohorts.items():
        for outcome in (0, 1):
            n_rows = count_if(is_member & (col(label) == outcome))
            rows.append(
                {
                    "cohort": lit(name),
                    label: lit(outcome),
                    "n_rows": n_rows,
                    "pct": percent(n_rows, count_if(is_member)),
                }
            )
    return aggregate_to_rows(df, rows)


def crosstab(df: DataFrame, row_col: str, pivot_col: str) -> DataFrame:
    """Return `n_rows` and row-wise `pct` by `row_col` and non-null `pivot_col`, with empty cells."""
    cells = materialise(
        df.dropna(subset=[pivot_col]).groupBy(row_col, pivot_col).count()
    )
    levels = (
        cells.select(pivot_col).distinct().limit(MAX_CROSSTAB_COLUMNS + 1).collect()
    )
    if len(levels) > MAX_CROSSTAB_COLUMNS:
        raise ValueError(
            f"{pivot_col} has more than {MAX_CROSSTAB_COLUMNS} levels to tabulate."
        )
    level_type = df.schema[pivot_col].dataType.simpleString()
    all_levels = lit([row[0] for row in levels]).cast(f"array<{level_type}>")
    n_rows = zeroifnull(try_element_at("counts", col(pivot_col)))
    return (
        cells.groupBy(row_col)
        .agg(
            map_from_entries(collect_list(struct(pivot_col, "count"))).alias("counts"),
            F.sum("count").alias("total"),
        )
        .withColumn(pivot_col, explode(all_levels))
        .select(
            row_col,
            pivot_col,
            n_rows.alias("n_rows"),
            percent(n_rows, col("total")).alias("pct"),
        )
    )


def group_purity(df: DataFrame, key: str, label: str) -> DataFrame:
    """Return `n_members`, `n_positive` and `group_rate` per group of two or more labelled rows.

    `members_at_rate` is the total member count across all groups with the same rate, which shows
    how many rows belong to single-class groups.
    """
    groups = materialise(
        df.dropna(subset=[label])
        .groupBy(key)
        .agg(count(key).alias("n_members"), F.sum(label).alias("n_positive"))
        .where(col("n_members") > 1)
        .withColumn("group_rate", col("n_positive") / col("n_members"))
    )
    rates = Lookup.aggregate(
        groups, ["group_rate"], F.sum("n_members").alias("members_at_rate")
    )
    return rates.attach(groups, key)
