"""Column profiling for any flat table. Each scan computes statistics for all columns at once."""

from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from muster.functions.arithmetic import percent
from muster.functions.missing import known, measure
from muster.operators.columns import columns_of_type
from muster.operators.joins import join_on
from muster.operators.quantiles import group_medians, interpolated_quantiles, median
from muster.operators.reshape import melt_levels, union_with_origin
from muster.workspace import materialise

QUARTILES = {"q25": Fraction(1, 4), "q50": Fraction(1, 2), "q75": Fraction(3, 4)}


def aggregate_to_rows(
    df: DataFrame, row_exprs: Sequence[dict[str, Column]]
) -> DataFrame:
    """Return one row per entry of `row_exprs`, computed in a single global aggregation."""
    structs = [
        struct(*[expr.alias(name) for name, expr in row.items()]) for row in row_exprs
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, counts and summary statistics.

    All statistics are exact. Numeric columns get moments and quartiles; all others are profiled
    as strings and get their most frequent value.
    """
    numeric_cols = columns_of_type(df, NumericType)
    stats_df = join_on(
        _compute_counts_and_moments(df, numeric_cols),
        _compute_distinct_stats(df, numeric_cols),
        ["column_name"],
        "left",
    )
    return join_on(
        stats_df, _compute_quartiles(df, numeric_cols), ["column_name"], "left"
    ).select(
        "column_name",
        "data_type",
        "n_rows",
        "n_present",
        zeroifnull("n_distinct").alias("n_distinct"),
        "top_value",
        "top_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def _compute_counts_and_moments(
    df: DataFrame, numeric_cols: Sequence[str]
) -> DataFrame:
    agg_funcs = {
        "mean_value": avg,
        "std_value": stddev,
        "min_value": F.min,
        "max_value": F.max,
    }
    null_double = lit(None).cast("double")
    row_exprs = [
        {
            "column_name": lit(field.name),
            "data_type": lit(field.dataType.simpleString()),
            "n_rows": count("*"),
            "n_present": count(known(field)),
        }
        | {
            name: (
                agg_func(measure(field.name))
                if field.name in numeric_cols
                else null_double
            )
            for name, agg_func in agg_funcs.items()
        }
        for field in df.schema
    ]
    return aggregate_to_rows(df, row_exprs)


def _compute_distinct_stats(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    sort_key = struct((-col("n_rows")).alias("rarity"), "level_text")
    return (
        level_counts(df, df.columns)
        .groupBy(col("feature").alias("column_name"))
        .agg(
            count("*").alias("n_distinct"),
            F.min(when(~col("feature").isin(*numeric_cols), sort_key)).alias("top"),
        )
        .withColumns(
            {"top_value": col("top.level_text"), "top_count": -col("top.rarity")}
        )
    )


def _compute_quartiles(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    quartiles = interpolated_quantiles(
        df, dict.fromkeys(numeric_cols, list(QUARTILES.values()))
    )
    schema = pa.schema(
        {"column_name": pa.string(), **dict.fromkeys(QUARTILES, pa.float64())}
    )
    rows = [
        {"column_name": name, **dict(zip(QUARTILES, values))}
        for name, values in quartiles.items()
    ]
    return df.sparkSession.createDataFrame(pa.Table.from_pylist(rows, schema))


def missing_counts(df: DataFrame) -> DataFrame:
    """Return the count and fraction of null and NaN values in each column."""
    row_exprs = []
    for field in df.schema:
        n_missing = count("*") - count(known(field))
        row_exprs.append(
            {
                "column_name": lit(field.name),
                "n_missing": n_missing,
                "missing_share": try_divide(n_missing, count("*")),
            }
        )
    return aggregate_to_rows(df, row_exprs)


def level_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows as `n_rows`, grouped by feature, non-missing level and the `by` columns."""
    return (
        melt_levels(df, features, by)
        .where(col("level_text").isNotNull())
        .groupBy("feature", "level_text", *by)
        .agg(count("*").alias("n_rows"))
    )


def value_counts(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each non-missing level's count and percentage of the feature's non-missing values."""
    counts_df = level_counts(df, features)
    totals_df = counts_df.groupBy("feature").agg(F.sum("n_rows").alias("total"))
    return (
        join_on(counts_df, broadcast(totals_df), ["feature"])
        .withColumn("pct", percent(col("n_rows"), col("total")))
        .drop("total")
    )


def compare_levels(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return `n_train` and `n_test` for each feature's non-missing levels in either table."""
    combined_df = union_with_origin(
        {"train": train_df.select(*features), "test": test_df.select(*features)}
    )
    return (
        melt_levels(combined_df, features, ["split"])
        .where(col("level_text").isNotNull())
        .groupBy("feature", "level_text")
        .agg(*[count_if(col("split") == s).alias(f"n_{s}") for s in ("train", "test")])
    )


def level_inventory(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Extend `compare_levels` with each level's splits and each feature's training cardinality."""
    levels_df = materialise(compare_levels(train_df, test_df, features))
    cardinality_df = levels_df.groupBy("feature").agg(
        count_if(col("n_train") > 0).alias("n_train_levels")
    )
    presence = (
        when(col("n_test") == 0, "train_only")
        .when(col("n_train") == 0, "test_only")
        .otherwise("both")
    )
    return join_on(
        levels_df.withColumn("presence", presence),
        broadcast(cardinality_df),
        ["feature"],
    )


def summarise_column(df: DataFrame, col_name: str, by: Sequence[str] = ()) -> DataFrame:
    """Return a column's counts, exact median, mean and standard deviation, overall or by group."""
    summary_df = df.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count(measure(col_name)).alias("n_known"),
        avg(measure(col_name)).alias("mean"),
        stddev(measure(col_name)).alias("std"),
    )
    if by:
        summary_df = join_on(
            summary_df, group_medians(df, by, col_name).drop("n_known"), by, "left"
        )
    else:
        summary_df = summary_df.withColumn(
            "median", lit(median(df, col_name)).cast("double")
        )
    stat_cols = [
        col(stat).alias(f"{stat}_{col_name}") for stat in ("median", "mean", "std")
    ]
    return summary_df.select(*by, "n_rows", "n_known", *stat_cols)
