"""Approximate column profiling in a single scan that shuffles only fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    spark_partition_id,
    when,
    zeroifnull,
)

from muster.functions.sqltext import quote
from muster.operators.profiling import QUARTILES, aggregate_to_rows
from muster.operators.quantiles import MERGE_LANES, sketch_quantiles
from muster.operators.reshape import melt_measures, union_all

# 2^14 HyperLogLog registers have a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# Tracking this many values bounds the error of each count to 0.03% of the row count.
_TRACKED_VALUES = 10_000


def approximate_quartiles(
    df: DataFrame, features: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Return each numeric column's exact count, min and max, and quartiles within `rank_error`."""
    values_df = melt_measures(df, features).withColumnRenamed("measure", "feature")
    summary_df = sketch_quantiles(
        values_df, ["feature"], "value", QUARTILES.values(), rank_error
    )
    all_features_df = df.sparkSession.tvf.explode(lit(list(features))).toDF("feature")
    return all_features_df.join(summary_df, "feature", "left").select(
        "feature",
        zeroifnull("n_known").alias("n_present"),
        col("low").alias("min_value"),
        *[col("quantiles")[i].alias(name) for i, name in enumerate(QUARTILES)],
        col("high").alias("max_value"),
    )


def approximate_text_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's exact count, approximate distinct count and approximate mode."""
    partial_aggs, merge_aggs = [], []
    for i, name in enumerate(columns):
        quoted_col = quote(name)
        # Hash the values first because the HLL sketch ignores empty strings.
        hash_sql = f"if({quoted_col} IS NULL, NULL, xxhash64({quoted_col}))"
        partial_aggs += [
            f"count({quoted_col}) AS count_{i}",
            f"hll_sketch_agg({hash_sql}, {_DISTINCT_PRECISION}) AS distinct_{i}",
            f"approx_top_k_accumulate({quoted_col}, {_TRACKED_VALUES}) AS frequent_{i}",
            f"min({quoted_col}) AS least_{i}",
        ]
        # Request the top two items because the most frequent one may be null.
        top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(frequent_{i}, {_TRACKED_VALUES}), 2)"
        merge_aggs.append(
            {
                "column_name": lit(name),
                "n_present": zeroifnull(F.sum(f"count_{i}")),
                "approx_distinct": hll_sketch_estimate(hll_union_agg(f"distinct_{i}")),
                "best": expr(top_k_sql),
                "least": F.min(f"least_{i}"),
            }
        )
    # Merging requires at least one sketch, so append an all-null row in case the input is empty.
    padded_df = union_all([df, df.sparkSession.range(0, 1, numPartitions=1).select()])
    sketches_df = padded_df.groupBy(spark_partition_id() % MERGE_LANES).agg(
        *map(expr, partial_aggs)
    )
    top_entry = get(F.filter("best", lambda entry: entry["item"].isNotNull()), 0)
    # If no count exceeds the sketch's error bound, any value is valid, so fall back to the minimum.
    return aggregate_to_rows(sketches_df, merge_aggs).select(
        "column_name",
        "n_present",
        "approx_distinct",
        coalesce(top_entry["item"], "least").alias("top_value"),
        coalesce(top_entry["count"], when(col("n_present") > 0, 1)).alias("top_count"),
    )
