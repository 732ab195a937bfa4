"""Histograms and kernel density estimates of numeric columns, as DataFrames ready for plotting."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, stddev, zeroifnull

from muster.operators.joins import broadcast_if_small, join_on
from muster.operators.reshape import melt_measures
from muster.workspace import materialise

# Values are binned into weighted points at 1/256 of a bandwidth, and the kernel is truncated at 10
# bandwidths. The combined approximation error is at most 0.02% of the curve's peak density.
_CELLS_PER_BANDWIDTH = 256
_KERNEL_RADIUS = 10


def histogram(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = (), n_bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram over each measure's range per group, including empty bins.

    The maximum falls in the last bin. Groups with fewer than two distinct values are omitted.
    """
    keys = ["measure", *by]
    values = melt_measures(df, measures, by)
    ranges = _compute_range_stats(values, keys)
    bin_no = expr(
        f"int(least(floor({n_bins} * (value - low) / (high - low)), {n_bins - 1}))"
    )
    counts = (
        join_on(values, broadcast_if_small(ranges), keys)
        .groupBy(*keys, bin_no.alias("bin_no"))
        .agg(count("*").alias("n_rows"))
    )
    bins = ranges.withColumn("bin_no", explode(expr(f"sequence(0, {n_bins - 1})")))
    width = (col("high") - col("low")) / n_bins
    n_rows = zeroifnull("n_rows")
    return join_on(bins, counts, [*keys, "bin_no"], "left").select(
        *keys,
        "bin_no",
        (col("low") + col("bin_no") * width).alias("lower_edge"),
        (col("low") + (col("bin_no") + 1) * width).alias("upper_edge"),
        n_rows.alias("n_rows"),
        (n_rows / (col("n") * width)).alias("density"),
    )


def kernel_density(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = (), n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per measure and group, with Scott's bandwidth.

    Each curve has `n_points` evenly spaced points and extends three bandwidths past the data range.
    Rows are pre-aggregated into narrow cells, so the kernel is evaluated per cell, not per row.
    """
    keys = ["measure", *by]
    values = melt_measures(df, measures, by)
    curves = (
        _compute_range_stats(values, keys)
        .withColumn("bandwidth", expr("std * pow(n, -0.2D)"))
        .selectExpr(
            *keys,
            "n",
            "bandwidth",
            "low - 3 * bandwidth AS start",
            f"(high - low + 6 * bandwidth) / {n_points - 1} AS step",
        )
    )
    cell = expr(f"floor((value - start) / bandwidth * {_CELLS_PER_BANDWIDTH})")
    cells = (
        join_on(values, broadcast_if_small(curves), keys)
        .groupBy(*keys, "bandwidth", "step", cell)
        .agg(count("*").alias("weight"), expr("avg(value - start)").alias("centre"))
    )
    points_in_radius = expr(
        f"sequence(int(greatest(floor((centre - {_KERNEL_RADIUS} * bandwidth) / step), 0)),"
        f" int(least(ceil((centre + {_KERNEL_RADIUS} * bandwidth) / step), {n_points - 1})))"
    )
    kernel = expr("exp(-0.5D * pow((point_no * step - centre) / bandwidth, 2))")
    kernel_sums = (
        cells.withColumn("point_no", explode(points_in_radius))
        .groupBy(*keys, "point_no")
        .agg(F.sum(col("weight") * kernel).alias("mass"))
    )
    points = curves.withColumn(
        "point_no", explode(expr(f"sequence(0, {n_points - 1})"))
    )
    scale = col("n") * col("bandwidth") * math.sqrt(2 * math.pi)
    return join_on(points, kernel_sums, [*keys, "point_no"], "left").select(
        *keys,
        "point_no",
        expr("start + point_no * step").alias("x"),
        "bandwidth",
        (zeroifnull("mass") / scale).alias("density"),
    )


def _compute_range_stats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count, min, max and standard deviation of each non-constant group."""
    ranges = values.groupBy(*keys).agg(
        count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        stddev("value").alias("std"),
    )
    return materialise(ranges.where("low < high"))
