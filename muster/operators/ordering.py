"""Row numbers and running totals that avoid moving a whole table or group to a single partition.

Both range-partition by the sort order, compute within each partition, and add per-partition offsets.
Spark samples the data to pick range boundaries, so it is checkpointed before being read twice.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from muster.functions.binning import element_at_index
from muster.operators.joins import join_on
from muster.workspace import materialise

_RANGE_COL = "_range"


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a consecutive, 1-based bigint row number, ordered by `order_by`."""
    partitioned = materialise(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                _RANGE_COL: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned.groupBy(_RANGE_COL).agg(count("*"), F.min(output_col)).collect()
    )
    start_rows = accumulate((size for _, size, _ in partition_stats), initial=1)
    offsets = [0] * (partition_stats[-1][_RANGE_COL] + 1 if partition_stats else 1)
    for (partition_id, _, first_id), start_row in zip(partition_stats, start_rows):
        offsets[partition_id] = start_row - first_id
    return partitioned.withColumn(
        output_col, col(output_col) + element_at_index(offsets, col(_RANGE_COL))
    ).drop(_RANGE_COL)


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Sequence[str],
) -> DataFrame:
    """Add each group's inclusive running total, `<amount>_through`, and its sum, `<amount>_total`.

    `order_by` must be unique within each group. Scales to any number and size of groups.
    """
    partitioned = materialise(
        df.repartitionByRange(*by, *order_by).withColumn(
            _RANGE_COL, spark_partition_id()
        )
    )
    window = Window.partitionBy(*by, _RANGE_COL).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = []
    for amount in amounts:
        preceding_sum = zeroifnull(f"_earlier_{amount}")
        other_sum = zeroifnull(f"_other_{amount}")
        totals.append(
            (F.sum(amount).over(running_window) + preceding_sum).alias(
                f"{amount}_through"
            )
        )
        totals.append(
            (F.sum(amount).over(full_window) + other_sum).alias(f"{amount}_total")
        )
    offsets = broadcast(_compute_cross_range_sums(partitioned, by, amounts))
    return join_on(partitioned, offsets, [*by, _RANGE_COL], "left").select(
        *df.columns, *totals
    )


def _compute_cross_range_sums(
    partitioned: DataFrame, by: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """For each partition of a multi-partition group, sum the preceding and all other partitions.

    Only a partition's first and last groups can cross a boundary, so each yields at most two rows.
    """
    partial_sums = partitioned.groupBy(*by, _RANGE_COL).agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(_RANGE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = partial_sums.select(
        *by,
        _RANGE_COL,
        count("*").over(group_window).alias("_pieces"),
        *[
            F.sum(name).over(preceding_window).alias(f"_earlier_{name}")
            for name in amounts
        ],
        *[
            (F.sum(name).over(group_window) - col(name)).alias(f"_other_{name}")
            for name in amounts
        ],
    )
    return sums.where(col("_pieces") > 1).drop("_pieces")


def add_report_rank(
    report: DataFrame, order_by: Sequence[Column | str], output_col: str = "place"
) -> DataFrame:
    """Add row numbers in a single partition. Only for reports whose size is bounded."""
    return report.withColumn(output_col, row_number().over(Window.orderBy(*order_by)))


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str = "place"
) -> DataFrame:
    """Return the top `n` rows by `order_by` with their rank. Each task emits only its top `n`."""
    return add_report_rank(df.orderBy(*order_by).limit(n), order_by, output_col)
