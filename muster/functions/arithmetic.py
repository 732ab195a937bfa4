"""Row-wise arithmetic expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide, when

from muster.functions.sqltext import quote


def row_sum(columns: Sequence[str]) -> Column:
    """Return the row-wise sum of `columns`, or null if any of them is null."""
    return expr(" + ".join(map(quote, columns)))


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of `columns`, or null if any of them is null."""
    return row_sum(columns) / len(columns)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip `value` to the inclusive range [`lower`, `upper`], preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(part * 100.0, total)
