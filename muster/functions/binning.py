"""Binning of numeric values by sorted bin edges."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit

from muster.functions.sqltext import literal


def bin_index(value_sql: str, edges: Sequence[float]) -> Column:
    """Return the zero-based index of the value's right-closed bin, or null for null input.

    The index is the number of `edges` strictly below the value. Edges must be in ascending order.
    """
    branches = [
        f"WHEN {value_sql} <= {literal(edge)} THEN {i}" for i, edge in enumerate(edges)
    ]
    return expr(
        f"CASE {' '.join(branches)} WHEN {value_sql} IS NOT NULL THEN {len(edges)} END"
    )


def element_at_index(values: Sequence[float], index: Column) -> Column:
    """Return the element of `values` at a zero-based index, or null if it is out of bounds."""
    if not values:
        return lit(None).cast("double")
    return get(expr(f"array({', '.join(map(literal, values))})"), index)
