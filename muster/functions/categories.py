"""Expressions for indicator flags and for mapping values and ranges to categories."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def case_when(cases: Sequence[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first case whose condition is true, or `default`."""
    if not cases:
        return lit(default)
    result = when(*cases[0])
    for condition, value in cases[1:]:
        result = result.when(condition, value)
    return result.otherwise(default)


def map_to_groups(
    value: Column, groups: Mapping[Any, Sequence], default: Any = None
) -> Column:
    """Map a value to its group name. Unmatched values get `default` if set, or are unchanged."""
    cases = [(value.isin(*members), group) for group, members in groups.items()]
    return case_when(cases, value if default is None else default)


def band(
    value: Column, ranges: Mapping[Any, tuple[float, float]], default: Any = None
) -> Column:
    """Return the name of the first inclusive range that contains the value, or `default`."""
    return case_when(
        [(value.between(*bounds), name) for name, bounds in ranges.items()], default
    )
