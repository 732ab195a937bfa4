"""Expressions that treat both null and NaN as missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import DoubleType, FloatType, StructField

from muster.functions.sqltext import quoted_col, quote


def nan_to_null_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quote(name)}), NULL)"


def measure(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return expr(nan_to_null_sql(name))


def is_floating(field: StructField) -> bool:
    """Return whether the field has a floating-point type and can therefore contain NaN."""
    return isinstance(field.dataType, (FloatType, DoubleType))


def known(field: StructField) -> Column:
    """Replace NaN with null in a column of any type, preserving its type."""
    name = quote(field.name)
    return (
        expr(f"if(isnan({name}), NULL, {name})")
        if is_floating(field)
        else quoted_col(field.name)
    )


def level_text(field: StructField) -> Column:
    """Cast a column to string so that equal values match and missing values are null."""
    # Adding zero normalises -0.0 to 0.0.
    return (known(field) + 0 if is_floating(field) else known(field)).cast("string")
