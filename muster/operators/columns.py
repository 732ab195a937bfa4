"""Column selection by type, and metadata that distinguishes category codes from numeric values."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, NumericType, StructField

_LEVEL_COUNT_KEY = "categorical_levels"


def as_categorical(code: Column, name: str, n_levels: int) -> Column:
    """Alias a column of codes from -1 to `n_levels` - 1 and tag it as categorical.

    The tag is stored in column metadata, so it survives joins, checkpoints and Parquet round trips.
    """
    return code.alias(name, metadata={_LEVEL_COUNT_KEY: n_levels})


def is_categorical(field: StructField) -> bool:
    """Return whether the column's metadata tags it as categorical."""
    return _LEVEL_COUNT_KEY in field.metadata


def get_level_count(field: StructField) -> int:
    """Return the number of levels in a categorical column, excluding the unknown-value code."""
    return field.metadata[_LEVEL_COUNT_KEY]


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns with any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def numeric_columns(
    df: DataFrame, exclude: Collection[str] = (), *, with_codes: bool = False
) -> list[str]:
    """Return the numeric columns not in `exclude`, skipping categoricals unless `with_codes`."""
    return [
        name
        for name in columns_of_type(df, NumericType)
        if name not in exclude and (with_codes or not is_categorical(df.schema[name]))
    ]
