"""Helpers to union, split and unpivot DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from muster.functions.missing import level_text, measure
from muster.functions.sqltext import quote


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_origin(
    named_dfs: Mapping[str, DataFrame], origin_col: str = "split"
) -> DataFrame:
    """Union named DataFrames, recording each row's source name in a leading `origin_col` column."""
    return union_all(
        df.select(lit(name).alias(origin_col), "*") for name, df in named_dfs.items()
    )


def filter_by_origin(df: DataFrame, name: str, origin_col: str = "split") -> DataFrame:
    """Return the rows of a `union_with_origin` result that came from the source `name`."""
    return df.where(col(origin_col) == name).drop(origin_col)


def melt_levels(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot features of any type into rows of `id_cols`, `feature` and `level_text`."""
    text_df = df.select(
        *id_cols, *[level_text(df.schema[name]).alias(name) for name in features]
    )
    return text_df.unpivot(
        list(id_cols), [quote(name) for name in features], "feature", "level_text"
    )


def melt_measures(
    df: DataFrame, measures: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into `id_cols`, `measure` and `value`, dropping missing values."""
    values_df = df.select(*id_cols, *[measure(name).alias(name) for name in measures])
    melted_df = values_df.unpivot(
        list(id_cols), [quote(name) for name in measures], "measure", "value"
    )
    return melted_df.where(col("value").isNotNull())
