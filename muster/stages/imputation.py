"""Constant and median imputation. Both null and NaN are treated as missing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, zeroifnull
from pyspark.sql.types import IntegralType

from muster.functions.missing import known, measure
from muster.functions.sqltext import quoted_col
from muster.operators.columns import numeric_columns
from muster.operators.joins import KEY_ROWS, Lookup
from muster.operators.quantiles import group_medians, median, sketch_quantiles
from muster.stages.base import Learner, Step


class ConstantImputer(Step):
    """Imputes missing values in one column with a constant."""

    target: str
    value: str | float | None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        imputed_col = coalesce(known(dataset.schema[self.target]), lit(self.value))
        return dataset.withColumn(self.target, imputed_col)


class NumericConstantImputer(Step):
    """Imputes missing values with a constant in all numeric columns not listed in `exclude`.

    Column types and metadata are preserved, but integers widen to double if `value` is fractional.
    """

    value: float
    exclude: Sequence[str] = ()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = {name: quoted_col(name) for name in dataset.columns}
        for name in numeric_columns(dataset, self.exclude, with_codes=True):
            field = dataset.schema[name]
            needs_widening = (
                isinstance(field.dataType, IntegralType) and self.value % 1 != 0
            )
            fill_value = lit(self.value).cast(
                "double" if needs_widening else field.dataType
            )
            columns[name] = coalesce(known(field), fill_value).alias(
                name, metadata=field.metadata
            )
        return dataset.select(*columns.values())


class CohortMedianImputer(Learner):
    """Imputes all of a column's missing values with its exact median under SQL filter `cohort`."""

    target: str
    cohort: str = "true"

    def _fit(self, dataset: DataFrame) -> ConstantImputer:
        return ConstantImputer(
            self.target, median(dataset.where(self.cohort), self.target)
        )


class GroupMedianImputer(Learner):
    """Computes a column's median per group, either exactly or approximately within `rank_error`."""

    target: str
    keys: Sequence[str]
    id_col: str
    rank_error: float | None = None
    keep_count: bool = False

    def _fit(self, dataset: DataFrame) -> "GroupMedians":
        if self.rank_error is None:
            medians_df = group_medians(dataset, self.keys, self.target)
        else:
            quantiles_df = sketch_quantiles(
                dataset, self.keys, self.target, [0.5], self.rank_error
            )
            medians_df = quantiles_df.withColumn("median", col("quantiles")[0])
        lookup_df = medians_df.select(
            *self.keys,
            col("n_known").alias(KEY_ROWS),
            *(["n_known"] if self.keep_count else []),
            col("median").alias(f"median_{self.target}"),
        )
        return GroupMedians(
            self.target, Lookup.store(lookup_df, self.keys), self.id_col
        )


class GroupMedians(Step):
    """Adds the group's `median_<target>` and imputes with it. Unseen groups are not imputed.

    If fitted with `keep_count`, `n_known` is the number of values used to compute the median.
    """

    target: str
    medians: Lookup
    id_col: str

    def _transform(self, dataset: DataFrame) -> DataFrame:
        updated_cols = {
            self.target: coalesce(measure(self.target), f"median_{self.target}")
        }
        if "n_known" in self.medians.values:
            updated_cols["n_known"] = zeroifnull("n_known")
        joined_df = self.medians.attach(
            dataset, self.id_col, match_nulls=True, foreign=True
        )
        return joined_df.withColumns(updated_cols)
