"""Quantile binning of numeric columns. Bins are zero-indexed and right-inclusive."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, count_if, lit

from muster.functions.binning import bin_index, element_at_index
from muster.functions.missing import measure, nan_to_null_sql
from muster.operators.columns import as_categorical
from muster.operators.profiling import aggregate_to_rows
from muster.operators.quantiles import (
    interpolated_quantiles,
    observed_quantiles,
    sketch_quantiles,
)
from muster.operators.reshape import melt_measures
from muster.stages.base import Learner, Step


class QuantileBinner(Learner):
    """Fits `n_bins` - 1 cut points at observed values, evenly spaced from quantile 0.1 to 0.9.

    Each outer bin holds 10% of the values, so ten bins give deciles. Cuts are exact unless
    `rank_error` is set. Equal cuts are deduplicated; `keep_equal_cuts` keeps them as empty bins.
    """

    columns: Sequence[str]
    n_bins: int = 10
    rank_error: float | None = None
    keep_equal_cuts: bool = False
    suffix: str = "_bin"
    missing_bin: int | None = -1
    as_numbers: bool = True

    def _fit(self, dataset: DataFrame) -> "Bins":
        step = Fraction(8, 10) / max(self.n_bins - 2, 1)
        probabilities = [Fraction(1, 10) + n * step for n in range(self.n_bins - 1)]
        if self.rank_error is None:
            quantiles = observed_quantiles(
                dataset, dict.fromkeys(self.columns, probabilities)
            )
        else:
            melted_df = melt_measures(dataset, self.columns)
            quantiles_df = sketch_quantiles(
                melted_df, ["measure"], "value", probabilities, self.rank_error
            )
            quantiles = dict(quantiles_df.select("measure", "quantiles").collect())
        container_type = list if self.keep_equal_cuts else set
        cuts = {
            name: sorted(container_type(quantiles.get(name, ())))
            for name in self.columns
        }
        return Bins(cuts, self.suffix, self.missing_bin, self.as_numbers)


class Bins(Step):
    """Adds each value's bin index: the count of cuts strictly below it. Outer bins are unbounded."""

    cuts: Mapping[str, Sequence[float]]
    suffix: str = "_bin"
    missing_bin: int | None = -1
    as_numbers: bool = True

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bin_cols = {}
        for name, cuts in self.cuts.items():
            output_col = name + self.suffix
            bin_idx = coalesce(
                bin_index(nan_to_null_sql(name), cuts), lit(self.missing_bin)
            )
            bin_cols[output_col] = (
                bin_idx
                if self.as_numbers
                else as_categorical(bin_idx, output_col, len(cuts) + 1)
            )
        return dataset.withColumns(bin_cols)

    def occupancy(self, dataset: DataFrame) -> DataFrame:
        """Return the exact count of non-missing values per bin, omitting columns with none."""

        def count_at_or_below(name: str, cut: float | None, default: Column) -> Column:
            return default if cut is None else count_if(measure(name) <= cut)

        row_exprs = []
        for name, cuts in self.cuts.items():
            n_known = count(measure(name))
            for bin_idx, (lower, upper) in enumerate(zip([None, *cuts], [*cuts, None])):
                n_rows = count_at_or_below(name, upper, n_known) - count_at_or_below(
                    name, lower, lit(0)
                )
                row_exprs.append(
                    {
                        "measure": lit(name),
                        "bin_no": lit(bin_idx),
                        "lower_cut": lit(lower).cast("double"),
                        "upper_cut": lit(upper).cast("double"),
                        "n_rows": n_rows,
                        "n_known": n_known,
                    }
                )
        return aggregate_to_rows(dataset, row_exprs).where("n_known > 0")


class EqualFrequencyBinner(Learner):
    """Fits equal-frequency bins. `n_bins` maps each column to its number of bins.

    Edges are deduplicated interpolated quantiles, so a frequent value can result in fewer bins.
    """

    n_bins: Mapping[str, int]
    suffix: str = "_bin"
    missing_bin: int | None = None
    with_edges: bool = False

    def _fit(self, dataset: DataFrame) -> "Intervals":
        probabilities = {
            name: [Fraction(i, n) for i in range(n + 1)]
            for name, n in self.n_bins.items()
        }
        quantiles = interpolated_quantiles(dataset, probabilities)
        edges = {name: sorted(set(values)) for name, values in quantiles.items()}
        return Intervals(edges, self.suffix, self.missing_bin, self.with_edges)


class Intervals(Step):
    """Adds each value's bin index and, optionally, its edges as `<column>_lower` and `_upper`.

    Out-of-range values are assigned to the nearest bin.
    """

    edges: Mapping[str, Sequence[float]]
    suffix: str
    missing_bin: int | None
    with_edges: bool

    def _transform(self, dataset: DataFrame) -> DataFrame:
        new_cols = {}
        for name, edges in self.edges.items():
            bin_idx = bin_index(nan_to_null_sql(name), edges[1:-1])
            new_cols[name + self.suffix] = coalesce(bin_idx, lit(self.missing_bin))
            if self.with_edges:
                new_cols[f"{name}_lower"] = element_at_index(edges, bin_idx)
                new_cols[f"{name}_upper"] = element_at_index(
                    edges[1:] or edges, bin_idx
                )
        return dataset.withColumns(new_cols)
