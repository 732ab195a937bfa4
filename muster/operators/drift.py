"""Feature distribution drift between two DataFrames."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, ln

from muster.functions.binning import bin_index
from muster.functions.missing import nan_to_null_sql
from muster.operators.quantiles import observed_quantiles
from muster.operators.reshape import melt_levels, union_with_origin


def population_stability(
    train: DataFrame,
    test: DataFrame,
    categories: Sequence[str],
    measures: Sequence[str],
    n_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index (`psi`), `n_cells` and `unseen_share` per `feature`.

    A cell is a categorical level or a training-quantile bin of a measure. Missing values get their
    own cell. `unseen_share` is the fraction of test rows in cells with no training rows. Both
    counts of every cell are smoothed by adding 0.5, which keeps the index finite for unseen cells.
    """
    probabilities = [Fraction(n, n_bins) for n in range(1, n_bins)]
    bin_edges = (
        observed_quantiles(train, dict.fromkeys(measures, probabilities))
        if measures
        else {}
    )
    binned = union_with_origin({"train": train, "test": test}, "_split").withColumns(
        {
            name: bin_index(nan_to_null_sql(name), edges)
            for name, edges in bin_edges.items()
        }
    )
    cells = (
        melt_levels(binned, [*categories, *measures], ["_split"])
        .groupBy("feature", "level_text")
        .agg(*[count_if(col("_split") == s).alias(f"n_{s}") for s in ("train", "test")])
    )
    expected = col("n_train") + 0.5
    actual = col("n_test") + 0.5
    # The totals cancel out of the log term, so they need not be joined onto each cell.
    log_ratio = ln(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    return cells.groupBy("feature").agg(
        count("*").alias("n_cells"),
        expr("try_divide(sum(if(n_train = 0, n_test, 0)), sum(n_test))").alias(
            "unseen_share"
        ),
        psi.alias("psi"),
    )
