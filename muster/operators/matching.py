"""Natural-key joins for attaching labels from a source that has no ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from muster.functions.missing import known
from muster.operators.joins import KEY_ROWS, Lookup


def aggregate_labels(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Return one row per key with `n_matches` and its `lowest` and `highest` label.

    These aggregates are all that `attach_labels` needs. Also supports streaming DataFrames.
    """
    return df.groupBy(*[known(df.schema[key]).alias(key) for key in keys]).agg(
        count("*").alias("n_matches"),
        F.min(label).alias("lowest"),
        F.max(label).alias("highest"),
    )


def attach_labels(
    df: DataFrame, label_stats: DataFrame, keys: Sequence[str], label: str, id_col: str
) -> DataFrame:
    """Add `label`, `n_matches` and `match_status` to each row from the `aggregate_labels` output.

    The join is null-safe and never duplicates rows. A row is 'labelled' only if its matched labels
    agree; otherwise it is 'unmatched', 'undecided' (all matched labels are null) or in 'conflict'.
    """
    join_keys = {key: f"_match_{i}" for i, key in enumerate(keys)}
    label_lookup = Lookup.store(
        label_stats.withColumnsRenamed(join_keys).withColumn(
            KEY_ROWS, col("n_matches")
        ),
        list(join_keys.values()),
    )
    keyed = df.withColumns({join_keys[key]: known(df.schema[key]) for key in keys})
    labels_agree = col("lowest") == col("highest")
    status = (
        when(col("n_matches").isNull(), "unmatched")
        .when(col("lowest").isNull(), "undecided")
        .when(labels_agree, "labelled")
        .otherwise("conflict")
    )
    return (
        label_lookup.attach(keyed, id_col, match_nulls=True, foreign=True)
        .withColumns(
            {
                label: when(labels_agree, col("lowest")),
                "n_matches": zeroifnull("n_matches"),
                "match_status": status,
            }
        )
        .drop("lowest", "highest", *label_lookup.keys)
    )
