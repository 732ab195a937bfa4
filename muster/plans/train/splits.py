"""Holdout and cross-validation splits of the training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when

from muster.concurrency import map_concurrently
from muster.operators.splits import split_dataset
from muster.passengers.models import HOLDOUT_SEED, HOLDOUT_SHARE, with_folds
from muster.passengers.steps import PersonKinds
from muster.sources.sinks import write_table
from muster.sources.tables import ID, LABEL, TRAIN
from muster.workspace import resolve_output_dir


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly hold out 20% of the training set, using an exact row count.

    Writes `features` and `labels` tables under both `fitting` and `holdout`.
    """
    output_path = resolve_output_dir(spark, "holdout_split", output_dir)
    dataset = split_dataset(
        TRAIN.read(spark, data_dir),
        ID,
        LABEL,
        holdout_share=HOLDOUT_SHARE,
        seed=HOLDOUT_SEED,
    )
    tables = {
        "fitting/features": dataset.fitting.features,
        "fitting/labels": dataset.fitting.labels,
        "holdout/features": dataset.holdout.features,
        "holdout/labels": dataset.holdout.labels,
    }
    map_concurrently(
        spark, lambda name: write_table(tables[name], f"{output_path}/{name}"), tables
    )
    return dataset.rows.select(ID, LABEL, "held_out")


def holdout_family_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report split counts and the non-holdout survival rate for each family of women and boys.

    A family entirely in the holdout set has a null rate, so group features carry no signal for it.
    """
    passengers_df = PersonKinds().transform(TRAIN.read(spark, data_dir))
    split_df = split_dataset(
        passengers_df, ID, LABEL, holdout_share=HOLDOUT_SHARE, seed=HOLDOUT_SEED
    ).rows
    family_key = col("cohort_surname")
    is_holdout = col("held_out")
    coverage_df = split_df.groupBy(family_key.alias("group_name")).agg(
        count(when(~is_holdout, family_key)).alias("n_fitting"),
        count(when(is_holdout, family_key)).alias("n_held_out"),
        avg(when(~is_holdout, col(LABEL))).alias("fitting_rate"),
    )
    return coverage_df.where("n_fitting + n_held_out > 0")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training passengers to five shuffled folds, stratified by label."""
    return with_folds(TRAIN.read(spark, data_dir).select(ID, LABEL))
