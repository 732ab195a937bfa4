"""Evaluation of the baseline rules and the group survival model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from muster.operators.profiling import aggregate_to_rows
from muster.operators.reshape import union_with_origin
from muster.passengers.columns import fill_missing_group, title
from muster.passengers.labels import read_labelled_splits
from muster.passengers.models import baseline_rules, group_survival_classifier
from muster.passengers.steps import PersonKinds
from muster.passengers.vocabulary import NO_GROUP
from muster.sources.tables import ID, LABEL, TRAIN


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each baseline rule's train and test accuracy, as a benchmark for the models."""
    splits = read_labelled_splits(spark, data_dir)
    scores_df = union_with_origin(
        {split: _score_baselines(df) for split, df in splits.items()}
    )
    return scores_df.select("rule_name", "split", "n_labelled", "n_correct").withColumn(
        "accuracy", try_divide("n_correct", "n_labelled")
    )


def _score_baselines(passengers_df: DataFrame) -> DataFrame:
    row_exprs = [
        {
            "rule_name": lit(name),
            "n_labelled": count(LABEL),
            "n_correct": count_if(rule.prediction() == col(LABEL)),
        }
        for name, rule in baseline_rules().items()
    ]
    return aggregate_to_rows(passengers_df.withColumn("title", title()), row_exprs)


def group_fate_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each training passenger's survival from the other women and boys in their family."""
    group_name = fill_missing_group(when(col("n_group") > 1, col("cohort_surname")))
    return _leave_one_out_family_outcomes(spark, data_dir, reserved=NO_GROUP).select(
        ID, "person_kind", group_name.alias("group_name"), "others_rate", "prediction"
    )


def group_fate_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct and incorrect overrides of the "women survive" rule by person kind and class."""
    is_baseline_correct = col("is_woman") == col(LABEL)
    is_overridden = col("is_woman") != col("prediction")
    return (
        _leave_one_out_family_outcomes(spark, data_dir)
        .groupBy("person_kind", "pclass")
        .agg(
            count("*").alias("n_rows"),
            count_if(is_baseline_correct).alias("n_plain_correct"),
            count_if(is_overridden).alias("n_overturned"),
            count_if(is_overridden & ~is_baseline_correct).alias("n_gained"),
            count_if(is_overridden & is_baseline_correct).alias("n_lost"),
        )
    )


def group_fate_repeated_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the group survival model's accuracy with 25 repeats of 10-fold cross-validation."""
    passengers_df = PersonKinds().transform(TRAIN.read(spark, data_dir))
    return group_survival_classifier("cohort_surname").cross_validate(
        passengers_df, n_trials=25, n_folds=10, seed=123
    )


def _leave_one_out_family_outcomes(
    spark: SparkSession, data_dir: str, reserved: str | None = None
) -> DataFrame:
    passengers_df = PersonKinds(reserved).transform(TRAIN.read(spark, data_dir))
    return group_survival_classifier("cohort_surname").leave_one_out(passengers_df)
