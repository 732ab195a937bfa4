"""Rule-based predictions using only names and ages."""

from pyspark.sql import DataFrame, SparkSession

from muster.operators.metrics import accuracy
from muster.passengers.columns import fill_missing_group, title
from muster.passengers.labels import with_true_labels
from muster.passengers.models import baseline_rules
from muster.passengers.training import group_fate_model
from muster.sources.sinks import (
    find_available_path,
    submission_path,
    write_predictions,
    write_report,
    write_table,
)
from muster.sources.tables import ID, LABEL, TEST, TRAIN
from muster.workspace import resolve_output_dir


def group_fate_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict that only women survive, unless a family's women and boys all had the same outcome.

    Writes `scores`, `predictions.csv`, the fitted `model` and an accuracy report. Labels from the
    register are used for evaluation only and do not affect the predictions.
    """
    job_dir = resolve_output_dir(spark, "group_fate_job", output_dir)
    model = group_fate_model().fit(TRAIN.read(spark, data_dir))
    model.save(f"{job_dir}/model")
    test_df = with_true_labels(TEST.read(spark, data_dir), data_dir, optional=True)
    predictions_df = model.transform(test_df).select(
        ID,
        LABEL,
        "person_kind",
        fill_missing_group("linked_group").alias("group_name"),
        "group_rate",
        "prediction",
    )
    scores_df = write_table(predictions_df, f"{job_dir}/scores")
    write_predictions(scores_df, "prediction", f"{job_dir}/predictions.csv")
    write_report(accuracy(scores_df, LABEL, "prediction"), job_dir, "accuracy")
    return scores_df.drop(LABEL)


def rule_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict that girls and boys survive and write a timestamped submission file.

    Existing files are never overwritten: a second run in the same minute writes to the `run_2`
    subdirectory.
    """
    rule_prediction = baseline_rules()["girls_and_masters"].prediction()
    predictions_df = (
        TEST.read(spark, data_dir)
        .withColumn("title", title())
        .withColumn(LABEL, rule_prediction)
    )
    job_dir = resolve_output_dir(spark, "rule_submission", output_dir)
    return write_predictions(
        predictions_df, LABEL, find_available_path(spark, submission_path(job_dir))
    )
