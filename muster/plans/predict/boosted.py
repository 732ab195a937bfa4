"""The main model: the full feature pipeline followed by gradient-boosted trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from muster.concurrency import map_concurrently
from muster.operators.metrics import accuracy
from muster.operators.reshape import union_with_origin, union_all
from muster.passengers.labels import with_true_labels
from muster.passengers.models import DEFAULT_TREES, split_holdout
from muster.passengers.training import boosted_model, refused_columns
from muster.sources.sinks import write_predictions, write_report, write_table
from muster.sources.tables import ID, LABEL, read_splits
from muster.stages.base import Chain
from muster.workspace import materialise, resolve_output_dir, use_all_cores


def boosted_survival_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = DEFAULT_TREES,
    age_trees: int = DEFAULT_TREES,
    reducer: str = "pca",
) -> DataFrame:
    """Fit the feature pipeline and boosted trees on 80% of the training set, then score all rows.

    Holdout and test rows are only transformed, so their labels cannot leak into predictions.
    Writes `scores`, `predictions.csv` for the test set and the fitted `model`, plus reports of
    accuracy and of the categorical columns rejected for high cardinality.
    """
    job_dir = resolve_output_dir(spark, "boosted_survival_job", output_dir)
    model, raw_scores_df = _fit_and_score(spark, data_dir, n_trees, age_trees, reducer)
    write_tasks = [
        lambda: write_table(raw_scores_df, f"{job_dir}/scores"),
        lambda: model.save(f"{job_dir}/model"),
        lambda: write_report(refused_columns(spark, model), job_dir, "refused_columns"),
    ]
    scores_df, *_ = map_concurrently(spark, lambda task: task(), write_tasks)
    is_test = col("scored_as") == "test"
    write_predictions(
        scores_df.where(is_test), "prediction", f"{job_dir}/predictions.csv"
    )
    write_report(_compute_accuracy(scores_df), job_dir, "accuracy")
    return scores_df.select(
        when(is_test, "test").otherwise("train").alias("split"),
        ID,
        (col("scored_as") == "holdout").alias("held_out"),
        LABEL,
        "probability",
        "prediction",
    )


def boosted_accuracy_report(
    spark: SparkSession,
    data_dir: str,
    n_trees: int = DEFAULT_TREES,
    age_trees: int = DEFAULT_TREES,
    reducer: str = "pca",
) -> DataFrame:
    """Compute the main model's accuracy on the training, holdout and test sets."""
    return _compute_accuracy(
        _fit_and_score(spark, data_dir, n_trees, age_trees, reducer)[1]
    )


def _fit_and_score(
    spark: SparkSession, data_dir: str, n_trees: int, age_trees: int, reducer: str
) -> tuple[Chain, DataFrame]:
    train_df, test_df = map(use_all_cores, read_splits(spark, data_dir).values())
    fit_df, holdout_df = split_holdout(train_df)
    model, fit_scores_df = boosted_model(n_trees, age_trees, reducer).fit_transform(
        fit_df
    )
    eval_splits = {
        "holdout": holdout_df,
        "test": with_true_labels(test_df, data_dir, optional=True),
    }
    # Materialise first: each fitted lookup scans its input for hot keys, which would otherwise
    # recompute the register join.
    eval_df = materialise(union_with_origin(eval_splits, "scored_as"))
    scored_dfs = union_with_origin(
        {"fit": fit_scores_df}, "scored_as"
    ), model.transform(eval_df)
    return model, union_all(scored_dfs).select(
        "scored_as", ID, LABEL, "probability", "prediction"
    )


def _compute_accuracy(scores_df: DataFrame) -> DataFrame:
    return accuracy(scores_df, LABEL, "prediction", by=["scored_as"]).drop(
        "n_predicted_positive"
    )
