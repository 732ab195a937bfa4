"""Random forest ensemble that trains one forest per fold and averages their probabilities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit, try_divide

from muster.concurrency import map_concurrently
from muster.models.folds import FoldModels, blend_scores
from muster.models.trees import likelier_class
from muster.operators.metrics import RocAnalysis
from muster.passengers.columns import title
from muster.passengers.models import (
    DEFAULT_TREES,
    baseline_rules,
    deep_bagged_forest,
    deep_forest,
)
from muster.passengers.training import PooledMatrix
from muster.sources.sinks import write_predictions, write_report, write_table
from muster.sources.tables import FOLD_SCORES, ID, LABEL, TEST, read_splits
from muster.stages.base import Chain
from muster.stages.encoding import MAX_LEVELS, Indicators
from muster.workspace import materialise, resolve_output_dir

# Display names used in reports for two of the pooled categorical features.
_FEATURE_DISPLAY_NAMES = {"title_group": "title", "band_name": "size_band"}


def forest_ensemble_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = DEFAULT_TREES,
    oob_trees: int = 5,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Build features over both splits, train five fold forests and average the test probabilities.

    Writes `scores`, `predictions.csv` and the fitted `model`, plus reports of per-fold ROC AUC,
    out-of-bag (OOB) accuracy and feature importances, and of the mean validation ROC curve.

    MLlib does not expose a tree's OOB rows, so OOB accuracy is estimated from `oob_trees` extra
    trees per fold, each trained with the same hyperparameters on a known full-size bootstrap
    sample. Five such trees cover about 90% of rows and are slightly less accurate than a full
    forest.
    """
    job_dir = resolve_output_dir(spark, "forest_ensemble_job", output_dir)
    matrix = PooledMatrix.build(*read_splits(spark, data_dir).values(), max_levels)
    forests, bagged_forests = matrix.grow(
        deep_forest(n_trees, None), deep_bagged_forest(oob_trees, None)
    )

    def score_test_set() -> DataFrame:
        raw_scores_df = forests.transform(matrix.test).drop(
            *matrix.test.drop(ID).columns
        )
        scores_df = write_table(raw_scores_df, f"{job_dir}/scores")
        write_predictions(scores_df, "prediction", f"{job_dir}/predictions.csv")
        return scores_df

    def write_roc_reports() -> None:
        roc = _build_fold_roc_analysis(_aggregate_score_counts(forests, matrix.train))
        write_report(roc.areas(), job_dir, "roc_areas")
        write_report(roc.mean_curve(col("scored_as") == "valid"), job_dir, "mean_roc")

    def write_oob_report() -> None:
        score_counts_df = _aggregate_score_counts(bagged_forests, matrix.train)
        write_report(
            _compute_oob_metrics(score_counts_df, oob_trees), job_dir, "oob_accuracy"
        )

    write_tasks = [
        score_test_set,
        write_roc_reports,
        write_oob_report,
        lambda: write_report(
            _compute_feature_importances(forests, matrix),
            job_dir,
            "feature_importances",
        ),
        lambda: Chain([matrix.recipe, forests]).save(f"{job_dir}/model"),
    ]
    return map_concurrently(spark, lambda task: task(), write_tasks)[0]


def ensemble_fold_report(
    spark: SparkSession,
    data_dir: str,
    n_trees: int = DEFAULT_TREES,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Report training ROC AUC, validation ROC AUC and out-of-bag accuracy for each fold.

    The forests are trained on known bootstrap samples, so all metrics come from the same trees.
    """
    matrix = PooledMatrix.build(*read_splits(spark, data_dir).values(), max_levels)
    (forests,) = matrix.grow(deep_bagged_forest(n_trees, None))
    score_counts_df = materialise(_aggregate_score_counts(forests, matrix.train))
    n_rows = col("n_positive") + col("n_negative")
    auc_df = (
        _build_fold_roc_analysis(score_counts_df)
        .areas()
        .groupBy("fold")
        .pivot("scored_as", ["fit", "valid"])
        .agg(F.sum(n_rows).alias("rows"), F.max("auc").alias("auc"))
    )
    return auc_df.join(
        _compute_oob_metrics(score_counts_df, n_trees), "fold"
    ).selectExpr(
        *("fold", "fit_rows AS n_fit", "zeroifnull(valid_rows) AS n_valid", "n_trees"),
        *("fit_auc", "valid_auc", "oob_share", "oob_accuracy", "mean_oob_accuracy"),
    )


def ensemble_feature_importance(
    spark: SparkSession,
    data_dir: str,
    n_trees: int = DEFAULT_TREES,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Rank the ensemble's engineered features and categorical levels by mean importance."""
    matrix = PooledMatrix.build(*read_splits(spark, data_dir).values(), max_levels)
    return _compute_feature_importances(matrix.forests(n_trees), matrix)


def _aggregate_score_counts(forests: FoldModels, train_df: DataFrame) -> DataFrame:
    """Aggregate the counts needed by the fold reports, by fold, split, label and probability."""
    scores_df = forests.fold_scores(train_df)
    agg_exprs = [count("*").alias("n_rows")]
    if "n_oob" in scores_df.columns:
        agg_exprs += [
            F.sum("n_oob").alias("n_oob"),
            count("oob_probability").alias("n_judged"),
            count_if(likelier_class("oob_probability") == col(LABEL)).alias("n_right"),
        ]
    return scores_df.groupBy("fold", "scored_as", LABEL, "probability").agg(*agg_exprs)


def _build_fold_roc_analysis(score_counts_df: DataFrame) -> RocAnalysis:
    return RocAnalysis(
        score_counts_df, LABEL, "probability", ["fold", "scored_as"], repeats="n_rows"
    )


def _compute_oob_metrics(score_counts_df: DataFrame, n_trees: int) -> DataFrame:
    return (
        score_counts_df.where("scored_as = 'fit'")
        .groupBy("fold")
        .agg(
            lit(n_trees).alias("n_trees"),
            (F.sum("n_oob") / F.sum("n_rows") / n_trees).alias("oob_share"),
            try_divide(F.sum("n_right"), F.sum("n_judged")).alias("oob_accuracy"),
        )
        .withColumn("mean_oob_accuracy", avg("oob_accuracy").over(Window.partitionBy()))
    )


def _compute_feature_importances(
    forests: FoldModels, matrix: PooledMatrix
) -> DataFrame:
    """Return importances for each non-indicator feature and each level seen in the training set."""
    (one_hot_model,) = matrix.recipe.steps_of(Indicators)
    # A scaled indicator is negative exactly where it was 0, so a negative max means the level
    # never occurs in the training set.
    indicator_maxima = matrix.train.agg(
        *[F.max(name).alias(name) for name in one_hot_model.names]
    ).first()
    non_indicator_cols = [
        name
        for name in forests.models[0].vector.features
        if name not in indicator_maxima
    ]
    feature_metadata = {
        name: {"feature": name, "level_text": ""} for name in non_indicator_cols
    }
    for name, (source_col, level) in zip(one_hot_model.names, one_hot_model.meanings):
        if indicator_maxima[name] >= 0:
            feature_metadata[name] = {
                "feature": _FEATURE_DISPLAY_NAMES.get(source_col, source_col),
                "level_text": level,
            }
    return forests.importances(matrix.train.sparkSession, feature_metadata)


def fold_score_blend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average the stored fold scores for each test passenger and write `predictions.csv`."""
    blended_df = materialise(
        _blended_test_scores(spark, data_dir).join(
            TEST.read(spark, data_dir), ID, "left_semi"
        )
    )
    job_dir = resolve_output_dir(spark, "fold_score_blend", output_dir)
    write_predictions(blended_df, "prediction", f"{job_dir}/predictions.csv")
    return blended_df.selectExpr(
        ID,
        "n_scores AS n_folds",
        "probability AS p_survived",
        "1 - probability AS p_died",
        "prediction",
    )


def predict_with_rule_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from the stored fold scores, overriding the result to survived for girls and boys."""
    model_predictions_df = _blended_test_scores(spark, data_dir).selectExpr(
        ID, "prediction AS model_prediction"
    )
    rule_prediction = baseline_rules()["girls_and_masters"].prediction()
    return (
        TEST.read(spark, data_dir)
        .withColumn("title", title())
        .select(ID, rule_prediction.alias("rule_prediction"))
        .join(model_predictions_df, ID, "left")
        .select(ID, "model_prediction", "rule_prediction")
        .withColumn("prediction", greatest("model_prediction", "rule_prediction"))
    )


def _blended_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = FOLD_SCORES.read(spark, data_dir).where("scored_as = 'test'")
    return blend_scores(scores_df.select(ID, "fold", "score").distinct(), ID, "score")
