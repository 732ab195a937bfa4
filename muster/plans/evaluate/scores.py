"""Evaluation of stored five-fold cross-validation scores against the training labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan

from muster.models.calibration import IsotonicCalibrator
from muster.operators.metrics import (
    RocAnalysis,
    accuracy,
    approximate_auc,
    errors_by_level,
)
from muster.sources.tables import FOLD_SCORES, ID, LABEL, TEST, TRAIN
from muster.workspace import resolve_output_dir

_CURVE_KEYS = ["fold", "scored_as"]


def fold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's training and validation accuracy, predicting 1 for scores >= 0.5."""
    scores_df = _read_labelled_scores(spark, data_dir, "fit", "valid")
    predictions_df = scores_df.withColumn(
        "prediction", (col("score") >= 0.5).cast("int")
    )
    return accuracy(predictions_df, LABEL, "prediction", _CURVE_KEYS).selectExpr(
        *_CURVE_KEYS,
        "n_rows AS n_scored",
        "n_predicted_positive AS n_predicted_survivors",
        "n_correct",
        "accuracy",
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's full training and validation ROC curves."""
    scores_df = _read_labelled_scores(spark, data_dir, "fit", "valid")
    return RocAnalysis(scores_df, LABEL, "score", _CURVE_KEYS).curves()


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fold's exact training and validation ROC AUC."""
    scores_df = _read_labelled_scores(spark, data_dir, "fit", "valid")
    return RocAnalysis(scores_df, LABEL, "score", _CURVE_KEYS).areas()


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fold's ROC AUC within 0.002 from score histograms, avoiding a sort."""
    scores_df = _read_labelled_scores(spark, data_dir, "fit", "valid")
    return approximate_auc(scores_df, LABEL, "score", _CURVE_KEYS).withColumnRenamed(
        "auc", "approx_auc"
    )


def mean_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the validation ROC curves across folds, with a band of one standard deviation."""
    scores_df = _read_labelled_scores(spark, data_dir, "valid")
    return RocAnalysis(scores_df, LABEL, "score", ["fold"]).mean_curve()


def decision_thresholds(
    spark: SparkSession, data_dir: str, miss_cost: float = 1.0
) -> DataFrame:
    """Find each fold's optimal decision threshold on its validation rows.

    A false negative costs `miss_cost` times a false positive, so the default maximises accuracy.
    """
    scores_df = _read_labelled_scores(spark, data_dir, "valid")
    return RocAnalysis(scores_df, LABEL, "score", ["fold"]).best_thresholds(miss_cost)


def segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down validation errors by sex, class, port and family composition."""
    scores_df = _read_valid_scores(spark, data_dir, "valid").join(
        TRAIN.read(spark, data_dir), ID
    )
    return errors_by_level(
        scores_df, LABEL, "score", ["pclass", "sex", "sibsp", "parch", "embarked"]
    )


def score_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each fold's test scores with an isotonic regression fitted on its validation rows.

    The fitted calibrator is saved as `model` for reuse on new scores.
    """
    validation_df = _read_labelled_scores(spark, data_dir, "valid")
    calibration_model = IsotonicCalibrator("score", LABEL, "fold").fit(validation_df)
    calibration_model.save(
        f"{resolve_output_dir(spark, 'score_calibration', output_dir)}/model"
    )
    test_df = _read_valid_scores(spark, data_dir, "test").join(
        TEST.read(spark, data_dir), ID, "left_semi"
    )
    calibrated_df = calibration_model.transform(test_df)
    return calibrated_df.selectExpr(
        "fold", ID, "score", "n_learned AS n_valid", "calibrated"
    )


def _read_valid_scores(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    scores_df = FOLD_SCORES.read(spark, data_dir).where(col("scored_as").isin(*splits))
    return scores_df.where(col("score").isNotNull() & ~isnan("score")).distinct()


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    """Read the deduplicated, non-missing scores for `splits`, joined to the training labels."""
    labels_df = TRAIN.read(spark, data_dir).select(ID, LABEL)
    return _read_valid_scores(spark, data_dir, *splits).join(labels_df, ID)
