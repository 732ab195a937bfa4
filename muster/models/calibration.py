"""Probability calibration of model scores using isotonic regression."""

from collections.abc import Mapping

from pyspark.ml import Model
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit, when, zeroifnull

from muster.concurrency import map_concurrently
from muster.functions.arithmetic import clip
from muster.functions.missing import measure
from muster.functions.sqltext import quoted_col
from muster.stages.base import Learner, Step
from muster.workspace import materialise

MAX_CURVES = 100


class IsotonicCalibrator(Learner):
    """Fits an isotonic regression of `label` on `score` for each value of `model`.

    Rows with equal scores are pre-aggregated, so a very common score does not cause task skew. Rows
    with a missing model, label or score are ignored.
    """

    score: str
    label: str
    model: str

    def _fit(self, dataset: DataFrame) -> "CalibrationCurves":
        inputs = dataset.select(
            quoted_col(self.model), measure(self.score), quoted_col(self.label)
        )
        points = materialise(
            inputs.toDF("model", "_score", "label")
            .dropna()
            .groupBy("model", "_score")
            .agg(avg("label").alias("label"), count("*").alias("n"))
        )
        n_rows = dict(points.groupBy("model").sum("n").limit(MAX_CURVES + 1).collect())
        if len(n_rows) > MAX_CURVES:
            raise ValueError(f"{self.model} names more than {MAX_CURVES} models.")

        def fit_curve(name: int | str) -> Model:
            estimator = IsotonicRegression(
                featuresCol="_score", weightCol="n", predictionCol="_height"
            )
            return estimator.fit(points.where(col("model") == name))

        curves = dict(
            zip(n_rows, map_concurrently(dataset.sparkSession, fit_curve, n_rows))
        )
        return CalibrationCurves(self.score, self.model, curves, n_rows)


class CalibrationCurves(Step):
    """Adds the `calibrated` score and `n_learned`, the training row count of the model's curve.

    Curves interpolate linearly between the training scores and are constant outside their range.
    The calibrated score is null if the row's model has no curve or its score is missing.
    """

    score: str
    model: str
    curves: Mapping[int | str, Model]
    n_rows: Mapping[int | str, int]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = dataset.withColumn("_score", zeroifnull(measure(self.score)))
        prediction_cols = {name: f"_height_{i}" for i, name in enumerate(self.curves)}
        for name, col_name in prediction_cols.items():
            df = self.curves[name].transform(df).withColumnRenamed("_height", col_name)

        def select_by_model(values: Mapping, default: Column) -> Column:
            cases = [
                when(quoted_col(self.model) == name, value)
                for name, value in values.items()
            ]
            return coalesce(*cases, default)

        clipped = {
            name: clip(col(col_name), 0.0, 1.0)
            for name, col_name in prediction_cols.items()
        }
        calibrated = select_by_model(clipped, lit(None).cast("double"))
        output_cols = {
            "n_learned": select_by_model(self.n_rows, lit(0).cast("long")),
            "calibrated": when(measure(self.score).isNotNull(), calibrated),
        }
        return df.withColumns(output_cols).drop("_score", *prediction_cols.values())
