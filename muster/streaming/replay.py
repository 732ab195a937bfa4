"""Streaming feature generation and scoring with stages fitted on the training table.

Fitted stages use only projections and stream-static joins, so these queries are stateless.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from muster.models.trees import TreeModel
from muster.passengers.models import DEFAULT_TREES, shallow_forest
from muster.passengers.recipes import (
    fare_imputer,
    outcome_encoder,
    port_imputer,
    surname_collapser,
)
from muster.passengers.steps import FamilyFeatures, NameFeatures
from muster.sources.tables import ID, TEST, TRAIN
from muster.stages.base import Chain
from muster.stages.encoding import UNKNOWN_CODE, RankEncoder
from muster.stages.recipe import Recipe
from muster.streaming.stores import append_available
from muster.workspace import resolve_output_dir, write_once


def stream_feature_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute port code, fare, surname frequency and ticket survival rate for the test stream.

    Stages are fitted on the first run only and saved to `model`; rows are appended to `features`.
    """
    output_path = resolve_output_dir(spark, "stream_feature_replay", output_dir)
    estimators = [
        RankEncoder(["embarked"], ID),
        fare_imputer(),
        surname_collapser(),
        outcome_encoder("ticket"),
    ]
    recipe = Recipe([NameFeatures(), FamilyFeatures(), port_imputer(), estimators])
    train_df = TRAIN.read(spark, data_dir)
    write_once(
        spark, f"{output_path}/model", lambda path: recipe.fit(train_df).save(path)
    )

    test_stream = TEST.stream(spark, data_dir, files_per_batch)
    features_stream = (
        Chain.load(f"{output_path}/model")
        .transform(test_stream)
        .withColumn(
            "embarked_code", coalesce("embarked_code", lit(UNKNOWN_CODE)).cast("int")
        )
        .select(ID, "embarked_code", "fare", "last_name_freq", "ticket_rate")
    )
    return append_available(
        features_stream, f"{output_path}/features", f"{output_path}/progress"
    )


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    n_trees: int = DEFAULT_TREES,
) -> DataFrame:
    """Score the test stream with a saved random forest and append the results to `predictions`.

    The model is fitted on the first run only. Each returned row includes the `batch_probability`
    computed before the model was saved, to verify the save/load round trip. For passengers who
    arrived later, it is computed by batch scoring with the saved model.
    """
    output_path = resolve_output_dir(spark, "stream_model_scoring", output_dir)

    def fit_and_save(path: str) -> None:
        model = shallow_forest(n_trees).fit(TRAIN.read(spark, data_dir))
        _batch_scores(model, TEST.read(spark, data_dir)).write.parquet(f"{path}/scores")
        model.save(f"{path}/model")

    write_once(spark, f"{output_path}/fitted", fit_and_save)
    loaded_model = TreeModel.load(f"{output_path}/fitted/model")
    scored_stream = loaded_model.transform(
        TEST.stream(spark, data_dir, files_per_batch)
    )
    predictions_df = append_available(
        scored_stream.select(ID, "probability", "prediction"),
        f"{output_path}/predictions",
        f"{output_path}/progress",
    )
    pre_save_scores_df = spark.read.parquet(f"{output_path}/fitted/scores")
    new_passengers_df = TEST.read(spark, data_dir).join(
        pre_save_scores_df, ID, "left_anti"
    )
    batch_scores_df = pre_save_scores_df.unionByName(
        _batch_scores(loaded_model, new_passengers_df)
    )
    return predictions_df.join(batch_scores_df, ID, "left").select(
        ID, "probability", "batch_probability", "prediction"
    )


def _batch_scores(model: TreeModel, passengers_df: DataFrame) -> DataFrame:
    return model.transform(passengers_df).selectExpr(
        ID, "probability AS batch_probability"
    )
