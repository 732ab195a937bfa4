"""Tree-based classifiers trained on the raw passenger columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from muster.models.folds import FoldEnsemble
from muster.models.trees import BoostedTrees
from muster.operators.metrics import RocAnalysis, accuracy
from muster.passengers.models import (
    BASIC_FEATURES,
    DEFAULT_TREES,
    N_FOLDS,
    deep_bagged_forest,
    deep_forest,
    shallow_forest,
    with_folds,
)
from muster.sources.tables import ID, LABEL, TEST, TRAIN
from muster.stages.encoding import MAX_LEVELS, LevelEncoder
from muster.stages.recipe import Recipe
from muster.stages.selection import NoiseColumn
from muster.workspace import materialise, use_all_cores


def boosted_classifier(
    spark: SparkSession,
    data_dir: str,
    n_trees: int = DEFAULT_TREES,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Score the test set with boosted trees, treating class, sex and port as categorical."""
    estimator = BoostedTrees(
        LABEL, ID, [*BASIC_FEATURES, "embarked"], n_trees, max_levels=max_levels
    )
    model = Recipe([LevelEncoder(["pclass"], suffix=""), estimator]).fit(
        TRAIN.read(spark, data_dir)
    )
    return model.transform(TEST.read(spark, data_dir)).select(
        ID, "probability", "prediction"
    )


def forest_classifier(
    spark: SparkSession, data_dir: str, n_trees: int = DEFAULT_TREES
) -> DataFrame:
    """Predict both class probabilities for the test set with a shallow random forest."""
    model = shallow_forest(n_trees).fit(TRAIN.read(spark, data_dir))
    return model.transform(TEST.read(spark, data_dir)).selectExpr(
        ID, "1 - probability AS p_died", "probability AS p_survived", "prediction"
    )


def forest_cross_validation(
    spark: SparkSession, data_dir: str, n_trees: int = DEFAULT_TREES
) -> DataFrame:
    """Cross-validate a random forest and return out-of-fold scores for the training set.

    Each row includes its fold's training and validation AUC; the difference indicates overfitting.
    """
    train_df = with_folds(TRAIN.read(spark, data_dir))
    ensemble = FoldEnsemble(deep_forest(n_trees), N_FOLDS).fit(train_df)
    train_df = use_all_cores(train_df)
    fold_auc_df = (
        RocAnalysis(
            ensemble.fold_scores(train_df), LABEL, "probability", ["fold", "scored_as"]
        )
        .areas()
        .groupBy("fold")
        .pivot("scored_as", ["fit", "valid"])
        .max("auc")
    )
    return (
        ensemble.out_of_fold(train_df)
        .join(broadcast(fold_auc_df), "fold")
        .selectExpr(
            ID, LABEL, "fold", "probability", "fit AS fit_auc", "valid AS valid_auc"
        )
    )


def feature_importance(
    spark: SparkSession, data_dir: str, n_trees: int = DEFAULT_TREES
) -> DataFrame:
    """Rank the basic features and a noise column by mean forest importance across five folds."""
    train_df = NoiseColumn(ID).transform(with_folds(TRAIN.read(spark, data_dir)))
    estimator = deep_forest(n_trees, [*BASIC_FEATURES, "random"])
    return FoldEnsemble(estimator, N_FOLDS).fit(train_df).importances(spark)


def oob_score(
    spark: SparkSession, data_dir: str, n_trees: int = DEFAULT_TREES
) -> DataFrame:
    """Evaluate a random forest on its out-of-bag predictions, without a holdout set.

    Each tree is fitted on its own full-size bootstrap sample.
    """
    train_df = TRAIN.read(spark, data_dir)
    model = deep_bagged_forest(n_trees).fit(train_df)
    scored_df = materialise(
        model.out_of_bag(use_all_cores(train_df)).select(
            ID,
            LABEL,
            lit(n_trees).alias("n_trees"),
            "n_oob",
            "oob_probability",
            "oob_prediction",
        )
    )
    metrics = accuracy(scored_df.where("n_oob > 0"), LABEL, "oob_prediction").first()
    return scored_df.withColumn("oob_accuracy", lit(metrics.accuracy).cast("double"))
