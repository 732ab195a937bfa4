"""Passenger models and their hyperparameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from muster.models.group_fate import CohortGrouper, GroupFateClassifier
from muster.models.rules import RuleClassifier
from muster.models.trees import BaggedForest, RandomForest
from muster.operators.splits import holdout_flag, stratified_fold
from muster.sources.tables import ID, LABEL

# Default number of trees that jobs train.
DEFAULT_TREES = 20

# Full-size tree counts per job, for runs where accuracy matters more than runtime.
FULL_TREE_COUNTS = {
    "model_impute_age": {"n_trees": 100},
    "recipe_feature_table": {"age_trees": 100},
    "boosted_survival_job": {"n_trees": 3000, "age_trees": 100},
    "boosted_accuracy_report": {"n_trees": 3000, "age_trees": 100},
    "boosted_classifier": {"n_trees": 3000},
    "forest_classifier": {"n_trees": 1100},
    "stream_model_scoring": {"n_trees": 1100},
    "forest_ensemble_job": {"n_trees": 1750},
    "forest_cross_validation": {"n_trees": 1750},
    "feature_importance": {"n_trees": 1750},
    "oob_score": {"n_trees": 1750},
    "ensemble_fold_report": {"n_trees": 1750},
    "ensemble_feature_importance": {"n_trees": 1750},
    "forest_tuning_job": {"n_trees": 1750},
}

HOLDOUT_SHARE, HOLDOUT_SEED = 0.2, 123
N_FOLDS, FOLD_SEED = 5, 5

BASIC_FEATURES = ("pclass", "sex", "age", "sibsp", "parch", "fare")

_DEEP_TREE_PARAMS = {"depth": 7, "min_leaf_rows": 6, "seed": 42}


def baseline_rules() -> dict[str, RuleClassifier]:
    """Return the rule-based baseline classifiers. They require the `title` column."""
    return {
        "all_die": RuleClassifier(),
        "sex_only": RuleClassifier([("sex = 'female'", 1)]),
        "girls_and_masters": RuleClassifier(
            [("sex = 'female' AND age <= 18", 1), ("title = 'Master'", 1)]
        ),
    }


def shallow_forest(n_trees: int) -> RandomForest:
    """Build a random forest on the basic features, shallow enough for standalone use."""
    return RandomForest(
        LABEL, ID, BASIC_FEATURES, n_trees, depth=5, min_leaf_rows=5, seed=42
    )


def deep_forest(
    n_trees: int, features: Sequence[str] | None = BASIC_FEATURES
) -> RandomForest:
    """Build the deeper random forest that is trained once per fold."""
    return RandomForest(LABEL, ID, features, n_trees, **_DEEP_TREE_PARAMS)


def deep_bagged_forest(
    n_trees: int, features: Sequence[str] | None = BASIC_FEATURES
) -> BaggedForest:
    """Build the deeper forest with support for out-of-bag scoring."""
    return BaggedForest(LABEL, ID, features, n_trees, **_DEEP_TREE_PARAMS)


def split_holdout(train_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the passengers into a training set and a 20% holdout set."""
    is_holdout = holdout_flag(train_df, ID, HOLDOUT_SHARE, HOLDOUT_SEED)
    return train_df.where(~is_holdout), train_df.where(is_holdout)


def with_folds(train_df: DataFrame) -> DataFrame:
    """Add a `fold` column that assigns each row to one of five shuffled, stratified folds."""
    return train_df.withColumn(
        "fold", stratified_fold(train_df, ID, LABEL, N_FOLDS, FOLD_SEED)
    )


def family_grouper() -> CohortGrouper:
    """Build a stage that groups women and boys by surname, then ticket. Requires `PersonKinds`."""
    return CohortGrouper("cohort_surname", "in_cohort", ID, link="ticket")


def group_survival_classifier(group_col: str) -> GroupFateClassifier:
    """Build a classifier that predicts only women survive, unless overridden by group outcomes."""
    return GroupFateClassifier(group_col, "is_woman", LABEL, ID)
