"""Group-level passenger features, such as frequency and target encodings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from muster.functions.names import before_last_comma
from muster.operators.group_means import out_of_fold_sums, with_group_means
from muster.operators.splits import shuffled_fold
from muster.passengers.columns import fill_missing_group
from muster.passengers.models import family_grouper, with_folds
from muster.passengers.recipes import (
    OUTCOME_GROUPS,
    outcome_encoder,
    shared_key_stages,
    surname_collapser,
)
from muster.passengers.steps import (
    FamilyFeatures,
    NameFeatures,
    PersonKinds,
    PooledNameFeatures,
)
from muster.passengers.vocabulary import NO_GROUP
from muster.sources.tables import ID, LABEL, TRAIN, read_passengers
from muster.stages.encoding import FrequencyEncoder
from muster.stages.recipe import Recipe
from muster.workspace import resolve_output_dir

_OUTCOME_COLUMNS = [
    f"{group}_{statistic}"
    for group in OUTCOME_GROUPS
    for statistic in ("n", LABEL, "cohort_n", f"cohort_{LABEL}", "rate", "cohort_rate")
]


def cohort_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group women and boys by surname, then link ungrouped ones to a group sharing their ticket.

    Matching on ticket picks up nannies and relatives with a different surname.
    """
    model = Recipe([PersonKinds(NO_GROUP), family_grouper()]).fit(
        TRAIN.read(spark, data_dir)
    )
    return model.transform(read_passengers(spark, data_dir)).select(
        "split",
        ID,
        "person_kind",
        fill_missing_group("own_group").alias("surname_group"),
        fill_missing_group("linked_group").alias("linked_group"),
    )


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode ticket and surname using counts from train and test combined."""
    passengers_df = read_passengers(spark, data_dir).select(
        "split", ID, "ticket", before_last_comma(col("full_name")).alias("surname")
    )
    keys = ["ticket", "surname"]
    recipe = Recipe([[FrequencyEncoder(key, f"{key}_frequency", ID) for key in keys]])
    return recipe.fit_transform(passengers_df)[1].drop(*keys)


def rare_level_collapse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collapse surnames seen once in training into one category. Saves the counts to `model`."""
    model = Recipe([NameFeatures(), surname_collapser()]).fit(
        TRAIN.read(spark, data_dir)
    )
    model.save(f"{resolve_output_dir(spark, 'rare_level_collapse', output_dir)}/model")
    collapsed_df = model.transform(read_passengers(spark, data_dir))
    return collapsed_df.select(
        "split", ID, "last_name", "last_name_freq", "last_name_clean"
    )


def group_mean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode ticket in the training set with the mean and leave-one-out survival rates."""
    encoded_df = with_group_means(TRAIN.read(spark, data_dir), ["ticket"], LABEL, ID)
    return encoded_df.select(ID, "n_group", "group_mean", "leave_one_out")


def out_of_fold_encode(
    spark: SparkSession, data_dir: str, n_folds: int = 10, seed: int = 123
) -> DataFrame:
    """Target-encode ticket in the training set with the out-of-fold survival rate."""
    train_df = TRAIN.read(spark, data_dir)
    folds_df = train_df.withColumn("fold", shuffled_fold(train_df, ID, n_folds, seed))
    sum_exprs = {"n_outside": lit(1), "survived_outside": col(LABEL)}
    oof_sums = out_of_fold_sums(folds_df, ["ticket"], "fold", sum_exprs, size="n_group")
    return oof_sums.attach(folds_df, ID).select(
        ID,
        "fold",
        "n_group",
        *sum_exprs,
        try_divide("survived_outside", "n_outside").alias("outside_rate"),
    )


def group_outcome_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add training-set survival statistics for each passenger's surname, ticket and cabin.

    Each is computed overall and for women and boys. The three lookup tables are saved to `model`.
    """
    encoders = [outcome_encoder(group) for group in OUTCOME_GROUPS]
    model = Recipe([NameFeatures(), FamilyFeatures(), encoders]).fit(
        TRAIN.read(spark, data_dir)
    )
    model.save(f"{resolve_output_dir(spark, 'group_outcome_rates', output_dir)}/model")
    return model.transform(read_passengers(spark, data_dir)).select(
        "split", ID, *_OUTCOME_COLUMNS
    )


def out_of_fold_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold survival statistics by surname, ticket and cabin for the training set.

    In-sample group rates include each passenger's own label, so a model overfits to them.
    These are the same features without the target leakage.
    """
    train_df = with_folds(TRAIN.read(spark, data_dir))
    features_df = FamilyFeatures().transform(NameFeatures().transform(train_df))
    encoders = [outcome_encoder(group, fold="fold") for group in OUTCOME_GROUPS]
    return (
        Recipe([encoders])
        .fit_transform(features_df)[1]
        .select(ID, "fold", *_OUTCOME_COLUMNS)
    )


def shared_key_target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode families and tickets present in both splits with the median training label."""
    recipe = Recipe([PooledNameFeatures(), FamilyFeatures(), shared_key_stages()])
    _, encoded_df = recipe.fit_transform(read_passengers(spark, data_dir))
    prefixes = ["family", "ticket", "survival"]
    return encoded_df.select(
        "split",
        ID,
        *[f"{prefix}_{suffix}" for prefix in prefixes for suffix in ("rate", "known")],
    )
