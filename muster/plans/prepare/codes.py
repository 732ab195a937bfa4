"""Categorical encoding, binning and feature scaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, map_from_arrays

from muster.operators.reshape import filter_by_origin
from muster.passengers.recipes import (
    NON_FEATURE_COLUMNS,
    POOLED_BINS,
    fare_imputer,
    port_imputer,
)
from muster.passengers.steps import CabinToDeck, DeckFeatures, NameFeatures
from muster.sources.sinks import write_splits
from muster.sources.tables import ID, LABEL, TRAIN, read_passengers
from muster.stages.binning import EqualFrequencyBinner, QuantileBinner
from muster.stages.encoding import MAX_LEVELS, LevelEncoder, OneHotEncoder, RankEncoder
from muster.stages.recipe import Recipe
from muster.stages.scaling import Standardiser
from muster.workspace import resolve_output_dir


def categorical_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode five columns by their sorted training levels, using -1 for missing and unseen values.

    A column with more than 20 levels is logged as an error and encoded as null. Saves the fitted
    encoder to `model`.
    """
    input_cols = ["pclass", "sex", "sibsp", "embarked", "ticket"]
    encoder_model = LevelEncoder(input_cols, strict=False).fit(
        TRAIN.read(spark, data_dir)
    )
    encoder_model.save(
        f"{resolve_output_dir(spark, 'categorical_encode', output_dir)}/model"
    )
    null_code_cols = {
        f"{name}_code": lit(None).cast("int") for name in encoder_model.refused
    }
    encoded_df = encoder_model.transform(read_passengers(spark, data_dir)).withColumns(
        null_code_cols
    )
    return encoded_df.select("split", ID, *[f"{name}_code" for name in input_cols])


def ordinal_encode(
    spark: SparkSession, data_dir: str, max_levels: int = 20
) -> DataFrame:
    """Ordinal-encode string columns for models that do not support categorical features.

    Raises an error if a column has more than `max_levels` levels.
    """
    input_cols = ["sex", "embarked", "title_group", "deck_group"]
    encoder = LevelEncoder(input_cols, max_levels, suffix="", as_numbers=True)
    pipeline = Recipe([NameFeatures(), DeckFeatures(), port_imputer(), encoder])
    encoded_df = pipeline.fit(TRAIN.read(spark, data_dir)).transform(
        read_passengers(spark, data_dir)
    )
    return encoded_df.select("split", ID, *input_cols)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode string columns by value rank across both splits, with no cardinality limit."""
    input_cols = ["sex", "embarked", "ticket", "cabin"]
    passengers_df = read_passengers(spark, data_dir).select("split", ID, *input_cols)
    return (
        RankEncoder(input_cols, ID)
        .fit(passengers_df)
        .transform(passengers_df)
        .drop(*input_cols)
    )


def one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """One-hot encode class, sex, port and deck using the levels seen in the training set.

    Returns one row per test passenger and indicator, and writes the wide `train` and `test` tables.
    """
    input_cols = ["pclass", "sex", "embarked", "deck"]
    passengers_df = CabinToDeck().transform(read_passengers(spark, data_dir))
    encoder_model = OneHotEncoder(input_cols, max_levels).fit(
        filter_by_origin(passengers_df, "train")
    )
    wide_df = write_splits(
        encoder_model.transform(passengers_df.select("split", ID, *input_cols)),
        resolve_output_dir(spark, "one_hot_encode", output_dir),
    )
    indicator_map = map_from_arrays(
        lit(encoder_model.names), array(*encoder_model.names)
    )
    exploded_indicators = explode(indicator_map.cast("map<string, int>")).alias(
        "indicator_name", "flag"
    )
    return filter_by_origin(wide_df, "test").select(ID, exploded_indicators)


def quantile_bins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bin fare and age by their training deciles, using -1 for missing values.

    Saves the bin edges to `model`.
    """
    binner_model = QuantileBinner(["fare", "age"]).fit(TRAIN.read(spark, data_dir))
    binner_model.save(f"{resolve_output_dir(spark, 'quantile_bins', output_dir)}/model")
    binned_df = binner_model.transform(read_passengers(spark, data_dir))
    return binned_df.select("split", ID, "fare_bin", "age_bin")


def equal_frequency_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discretise fare into 13 and age into 10 equal-frequency bins fitted on both splits."""
    passengers_df = read_passengers(spark, data_dir).select("split", ID, *POOLED_BINS)
    binner_model = EqualFrequencyBinner(POOLED_BINS, with_edges=True).fit(passengers_df)
    return binner_model.transform(passengers_df).drop(*POOLED_BINS)


def fare_impute_bin_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, bin and encode fare, fitting each stage on the previous stage's training output."""
    pipeline = Recipe(
        [fare_imputer(), QuantileBinner(["fare"]), LevelEncoder(["fare_bin"])]
    )
    encoded_df = pipeline.fit(TRAIN.read(spark, data_dir)).transform(
        read_passengers(spark, data_dir)
    )
    return encoded_df.selectExpr(
        "split", ID, "fare", "fare_bin", "fare_bin_code AS fare_code"
    )


def standardise(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise numeric features using training statistics and save the scaler to `model`."""
    scaler_model = Standardiser(NON_FEATURE_COLUMNS).fit(TRAIN.read(spark, data_dir))
    scaler_model.save(f"{resolve_output_dir(spark, 'standardise', output_dir)}/model")
    scaled_df = scaler_model.transform(read_passengers(spark, data_dir))
    return scaled_df.select(
        "split", ID, LABEL, "pclass", "sex", "age", "sibsp", "parch", "fare"
    )
