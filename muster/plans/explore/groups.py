"""Travel group analysis by ticket, cabin and family."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    min_by,
    nullif,
)

from muster.functions.names import family_key
from muster.operators.components import add_component_ids
from muster.operators.joins import Lookup, join_on
from muster.operators.ordering import add_row_number, top_n_rows
from muster.operators.profiling import compare_levels
from muster.operators.quantiles import group_medians
from muster.sources.tables import ID, LABEL, TEST, TRAIN, read_passengers
from muster.workspace import materialise


def ticket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the training set by ticket: size, survival, fare, ports and first passenger."""
    train_df = TRAIN.read(spark, data_dir)
    ticket_stats_df = train_df.groupBy("ticket").agg(
        count("*").alias("n_passengers"),
        F.sum(LABEL).alias("n_survived"),
        count_if((col("sex") == "female") & (col(LABEL) == 1)).alias(
            "n_female_survived"
        ),
        count_distinct("embarked").alias("n_ports"),
        min_by("full_name", ID).alias("first_name"),
    )
    median_fares_df = group_medians(train_df, ["ticket"], "fare")
    return join_on(
        ticket_stats_df, median_fares_df, ["ticket"], "left", match_nulls=False
    ).select(
        "ticket",
        "n_passengers",
        "n_survived",
        (col("n_survived") / col("n_passengers")).alias("survival_rate"),
        "n_female_survived",
        col("median").alias("median_fare"),
        "n_ports",
        "first_name",
    )


def tickets_with_multiple_cabins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find training tickets with multiple cabins, where cabin cannot be inferred from ticket."""
    return (
        TRAIN.read(spark, data_dir)
        .groupBy("ticket", "cabin")
        .count()
        .groupBy("ticket")
        .agg(
            count("cabin").alias("n_cabins"),
            F.sum("count").alias("n_passengers"),
            F.min("cabin").alias("first_cabin"),
            F.max("cabin").alias("last_cabin"),
        )
        .where(col("n_cabins") > 1)
    )


def most_shared_cabins(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` cabins by number of training passengers."""
    cabin_counts_df = (
        TRAIN.read(spark, data_dir)
        .where(col("cabin") != "")
        .groupBy("cabin")
        .agg(
            count("*").alias("n_passengers"),
            count_distinct("ticket").alias("n_tickets"),
        )
    )
    return top_n_rows(cabin_counts_df, [desc("n_passengers"), "cabin"], n).select(
        "place", *cabin_counts_df.columns
    )


def sorted_by_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training row numbers by ticket and cabin so that travel groups are adjacent."""
    train_df = TRAIN.read(spark, data_dir).select(ID, "ticket", "cabin", "full_name")
    numbered_df = add_row_number(
        train_df, ["ticket", desc_nulls_last("cabin"), ID], "sort_position"
    )
    return numbered_df.select(ID, "sort_position", "ticket", "cabin", "full_name")


def shared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the family and ticket keys in both splits; only their outcomes can inform test rows."""
    family = family_key(col("full_name"))
    train_df, test_df = (
        table.read(spark, data_dir).withColumn("family", family)
        for table in (TRAIN, TEST)
    )
    return (
        compare_levels(train_df, test_df, ["family", "ticket"])
        .where("n_train > 0 AND n_test > 0")
        .withColumnsRenamed({"feature": "key_kind", "level_text": "key_value"})
    )


def linked_travel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group passengers into connected components linked by shared tickets and cabins.

    Returns one row per passenger with the group's minimum ID, size and training survival rate.
    """
    passengers_df = read_passengers(spark, data_dir).select(
        "split", ID, LABEL, "ticket", nullif("cabin", lit("")).alias("cabin")
    )
    components_df = materialise(
        add_component_ids(passengers_df, ID, "ticket", "cabin").drop("ticket", "cabin")
    )
    group_lookup = Lookup.aggregate(
        components_df,
        ["component"],
        F.min(ID).alias("group_id"),
        count("*").alias("group_size"),
        count(LABEL).alias("n_train"),
        avg(LABEL).alias("group_rate"),
    )
    return group_lookup.attach(components_df, ID).select(
        "split", ID, *group_lookup.values
    )
