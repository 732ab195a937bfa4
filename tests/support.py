"""Shared test helpers."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

FORCE_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def values(df: DataFrame, column: str, order_by: str = "id") -> list:
    """Collect `column` into a list, sorted by the `order_by` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def to_pandas(df: DataFrame, index: str | None = None) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(index).sort_index() if index else pdf


def read_input(
    data_dir: str, table_name: str, index: str | None = "passenger_id"
) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    return pdf.set_index(index).sort_index() if index else pdf


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a query in DuckDB with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    assert len(actual) == len(expected)
    for got, want in zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key)):
        assert len(got) == len(want) and all(map(values_match, got, want)), (got, want)


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every pair of one positive and one negative row."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2


def read_register_labels(data_dir: str) -> pd.Series:
    """Return ground-truth labels by ID for test passengers whose outcome is unambiguous."""
    register = read_input(data_dir, "outcome_register", None).dropna(
        subset=["full_name"]
    )
    outcomes = register.groupby(["full_name", "age"], dropna=False).survived.agg(
        ["min", "max"]
    )
    unambiguous = outcomes[outcomes["min"] == outcomes["max"]].reset_index()
    matched = read_input(data_dir, "passengers_test", None).merge(
        unambiguous, on=["full_name", "age"]
    )
    return matched.set_index("passenger_id")["min"].astype(int)


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def classify_person_types(full_names: pd.Series) -> pd.Series:
    """Classify each name as man, boy or woman by its title (the first word after a comma)."""
    man_titles = ["Capt", "Don", "Major", "Col", "Rev", "Dr", "Sir", "Mr", "Jonkheer"]
    type_by_title = dict.fromkeys(man_titles, "man") | {"Master": "boy"}
    return full_names.str.extract(r",\s(\w+)")[0].map(type_by_title).fillna("woman")


def extract_cohort_surnames(full_names: pd.Series) -> pd.Series:
    """Return the text before the last comma for women and boys, and null for everyone else."""
    has_cohort_surname = full_names.str.contains(",") & (
        classify_person_types(full_names) != "man"
    )
    return full_names.str.rpartition(",")[0].where(has_cohort_surname)


def assert_prediction_quality(
    scores: pd.DataFrame, labels: pd.Series, min_accuracy: float, min_auc: float
):
    """Assert that predictions agree with probabilities and meet both thresholds on labelled IDs."""
    assert scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()
    assert (scores.prediction[labels.index] == labels).mean() >= min_accuracy
    assert pairwise_auc(labels, scores.probability[labels.index]) >= min_auc


def read_predictions(output_dir: Path) -> dict[int, int]:
    """Read CSV predictions keyed by passenger ID. Every part file must have the header."""
    predictions = pd.concat(map(pd.read_csv, output_dir.glob("part-*.csv")))
    assert (
        list(predictions) == ["PassengerId", "Survived"]
        and predictions.PassengerId.is_unique
    )
    return dict(zip(predictions.PassengerId, predictions.Survived))
