"""Input table definitions and schemas.

The data directory stores each table as `<name>.parquet` or as `<name>.csv` with a header row.
Either can be a single file or a directory of files.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from muster.functions.sqltext import quoted_col
from muster.operators.reshape import union_with_origin
from muster.workspace import exists, is_file

ID = "passenger_id"
LABEL = "survived"

# Maps column names to CSV headers where they differ by more than case.
CSV_HEADERS = {ID: "PassengerId", "full_name": "Name"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read RFC 4180 files with one record per line and identical headers. Empty fields are null.

    With a `schema`, columns are matched case-insensitively and in any order, by name or by their
    alias in `headers`, and a value that cannot be cast raises an error. Without one, the schema is
    inferred, which requires an extra scan.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        escape='"',
        enforceSchema=False,
        inferSchema=schema is None,
        mode="FAILFAST",
    )
    if schema is None:
        return raw_df
    available_cols = {name.lower(): name for name in raw_df.columns}
    columns = []
    for field in schema:
        header = (headers or {}).get(field.name, field.name)
        source_col = available_cols.get(field.name.lower()) or available_cols.get(
            header.lower()
        )
        if source_col is None:
            raise ValueError(f"{path} has no column {header}.")
        columns.append(quoted_col(source_col).cast(field.dataType).alias(field.name))
    return raw_df.select(*columns)


def read_csv_or_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of unknown schema: CSV with a header for `.csv` paths, otherwise Parquet."""
    return read_csv(spark, path) if _is_csv(path) else spark.read.parquet(path)


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


@dataclass(frozen=True)
class Table:
    """An input table definition. `short_name` is an alternative base name for its CSV file."""

    name: str
    columns: str
    short_name: str | None = None

    @property
    def schema(self) -> StructType:
        """The declared schema. Requires an active SparkSession."""
        return StructType.fromDDL(self.columns)

    def find(self, spark: SparkSession, data_dir: str) -> str | None:
        """Return the table's path in `data_dir`, or None if it does not exist."""
        file_names = [
            f"{self.name}.parquet",
            f"{self.name}.csv",
            f"{self.short_name or self.name}.csv",
        ]
        paths = (f"{data_dir.rstrip('/')}/{file_name}" for file_name in file_names)
        return next((path for path in paths if exists(spark, path)), None)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table from `data_dir`."""
        path = self.find(spark, data_dir)
        if path is None:
            raise FileNotFoundError(
                f"{data_dir} has no {self.name}.parquet or {self.name}.csv."
            )
        return self.read_path(spark, path)

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read `path` with this table's schema: CSV with a header for `.csv`, otherwise Parquet."""
        if _is_csv(path):
            return read_csv(spark, path, self.schema, CSV_HEADERS)
        return spark.read.schema(self.columns).parquet(path)

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's Parquet files as a stream, including files added later."""
        path = f"{data_dir.rstrip('/')}/{self.name}.parquet"
        if is_file(spark, path):
            # The file source requires a directory or a glob, so match a single file with a glob.
            path = path.removesuffix("parquet") + "{parquet}"
        reader = spark.readStream.schema(self.columns)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)


_PASSENGER_FIELDS_DDL = (
    "pclass int, full_name string, sex string, age double, sibsp int, parch int,"
    " ticket string, fare double, cabin string, embarked string"
)
MATRIX_FEATURES = [f"f{n:02d}" for n in range(1, 25)]

TRAIN = Table(
    "passengers_train", f"{ID} bigint, {LABEL} int, {_PASSENGER_FIELDS_DDL}", "train"
)
TEST = Table("passengers_test", f"{ID} bigint, {_PASSENGER_FIELDS_DDL}", "test")
REGISTER = Table("outcome_register", f"full_name string, age double, {LABEL} int")
MANIFEST_LINES = Table(
    "manifest_lines",
    "file_name string, line_no bigint, line_text string,"
    " exported_at timestamp, received_at timestamp",
)
FOLD_SCORES = Table(
    "fold_scores", f"{ID} bigint, fold int, scored_as string, score double"
)
FEATURE_MATRIX = Table(
    "feature_matrix",
    f"{ID} bigint, {LABEL} int, "
    + ", ".join(f"{name} double" for name in MATRIX_FEATURES),
)


def read_splits(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the training and test tables into a dict keyed by 'train' and 'test'."""
    return {"train": TRAIN.read(spark, data_dir), "test": TEST.read(spark, data_dir)}


def read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of train and test with a `split` column. Test rows have a null label."""
    return union_with_origin(read_splits(spark, data_dir))
