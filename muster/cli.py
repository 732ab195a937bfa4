"""Command-line interface: `python -m muster <command> --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from muster.catalog import Job, discover_jobs
from muster.operators.profiling import profile
from muster.passengers.models import FULL_TREE_COUNTS
from muster.passengers.recipes import REDUCERS
from muster.plans.predict.saved import score_passengers
from muster.session import build_session
from muster.sources.manifests import ingest, read_lines
from muster.sources.sinks import write_table
from muster.sources.tables import read_csv_or_parquet

_OPTION_TYPES = {int: int, int | None: int, Sequence[int]: int, float: float}
_OPTION_HELP = {
    "data_dir": "folder with the input tables, as Parquet or headed CSV",
    "path": "a file, a folder of files or a pattern",
    "output_dir": "folder for the tables, models and reports that the job delivers",
    "n_trees": "number of trees in the model",
    "age_trees": "number of trees in the forest that fills ages",
    "oob_trees": "number of trees per fold from which out-of-bag accuracy is measured",
    "model_dir": "a model that one of the end-to-end jobs saved",
    "reducer": f"how features are reduced: {', '.join(REDUCERS)}",
    "max_levels": "most levels that a category may have",
    "max_depths": "tree depths to try",
    "min_leaves": "least numbers of rows per leaf to try",
    "n_landmarks": "number of points that trace the surface",
    "files_per_batch": "most files that the stream takes at a time",
    "miss_cost": "how many false alarms weigh as much as one missed survivor",
}


def profile_table(spark: SparkSession, path: str) -> DataFrame:
    """Profile every column of a flat Parquet table or a CSV file with a header."""
    return profile(read_csv_or_parquet(spark, path))


def ingest_files(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Ingest passenger CSV files into typed tables and quarantine invalid lines."""
    return ingest(read_lines(spark, path), output_dir)


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job. Required parameters are positional and the rest are options."""
    parser = argparse.ArgumentParser(
        prog="muster", description="Run a passenger job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for job in [
        profile_table,
        ingest_files,
        score_passengers,
        *discover_jobs().values(),
    ]:
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        _add_parameters(command, job)
        if preset := FULL_TREE_COUNTS.get(job.__name__):
            help_text = ", ".join(f"{name} = {value}" for name, value in preset.items())
            command.add_argument(
                "--full-size", action="store_const", const=preset, help=help_text
            )
        command.add_argument(
            "--result", help="write the job's result to this new Parquet table"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        command.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        command.add_argument(
            "--spark-log-level", default="WARN", help="(default: %(default)s)"
        )
        command.set_defaults(job=job)
    return parser


def _add_parameters(command: argparse.ArgumentParser, job: Job) -> None:
    for name, param in list(inspect.signature(job).parameters.items())[1:]:
        arg_type = _OPTION_TYPES.get(param.annotation, str)
        nargs = "+" if param.annotation == Sequence[int] else None
        if param.default is param.empty:
            command.add_argument(name, type=arg_type, help=_OPTION_HELP.get(name))
        else:
            help_text = f"{_OPTION_HELP.get(name, '')} (default: %(default)s)".lstrip()
            flag = "--" + name.replace("_", "-")
            command.add_argument(
                flag, type=arg_type, nargs=nargs, default=param.default, help=help_text
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, log its reports and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job, path, n_rows, master = (
        options.pop(key) for key in ("job", "result", "show", "master")
    )
    options.update(options.pop("full_size", None) or {})
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("muster").setLevel(logging.INFO)
    spark = build_session(master)
    spark.sparkContext.setLogLevel(options.pop("spark_log_level"))
    result = job(spark, **options)
    (write_table(result, path) if path else result).show(n_rows, truncate=40)
