import pandas as pd
import pytest

from muster.catalog import discover_jobs
from muster.cli import build_parser
from tests.awkward_tables import TEST_LINES


@pytest.fixture
def delivery(tmp_path):
    path = tmp_path / "test_1.csv"
    path.write_text(
        "\n".join(line for line in TEST_LINES if TEST_LINES[line] != "malformed")
    )
    return str(path)


def test_every_job_has_docstring_and_subcommand():
    parser = build_parser()
    assert "rule_submission" in parser.format_help()
    for name, job in discover_jobs().items():
        assert job.__doc__ and parser.parse_args([name, "data"]).job is job


def test_parses_float_options():
    args = build_parser().parse_args(
        ["decision_thresholds", "data", "--miss-cost", "2.5"]
    )
    assert args.miss_cost == 2.5
