"""End-to-end CLI tests, from CSV ingestion to reports."""

import pyarrow.parquet as pq
import pytest

from rosterlake.cli import main
from rosterlake.registry import QUERIES
from tests.builders import survey_response, arrow_table

# Synthetic employee records.
_FILES = {
    "monday.csv": "header\nE1,2024-01-15,,,Sales,Clerk,L1,Remote,Female,,Active\n",
    "tuesday.csv": "header\nE1,2024-01-15,,,Wrong,Clerk,L1,Remote,Female,,Active\n",
}


@pytest.fixture
def run(spark, tmp_path_factory):
    """Return a helper that runs a CLI command and returns its output rows."""

    def run_command(*args):
        output_path = tmp_path_factory.mktemp("result") / "rows"
        assert main([*map(str, args), "--output", str(output_path)]) == 0
        return [tuple(row.values()) for row in pq.read_table(output_path).to_pylist()]

    return run_command


def test_loads_reports_on_and_withdraws_files(run, tmp_path, capsys):
    feed_dir = tmp_path / "input" / "hris_employees"
    feed_dir.mkdir(parents=True)
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    refresh_args = [
        "refresh",
        "--input",
        feed_dir.parent,
        *warehouse_args,
        "--as-of",
        "2024-06-30",
    ]
    department_query_args = [
        "sql",
        *warehouse_args,
        "SELECT department_name FROM dim_department",
    ]
    for file_name, content in _FILES.items():
        (feed_dir / file_name).write_text(content)
        assert ("gold", "fact_employee_snapshot", 6) in run(
            *refresh_args, "--incremental"
        )
    assert run(*department_query_args) == [("Wrong",)]

    assert run("withdraw", *warehouse_args, "hris_employees", "tuesday")[0][:2] == (
        "E1",
        "reverted",
    )
    run(*refresh_args)
    slice_args = ["--by", "department_name", "--where", "gender=Female", "year=2024"]
    assert run("measures", *warehouse_args, "headcount", *slice_args) == [("Sales", 6)]
    visuals = run(
        "dashboard", *warehouse_args, "--period", "2024-Q2", "--location", "Remote"
    )
    assert ("headcount_distribution", "department:Sales", 1.0) in visuals
    assert len(run("validate", *warehouse_args)) == 17

    capsys.readouterr()
    assert main(["unused", *warehouse_args, "--keep", "2"]) == 0
    unused_gold_dirs = [
        line for line in capsys.readouterr().out.split() if "/gold/" in line
    ]
    assert unused_gold_dirs and all("/00000001-" in path for path in unused_gold_dirs)


def test_query_runs_on_raw_tables(run, messy_dir):
    assert len(run("query", "executive_scorecard", "--input", messy_dir)) == 1


def test_stream_processes_available_data_and_stops(run, tmp_path):
    source_dir = tmp_path / "survey_engagement.parquet"
    source_dir.mkdir()
    pq.write_table(
        arrow_table("survey_engagement", [survey_response("S1", 3)]),
        source_dir / "1.parquet",
    )
    daily_rows = run(
        "stream",
        "survey_load_monitor",
        "--inbox",
        tmp_path,
        "--state",
        tmp_path / "state",
    )
    assert [row[1:] for row in daily_rows] == [(1, 0, 0, 0, "PASS")]


def test_empty_warehouse_returns_error_exit_code(spark, tmp_path, caplog):
    assert main(["validate", "--warehouse", str(tmp_path)]) == 1
    assert "nothing has been published" in caplog.text


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(f"{name}: {query.__doc__}" in stdout for name, query in QUERIES.items())
