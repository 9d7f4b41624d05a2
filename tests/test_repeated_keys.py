"""Test that duplicate key detection keeps per-task memory bounded at any key cardinality.

All people and records are synthetic.
"""

from collections import Counter

import pytest

from rosterlake.operators import dedup, sieve
from rosterlake.quality import constraints
from rosterlake.registry import QUERIES
from rosterlake.settings import DEFAULTS
from rosterlake.sources import feeds
from tests import builders
from tests.comparing import (
    assert_matches_sql,
    collect_by_key,
    sort_rows,
    collect_sorted_rows,
)
from tests.traffic import shuffled

KEY_COUNT = 30_000
KEYS_PER_TASK = 4_000


@pytest.fixture(autouse=True)
def with_small_tasks(monkeypatch):
    """Treat every table as large and limit each task to a few thousand keys."""
    monkeypatch.setattr(sieve, "LARGE_BYTES", 0)
    monkeypatch.setattr(dedup, "KEYS_PER_TASK", KEYS_PER_TASK)


@pytest.fixture(scope="module")
def many_keys_dir(tmp_path_factory):
    """Write valid sources with many survey responses, some duplicated, plus a three-row extract."""
    tables = builders.valid_source_tables()
    tables["survey_engagement"] = [
        builders.survey_response(f"S{n}", 4) for n in range(KEY_COUNT)
    ]
    tables["survey_engagement"] += [
        builders.survey_response(f" S{n}", 2) for n in range(0, KEY_COUNT, 100)
    ]
    lines = [f"S{n},E1,Sales,2024-Q1,Growth,4" for n in (0, 1, KEY_COUNT)]
    tables["extract_lines"] = builders.delivered_file(
        "a.csv", "survey_engagement", lines
    )
    return builders.write_sources(tmp_path_factory.mktemp("many-keys"), tables)


@pytest.fixture
def run_in_small_tasks(spark, many_keys_dir, tmp_path):
    """Return a query runner that fails if any task far exceeds the per-task key limit."""

    def run_query(name):
        with shuffled(spark, tmp_path) as metrics:
            QUERIES[name](spark, many_keys_dir).write.parquet(f"{tmp_path}/result")
        assert 0 < metrics["largest_task"] < 2 * KEYS_PER_TASK
        return spark.read.parquet(f"{tmp_path}/result")

    return run_query


@pytest.mark.parametrize("share", [0.0, 0.1, KEY_COUNT / KEYS_PER_TASK])
def test_duplicate_counts_are_exact_for_any_sample_size(spark, monkeypatch, share):
    monkeypatch.setattr(dedup, "_SAMPLE_SHARE", share)
    keys = [
        (f"K{n % 29_000}", n % 2 or None) if n % 7 else (None, None)
        for n in range(KEY_COUNT)
    ]
    df = builders.make_df(spark, "name string, part int", keys)
    expected = [(*key, count) for key, count in Counter(keys).items() if count > 1]
    assert collect_sorted_rows(dedup.repeated_keys(df, df.columns)) == sort_rows(
        expected
    )


def test_hot_key_is_counted_across_multiple_tasks(spark, tmp_path):
    df = spark.range(KEY_COUNT, numPartitions=30).selectExpr(
        "if(id % 2 = 0, -1, id) AS key"
    )
    with shuffled(spark, tmp_path) as metrics:
        assert collect_sorted_rows(dedup.repeated_keys(df, ["key"])) == [
            (-1, KEY_COUNT // 2)
        ]
    assert metrics["largest_task"] < KEY_COUNT / 3


def test_silver_merge_limits_keys_per_task(run_in_small_tasks, many_keys_dir):
    name = "silver_incremental_merge"
    assert_matches_sql(run_in_small_tasks(name), many_keys_dir, name)


def test_nightly_refresh_limits_keys_per_task(run_in_small_tasks, many_keys_dir):
    name = "warehouse_daily_refresh"
    assert_matches_sql(run_in_small_tasks(name), many_keys_dir, name)


def test_constraints_find_duplicate_key_with_limited_keys_per_task(spark, tmp_path):
    requisitions = [builders.requisition(f"R{n}") for n in (*range(KEY_COUNT), 7)]
    input_dir = builders.write_sources(
        tmp_path / "sources", {"ats_requisitions": requisitions}
    )
    df = feeds.read_feed(spark, input_dir, feeds.REQUISITIONS)
    with shuffled(spark, tmp_path) as metrics:
        violations = constraints.find_violations(
            lambda _: df, feeds.REQUISITIONS, DEFAULTS
        )
        assert (
            collect_sorted_rows(violations, "req_id", "rule_name")
            == [("R7", "repeated_key")] * 2
        )
    assert metrics["largest_task"] < 2 * KEYS_PER_TASK


def test_validation_limits_keys_per_task(run_in_small_tasks):
    checks = collect_by_key(
        run_in_small_tasks("validation_report"), "check_id", "status", "actual"
    )
    assert checks.pop(4) == ("WARN", str(KEY_COUNT))
    assert [status for status, _ in checks.values()] == ["PASS"] * 16


def test_foreign_key_check_limits_keys_per_task(run_in_small_tasks):
    report = run_in_small_tasks("foreign_key_violations")
    assert (
        collect_sorted_rows(report, "unmatched_rows", "ambiguous_rows") == [(0, 0)] * 11
    )
    assert (
        collect_sorted_rows(report.where("fact_table = 'fact_survey'"), "fact_rows")
        == [(KEY_COUNT,)] * 3
    )


def test_publish_views_limits_keys_per_task(run_in_small_tasks, many_keys_dir):
    assert_matches_sql(
        run_in_small_tasks("publish_views"), many_keys_dir, "publish_views"
    )
