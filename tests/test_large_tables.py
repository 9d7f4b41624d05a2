"""Tests that large tables produce the same results as small ones while shuffling few rows.

All test data is synthetic. Some rows carry a random payload so that shuffling them is visible
in the shuffle size.
"""

import random

import pytest
from pyspark.sql.functions import col, lit, nullif, xxhash64

from rosterlake.analytics import insights
from rosterlake.model import dimensions, facts, silver
from rosterlake.model.history import clean_assignments, build_employee_versions
from rosterlake.model.keyed_facts import build_keyed_fact_rows
from rosterlake.operators import keys as surrogate_keys
from rosterlake.operators import sieve
from rosterlake.registry import QUERIES
from rosterlake.reports import workforce
from rosterlake.settings import Settings
from rosterlake.sources import feeds
from rosterlake.sources import store as store_module
from rosterlake.sources.parquet import write_parquet
from rosterlake.sources.scratch import materialize
from tests import builders, messy_company
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.traffic import shuffled

LARGE_RESPONSE_COUNT = 2_500
TOTAL_PAYLOAD_BYTES = LARGE_RESPONSE_COUNT * 4_000


def _random_payload(seed):
    return (
        random.Random(seed)
        .randbytes(TOTAL_PAYLOAD_BYTES // LARGE_RESPONSE_COUNT // 2)
        .hex()
    )


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """Write the messy dataset, padding the survey with responses that have large invalid scores."""
    source_tables = messy_company.generate_tables(seed=7)
    source_tables["hris_employees"].append(builders.employee("BULK"))
    source_tables["survey_engagement"] += [
        builders.survey_response(f"BULK{n}", _random_payload(n), employee_id="BULK")
        for n in range(LARGE_RESPONSE_COUNT)
    ]
    return builders.write_sources(tmp_path_factory.mktemp("bulky"), source_tables)


@pytest.fixture
def with_sieves(spark, monkeypatch):
    """Treat every table as large and auto-broadcast only tiny lookup tables."""
    monkeypatch.setattr(sieve, "LARGE_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "6000")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def run_in_place(spark, bulky_dir, tmp_path):
    """Return a helper that runs a query and asserts it shuffles under half the payload size."""

    def run_query(query_name):
        with shuffled(spark, tmp_path) as shuffle_metrics:
            QUERIES[query_name](spark, bulky_dir).write.parquet(f"{tmp_path}/result")
        assert 0 < shuffle_metrics["bytes"] < TOTAL_PAYLOAD_BYTES / 2
        return spark.read.parquet(f"{tmp_path}/result")

    return run_query


@pytest.mark.parametrize("max_blocks", [1, sieve.MAX_BLOCKS])
def test_bloom_filter_joins_match_native_joins_even_when_saturated(
    spark, with_sieves, monkeypatch, max_blocks
):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", max_blocks)
    join_key = nullif(col("id") % 5_000, lit(7))
    df = spark.range(6_000).select(join_key.alias("key"))
    keys_df = spark.range(0, 5_000, 7).select(join_key.cast("int").alias("key"))
    assert collect_sorted_rows(sieve.semi_join(df, keys_df)) == collect_sorted_rows(
        df.join(keys_df, "key", "left_semi")
    )
    assert collect_sorted_rows(sieve.anti_join(df, keys_df)) == collect_sorted_rows(
        df.join(keys_df, "key", "left_anti")
    )


def test_deduplication_avoids_shuffling_rows_with_unique_keys(run_in_place, bulky_dir):
    assert_matches_sql(run_in_place("silver_survey"), bulky_dir, "silver_survey")


def test_insights_search_does_not_replicate_rows_per_condition(spark, tmp_path):
    employee_rows = [
        builders.employee(f"E{n}", "2025-10-01", manager_id=f"M{n}")
        for n in range(2_000)
    ]
    with shuffled(spark, tmp_path) as shuffle_metrics:
        assert (
            collect_sorted_rows(
                insights.workforce_insights(builders.build_mart(spark, employee_rows))
            )
            == []
        )
    assert shuffle_metrics["rows"] < 6 * len(employee_rows)


def test_restarted_refresh_avoids_shuffling_responses(run_in_place, bulky_dir):
    assert_matches_sql(run_in_place("refresh_restart"), bulky_dir, "refresh_restart")


def _materialize_silver(spark, feed, rows):
    return materialize(
        silver.trim_and_cast(builders.make_raw_df(spark, feed.name, rows), feed), "rows"
    )


def _make_dimension_df(spark, dimension, member_name):
    return builders.make_df(
        spark, f"{dimension.key} long, {dimension.label} string", [(1, member_name)]
    )


def _resolve_employee_keys(spark, tmp_dir, dim_employee_df, settings):
    """Resolve surrogate keys for one response per employee ID (E0, E1, ...).

    Assert that the lookup shuffles under half the payload size, and return the matched keys
    by employee ID.
    """
    response_rows = [
        builders.survey_response(_random_payload(n), n, employee_id=f"E{n}")
        for n in range(LARGE_RESPONSE_COUNT)
    ]
    survey_df = _materialize_silver(spark, feeds.SURVEY, response_rows)
    dim_department_df = _make_dimension_df(spark, dimensions.DEPARTMENT, "Sales")
    gold_tables = {"dim_employee": dim_employee_df, "dim_department": dim_department_df}
    with shuffled(spark, tmp_dir) as shuffle_metrics:
        fact_df = build_keyed_fact_rows(
            facts.SURVEY, survey_df, gold_tables.get, settings
        )
        fact_rows = collect_sorted_rows(fact_df, "score", "employee_sk")
    assert (
        shuffle_metrics["bytes"] < TOTAL_PAYLOAD_BYTES / 2
        and len(fact_rows) == LARGE_RESPONSE_COUNT
    )
    return {f"E{n}": sk for n, sk in fact_rows if sk is not None}


def test_shuffles_only_responses_with_non_derivable_employee_keys(
    spark, tmp_path, with_sieves, monkeypatch
):
    monkeypatch.setattr(surrogate_keys, "_BUCKET_BITS", 14)
    employees_df = _materialize_silver(
        spark, feeds.EMPLOYEES, [builders.employee(f"E{n}") for n in range(2_400)]
    )
    is_late = col("employee_id").endswith("00")
    initial_dim_df = dimensions.dim_employee(employees_df.where(~is_late))
    dim_employee_df = materialize(
        initial_dim_df.union(
            dimensions.dim_employee(employees_df.where(is_late), None, 1)
        ),
        "dim",
    )
    expected = dict(collect_sorted_rows(dim_employee_df, "employee_id", "employee_sk"))
    assert (
        _resolve_employee_keys(spark, tmp_path, dim_employee_df, Settings()) == expected
    )


def test_partitioned_write_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.unset(config_key)
    write_parquet(
        session.range(9).withColumn("part", col("id") % 3), f"{tmp_path}/t", ["part"]
    )
    assert session.conf.get(config_key, None) is None
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/t")) == [
        (n, n % 3) for n in range(9)
    ]


def test_streaming_avoids_shuffling_responses(
    run_in_place, bulky_dir, with_sieves, without_broadcasts
):
    query_name = "stream_engagement_alerts"
    assert_matches_sql(run_in_place(query_name), bulky_dir, query_name)


def test_gold_merge_avoids_shuffling_unaffected_responses(
    run_in_place, bulky_dir, with_sieves
):
    query_name = "gold_incremental_merge"
    assert_matches_sql(run_in_place(query_name), bulky_dir, query_name)


def test_first_upsert_buckets_table_without_full_shuffle(
    spark, tmp_path, with_sieves, monkeypatch
):
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 40_000)
    store = store_module.Store(spark, tmp_path)
    store.replace("table", spark.range(40_000).withColumn("value", xxhash64("id")))
    keys_df = spark.range(39_500, 40_500)
    with shuffled(spark, tmp_path) as shuffle_metrics:
        store.upsert("table", keys_df, keys_df.withColumn("value", col("id")))
        rows = collect_sorted_rows(store.read("table"))
    assert [key for key, _ in rows] == list(range(40_500))
    assert [key for key, value in rows if key == value] == list(range(39_500, 40_500))
    assert all("key_bucket=" in file for file in store.read("table").inputFiles())
    assert shuffle_metrics["rows"] < 4_000


def test_key_lookup_avoids_shuffling_responses_for_current_versions(
    spark, tmp_path, with_sieves
):
    employee_ids = [f"E{n}" for n in range(2_400)]
    employees_df = _materialize_silver(
        spark, feeds.EMPLOYEES, map(builders.employee, employee_ids)
    )
    assignment_rows = [
        builders.assignment(employee_id, "2024-01-15", "Sales")
        for employee_id in employee_ids
    ]
    assignment_rows += [
        builders.assignment(employee_id, "2024-06-01", "Legal")
        for employee_id in employee_ids[:200]
    ]
    assignments_df = clean_assignments(
        builders.make_raw_df(spark, "hris_assignments", assignment_rows)
    )
    versions_df = build_employee_versions(employees_df, assignments_df)
    dim_employee_df = materialize(
        dimensions.dim_employee(employees_df, versions_df), "dim"
    )
    effective_versions_df = dim_employee_df.where("effective_from = '2024-01-15'")
    expected = dict(
        collect_sorted_rows(effective_versions_df, "employee_id", "employee_sk")
    )
    assert (
        _resolve_employee_keys(spark, tmp_path, dim_employee_df, Settings(history=True))
        == expected
    )


def test_silver_merge_avoids_shuffling_unaffected_responses(
    run_in_place, bulky_dir, with_sieves
):
    query_name = "silver_incremental_merge"
    assert_matches_sql(run_in_place(query_name), bulky_dir, query_name)


def test_daily_refresh_avoids_shuffling_responses(run_in_place, bulky_dir):
    query_name = "warehouse_daily_refresh"
    assert_matches_sql(run_in_place(query_name), bulky_dir, query_name)


def test_managers_are_not_shuffled_once_per_month_and_subtotal(spark, tmp_path):
    employee_rows = [
        builders.employee(f"E{n}", "2021-01-01", manager_id=f"M{n}") for n in range(500)
    ]
    with shuffled(spark, tmp_path) as shuffle_metrics:
        report_df = workforce.workforce_planning_measures(
            builders.build_mart(spark, employee_rows)
        )
        assert (
            collect_sorted_rows(report_df, "managers", "avg_span")
            == [(500, 1.0)] * 48 * 8
        )
    assert shuffle_metrics["rows"] < 48 * len(employee_rows)


def test_validation_avoids_shuffling_responses(run_in_place):
    statuses = dict(
        collect_sorted_rows(run_in_place("validation_report"), "check_id", "status")
    )
    assert len(statuses) == 17 and {statuses[check_id] for check_id in (5, 6, 7)} == {
        "PASS"
    }


def test_requisition_join_shuffles_only_hired_candidates(spark, tmp_path, with_sieves):
    stages = ["Hired", *["Applied"] * 9] * (LARGE_RESPONSE_COUNT // 10)
    candidate_rows = [
        builders.candidate(_random_payload(n), stage, req_id=f"R{n}")
        for n, stage in enumerate(stages)
    ]
    requisition_rows = [
        builders.requisition(f"R{n}", closed_date="2024-01-31")
        for n in range(len(candidate_rows))
    ]
    candidates_df = _materialize_silver(spark, feeds.CANDIDATES, candidate_rows)
    gold_tables = {
        "requisitions": _materialize_silver(
            spark, feeds.REQUISITIONS, requisition_rows
        ),
        "dim_department": _make_dimension_df(spark, dimensions.DEPARTMENT, "Sales"),
        "dim_recruitment_source": _make_dimension_df(
            spark, dimensions.SOURCE, "Job Board"
        ),
    }
    with shuffled(spark, tmp_path) as shuffle_metrics:
        fact_df = build_keyed_fact_rows(
            facts.RECRUITMENT, candidates_df, gold_tables.get, Settings()
        )
        actual = collect_sorted_rows(fact_df, "candidate_id", "time_to_fill_days")
    expected_days = [30 if stage == "Hired" else None for stage in stages]
    assert actual == sorted(
        (_random_payload(n), days) for n, days in enumerate(expected_days)
    )
    assert shuffle_metrics["bytes"] < TOTAL_PAYLOAD_BYTES / 2


def test_foreign_key_check_avoids_shuffling_responses(run_in_place):
    report_df = run_in_place("foreign_key_violations")
    assert (
        collect_sorted_rows(report_df, "unmatched_rows", "ambiguous_rows")
        == [(0, 0)] * 11
    )


def test_publishing_views_avoids_shuffling_responses(run_in_place, bulky_dir):
    assert_matches_sql(run_in_place("publish_views"), bulky_dir, "publish_views")
