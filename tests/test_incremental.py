"""Tests that incremental merges match a full rebuild and are idempotent."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, concat, isnull, lit

from rosterlake.model import facts, silver
from rosterlake.model.dimensions import NAME_DIMENSIONS
from rosterlake.plans import bronze, incremental, trial
from rosterlake.plans.gold import excluded_table, load_gold
from rosterlake.plans.gold_merge import can_merge_gold, merge_gold
from rosterlake.plans.history import merge_assignments
from rosterlake.plans.silver_tables import SilverTables
from rosterlake.quality.constraints import foreign_key_violations
from rosterlake.session import run_concurrently
from rosterlake.settings import DEFAULTS
from rosterlake.sources import deliveries
from rosterlake.sources.feeds import EMPLOYEES, FEEDS, read_feed
from rosterlake.sources.store import Store
from tests.builders import (
    survey_response,
    assignment,
    delivered_file,
    employee,
    make_raw_df,
    valid_source_tables,
    write_sources,
)
from tests.comparing import collect_by_key, collect_sorted_rows


@pytest.fixture
def tables(spark, tmp_path):
    return SilverTables(Store(spark, tmp_path))


@pytest.fixture
def delivery(spark, messy_dir):
    lines_df = deliveries.with_target(deliveries.read_delivery(spark, messy_dir))
    return {feed: deliveries.parse_records(lines_df, feed) for feed in FEEDS}


def test_delivery_merge_matches_full_load_and_is_idempotent(spark, messy_dir, delivery):
    warehouse = trial.create_silver_warehouse(spark, messy_dir)

    def ingest_and_merge(lines_df):
        bronze.ingest(warehouse, lines_df)
        return {
            action
            for *_, action, _ in collect_sorted_rows(
                incremental.merge_deliveries(warehouse)
            )
        }

    lines_df = deliveries.read_delivery(spark, messy_dir)
    redelivered_df = lines_df.withColumn(
        "file_name", concat(lit("again_"), "file_name")
    )
    assert ingest_and_merge(lines_df) == {
        "insert",
        "update",
        "delete",
        "unchanged",
        "reject",
    }
    assert ingest_and_merge(lines_df) == set()
    assert ingest_and_merge(redelivered_df) == {"unchanged", "reject"}
    for feed in FEEDS:
        full_load_df = silver.clean(
            read_feed(spark, messy_dir, feed).union(delivery[feed]), feed
        )
        assert collect_sorted_rows(
            warehouse.silver().read(feed)
        ) == collect_sorted_rows(full_load_df)


def test_merge_requires_initial_full_load(spark):
    with pytest.raises(ValueError, match="needs a full load"):
        incremental.merge_deliveries(trial.create_empty_warehouse(spark))


def test_merge_leaves_other_keys_unchanged(spark, tables):
    tables.rebuild(
        EMPLOYEES, make_raw_df(spark, EMPLOYEES.name, [employee("E1"), employee("E2")])
    )
    before = collect_by_key(
        tables.read(EMPLOYEES, stamped=True), "employee_id", "dw_load_date"
    )
    tables.merge(
        EMPLOYEES,
        make_raw_df(spark, EMPLOYEES.name, [employee("E2", department="Care")]),
    )
    after = collect_by_key(
        tables.read(EMPLOYEES, stamped=True), "employee_id", "dw_load_date"
    )
    assert after["E1"] == before["E1"]
    assert after["E2"] > before["E2"]


def test_late_arriving_stale_row_does_not_restore_deleted_employee(spark, tables):
    batches = [(2023, "2020-01-01", 1), (2025, "TBD", 0), (2024, "2020-01-01", 0)]
    for load_year, hire_date, expected_count in batches:
        row = employee("E1", hire_date, dw_load_date=datetime(load_year, 1, 1))
        tables.merge(EMPLOYEES, make_raw_df(spark, EMPLOYEES.name, [row]))
        assert tables.read(EMPLOYEES).count() == expected_count


def test_withdrawn_files_are_removed_from_silver_and_excluded_from_rebuilds(
    spark, tmp_path, messy_dir, tables
):
    raw_df = read_feed(spark, messy_dir, EMPLOYEES)
    withdrawn_files = ["hris_employees_20250614.csv", "hris_employees_20260102.csv"]
    tables.rebuild(EMPLOYEES, raw_df)
    outcomes = collect_sorted_rows(
        incremental.withdraw_files(tables, EMPLOYEES, raw_df, withdrawn_files),
        "outcome",
    )
    assert set(outcomes) == {("removed",), ("restored",), ("reverted",), ("unchanged",)}
    remaining_df = raw_df.where(
        isnull("dw_source_file") | ~col("dw_source_file").isin(withdrawn_files)
    )
    expected = collect_sorted_rows(silver.clean(remaining_df, EMPLOYEES))
    reopened_tables = SilverTables(Store(spark, tmp_path))
    assert collect_sorted_rows(reopened_tables.read(EMPLOYEES)) == expected
    reopened_tables.rebuild(EMPLOYEES, raw_df)
    assert collect_sorted_rows(reopened_tables.read(EMPLOYEES)) == expected


def test_snapshot_refresh_matches_full_rebuild(
    spark, tmp_path, messy_dir, tables, delivery
):
    raw_df = read_feed(spark, messy_dir, EMPLOYEES)
    rebuilt_df = facts.build_snapshot_rows(
        silver.clean(raw_df.union(delivery[EMPLOYEES]), EMPLOYEES), DEFAULTS
    )
    incremental.load_snapshot(tables, raw_df, DEFAULTS)
    assert not incremental.refresh_snapshot(tables, delivery[EMPLOYEES]).isEmpty()
    assert incremental.refresh_snapshot(tables, delivery[EMPLOYEES]).isEmpty()
    assert collect_sorted_rows(
        Store(spark, tmp_path).read(facts.SNAPSHOT.table)
    ) == collect_sorted_rows(rebuilt_df)


def _gold_contents(spark, warehouse):
    """Collect the rows of every Gold table, with natural keys in place of surrogate keys."""
    mart, gold = warehouse.mart(), warehouse.gold()
    gold_dfs = [
        *(
            gold.read(dimension.table).select(dimension.label)
            for dimension in NAME_DIMENSIONS
        ),
        *(gold.read(excluded_table(fact)) for fact in facts.FACTS),
        gold.read("dim_employee"),
        mart.snapshot("employee_id"),
        mart.answers("employee_id"),
        mart.applications(),
        mart.requisitions(),
        mart.employees(),
    ]
    return run_concurrently(
        spark,
        lambda df: collect_sorted_rows(df, *sorted(set(df.columns) - {"employee_sk"})),
        gold_dfs,
    )


def test_gold_merge_matches_full_rebuild_and_preserves_surrogate_keys(
    spark, messy_dir, with_small_buckets
):
    def collect_surrogate_keys():
        gold = warehouse.gold()
        employee_keys = collect_by_key(
            gold.read("dim_employee"), "employee_id", "employee_sk"
        )
        return employee_keys | collect_by_key(
            gold.read("dim_department"), "department_name", "department_sk"
        )

    warehouse = trial.create_gold_warehouse(spark, messy_dir)
    keys_before = collect_surrogate_keys()
    bronze.ingest(warehouse, deliveries.read_delivery(spark, messy_dir))
    incremental.merge_deliveries(warehouse)
    assert not merge_gold(warehouse).isEmpty()
    assert merge_gold(warehouse).isEmpty()
    assert all(
        keys_before.get(natural_key, sk) == sk
        for natural_key, sk in collect_surrogate_keys().items()
    )
    assert all(
        row[-2:] == (0, 0)
        for row in collect_sorted_rows(foreign_key_violations(warehouse.gold().read))
    )
    merged_contents = _gold_contents(spark, warehouse)
    load_gold(warehouse)
    assert merged_contents == _gold_contents(spark, warehouse)


def test_gold_merge_cascades_changes_to_dependent_rows(spark, tmp_path):
    source_tables = valid_source_tables()
    source_tables["survey_engagement"].append(
        survey_response("S3", 5, employee_id="E3")
    )
    source_tables["hris_employees"][0]["location"] = "Only E1's"
    source_tables["extract_lines"] = [
        *delivered_file(
            "people.csv",
            "hris_employees",
            ["E1,TBD,,,Sales,,L1,Remote,,,", "E3,2025-12-01,,,Sales,,L1,Remote,,,"],
        ),
        *delivered_file(
            "jobs.csv",
            "ats_requisitions",
            ["R1,Sales,L1,Remote,2024-01-01,2024-03-01,,Filled"],
        ),
    ]
    warehouse = trial.create_gold_warehouse(
        spark, write_sources(tmp_path, source_tables)
    )
    bronze.ingest(warehouse, deliveries.read_delivery(spark, tmp_path))
    incremental.merge_deliveries(warehouse)
    changes_df = merge_gold(warehouse)
    assert collect_sorted_rows(
        changes_df.where("snapshot_date IS NULL").drop("snapshot_date")
    ) == [
        ("dim_employee", "E1", "delete"),
        ("dim_employee", "E3", "insert"),
        ("dim_location", "Only E1's", "delete"),
        ("fact_recruitment", "C1", "update"),
        ("fact_survey", "S1", "delete"),
        ("fact_survey", "S2", "delete"),
        ("fact_survey", "S3", "insert"),
    ]
    snapshot_change_counts_df = (
        changes_df.dropna().groupBy("record_key", "merge_action").count()
    )
    assert collect_sorted_rows(snapshot_change_counts_df) == [
        ("E1", "delete", 24),
        ("E3", "insert", 1),
    ]

    raw_df = warehouse.bronze().read(EMPLOYEES.name)
    incremental.withdraw_files(warehouse.silver(), EMPLOYEES, raw_df, ["people"])
    assert not can_merge_gold(warehouse)


def test_backdated_assignment_splits_history_and_preserves_surrogate_keys(
    spark, tmp_path
):
    def merge_and_collect(rows):
        raw_df = make_raw_df(spark, "hris_assignments", rows)
        version_columns = [
            "employee_id",
            "department",
            "effective_from",
            "effective_to",
        ]
        return collect_by_key(
            merge_assignments(Store(spark, tmp_path), raw_df),
            "employee_sk",
            *version_columns
        )

    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    initial_versions = merge_and_collect(
        [
            assignment("E1", "2024-01-01", "Sales"),
            assignment("E1", "2024-03-01", "Sales"),
            assignment("E2", "2024-01-01", "Sales"),
        ]
    )
    assert set(initial_versions.values()) == {
        ("E1", "Sales", january, None),
        ("E2", "Sales", january, None),
    }

    late_rows = [
        assignment("E1", "2024-02-01", "Care"),
        assignment("E3", "2024-01-01", "Care"),
    ]
    updated_versions = merge_and_collect(late_rows)
    assert set(updated_versions.values()) == {
        ("E1", "Sales", january, february),
        ("E1", "Care", february, march),
        ("E1", "Sales", march, None),
        ("E2", "Sales", january, None),
        ("E3", "Care", january, None),
    }
    assert all(
        updated_versions[sk][:3] == version[:3]
        for sk, version in initial_versions.items()
    )
    assert merge_and_collect(late_rows) == updated_versions
