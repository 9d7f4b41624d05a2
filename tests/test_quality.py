"""Test that data quality checks pass on valid tables and fail on corrupted ones."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, repeat

from rosterlake.model.mart import LiveMart
from rosterlake.plans import trial
from rosterlake.quality import checks, constraints, exclusions, profile, rules
from rosterlake.settings import DEFAULTS
from rosterlake.sources.feeds import EMPLOYEES, FEEDS, REQUISITIONS, SURVEY
from rosterlake.sources.store import Store
from tests.builders import (
    employee,
    make_df,
    build_mart,
    valid_source_tables,
    write_sources,
)
from tests.comparing import collect_by_key, collect_sorted_rows


@pytest.fixture(scope="module")
def sound_layers(spark, tmp_path_factory):
    data_dir = write_sources(tmp_path_factory.mktemp("sound"), valid_source_tables())
    return trial.create_gold_warehouse(spark, data_dir).published_layers()


def _corrupt_table(layers, table, corrupt):
    """Return the layers with `corrupt` applied to one Silver or Gold table."""

    def wrap_reader(read):
        return lambda name: corrupt(read(name)) if name == table else read(name)

    return checks.Layers(
        layers.bronze,
        wrap_reader(layers.silver),
        wrap_reader(layers.gold),
        layers.settings,
    )


def _drop_all_rows(rows):
    return rows.limit(0)


def _duplicate_rows(rows):
    return rows.union(rows)


def _set_column(column, sql_expr):
    return lambda rows: rows.withColumn(column, expr(sql_expr))


def test_all_checks_pass_on_valid_warehouse(sound_layers):
    results = checks.run_checks(sound_layers)
    assert collect_by_key(checks.summary(results), "status", "checks") == {
        "PASS": 17,
        "WARN": 0,
        "FAIL": 0,
    }
    assert all(
        name and details
        for name, details in collect_sorted_rows(results, "check_name", "details")
    )


@pytest.mark.parametrize(
    ("check_id", "group", "table", "damage"),
    [
        (1, "RowCounts", EMPLOYEES, _drop_all_rows),
        (2, "RowCounts", "dim_employee", _duplicate_rows),
        (3, "RowCounts", "fact_recruitment", _drop_all_rows),
        (4, "RowCounts", "fact_survey", _drop_all_rows),
        (5, "KeyIntegrity", EMPLOYEES, _duplicate_rows),
        (6, "KeyIntegrity", "dim_employee", _duplicate_rows),
        (7, "KeyIntegrity", "dim_employee", _drop_all_rows),
        (
            8,
            "BusinessRules",
            EMPLOYEES,
            _set_column("termination_date", "hire_date - 1"),
        ),
        (9, "BusinessRules", EMPLOYEES, _set_column("employment_status", "'Active'")),
        (10, "BusinessRules", SURVEY, _set_column("score", "6")),
        (
            11,
            "BusinessRules",
            REQUISITIONS,
            _set_column("closed_date", "opened_date - 1"),
        ),
        (12, "KPIReconciliation", "fact_employee_snapshot", _drop_all_rows),
        (
            13,
            "KPIReconciliation",
            "fact_employee_snapshot",
            _set_column("new_hire_flag", "1"),
        ),
        (14, "KPIReconciliation", "fact_employee_snapshot", _duplicate_rows),
        (15, "KPIReconciliation", "fact_recruitment", _set_column("hired_flag", "0")),
        (16, "DimDate", "dim_date", lambda df: df.where("date_sk <> 20240229")),
        (17, "DimDate", "dim_date", _set_column("is_month_end", "false")),
    ],
)
def test_each_check_fails_on_corrupted_table(
    sound_layers, check_id, group, table, damage
):
    results = checks.run_checks(_corrupt_table(sound_layers, table, damage), [group])
    assert collect_by_key(results, "check_id", "status")[check_id] == "FAIL"


def test_small_shortfall_or_surplus_only_warns(spark):
    expected = {100: "PASS", 98: "WARN", 97: "FAIL", 101: "WARN", None: "FAIL"}
    counts = make_df(spark, "actual int", zip(expected))
    results = counts.withColumn(
        "status", checks.check_status(lit(100), col("actual"), 98)
    )
    assert collect_by_key(results, "actual", "status") == expected


def test_row_is_quarantined_once_per_violated_constraint(sound_layers):
    def add_invalid_duplicate(rows):
        invalid_values = {
            "job_title": repeat(lit("é"), 151),
            "hire_date": lit(None).cast("date"),
        }
        return rows.union(rows.where("employee_id = 'E1'").withColumns(invalid_values))

    layers = _corrupt_table(sound_layers, EMPLOYEES, add_invalid_duplicate)
    violations = constraints.find_violations(layers.silver, EMPLOYEES, DEFAULTS)
    assert collect_sorted_rows(violations, "employee_id", "rule_name") == [
        ("E1", "null_required"),
        ("E1", "repeated_key"),
        ("E1", "repeated_key"),
        ("E1", "too_long"),
    ]


@pytest.mark.parametrize(
    ("damage", "expected"), [(_drop_all_rows, (2, 2, 0)), (_duplicate_rows, (2, 0, 2))]
)
def test_unmatched_and_ambiguous_foreign_keys_are_counted(
    sound_layers, damage, expected
):
    gold = _corrupt_table(sound_layers, "dim_recruitment_source", damage).gold
    violations = constraints.foreign_key_violations(gold).where(
        "unmatched_rows + ambiguous_rows > 0"
    )
    assert collect_sorted_rows(violations) == [
        ("fact_recruitment", "dim_recruitment_source", *expected)
    ]


def test_out_of_range_enps_is_reported(spark, sound_layers):
    trend = make_df(
        spark,
        "survey_quarter string, department_name string, category string, enps double",
        [
            ("2024-Q1", "Sales", "eNPS (0-10)", -100.1),
            ("2024-Q2", "Sales", "eNPS (0-10)", 100.0),
        ],
    )
    assert collect_sorted_rows(
        rules.business_rule_violations(sound_layers.silver, trend, DEFAULTS)
    ) == [("enps_out_of_range", "survey_engagement", "2024-Q1/Sales", "FAIL")]


def test_excluded_rows_are_quarantined_with_raw_values(spark, tmp_path):
    rows = [employee("E1"), employee("E1"), employee(" E2", " TBD ")]
    exclusions.quarantine_exclusions(build_mart(spark, rows), Store(spark, tmp_path))
    quarantined = Store(spark, tmp_path).read("hris_employees_excluded")
    assert quarantined.columns == [*EMPLOYEES.bronze_columns, "reason"]
    assert collect_sorted_rows(quarantined, "employee_id", "hire_date", "reason") == [
        (" E2", " TBD ", "missing_required"),
        ("E1", "2024-01-15", "superseded"),
    ]


def test_profile_stats_are_exact_or_within_error_bounds(spark, any_dir):
    profiles = profile.profile_sources(LiveMart.open(spark, any_dir).bronze)
    column_stats = {row[:2]: row[2:] for row in collect_sorted_rows(profiles)}
    assert len(column_stats) == 34
    for feed in FEEDS:
        table = pq.read_table(f"{any_dir}/{feed.name}.parquet")
        for column in feed.columns:
            _assert_profile(table[column].to_pylist(), *column_stats[feed.name, column])


def _assert_profile(
    values,
    rows,
    null_count,
    blank_count,
    max_length,
    distinct_count,
    dominant_value,
    share,
):
    counts = Counter(value for value in values if value is not None)
    assert (rows, null_count) == (len(values), values.count(None))
    assert blank_count == sum(
        count for value, count in counts.items() if not value.strip(" ")
    )
    assert max_length == max(map(len, counts), default=None)
    assert abs(distinct_count - len(counts)) <= max(2, 0.05 * len(counts))
    top_share = max(counts.values()) / rows if counts else 0
    if dominant_value is None:
        assert share is None and top_share < 0.05
    else:
        assert top_share >= 0.03
        assert counts[dominant_value] / rows == pytest.approx(top_share, abs=0.01)
        assert counts[dominant_value] / rows == pytest.approx(share, abs=0.01)
