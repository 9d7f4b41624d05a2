"""Test the query plan properties that determine scalability on large, skewed data."""

import re

import pytest
from pyspark.sql.functions import col

from rosterlake.model.facts import FACTS
from rosterlake.model.keyed_facts import build_keyed_fact_rows
from rosterlake.plans import trial
from rosterlake.registry import QUERIES
from rosterlake.settings import DEFAULTS
from tests.comparing import assert_matches_sql, physical_plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("silver_survey", 1),
        ("fact_employee_snapshot", 1),
        ("recruitment_funnel", 2),
        ("attrition_by_department", 3),
        ("snapshot_as_of_history", 3),
        ("headcount_bridge", 4),
    ],
)
def test_queries_reuse_upstream_partitioning(
    spark, messy_dir, without_broadcasts, name, shuffles
):
    assert physical_plan(QUERIES[name](spark, messy_dir)).count("Exchange") == shuffles


def test_dedup_applies_partial_window_group_limit_before_shuffle(spark, messy_dir):
    plan = physical_plan(QUERIES["silver_employees"](spark, messy_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("name", ["engagement_vs_attrition", "measure_query"])
def test_responses_are_aggregated_before_joining_large_employee_table(
    spark, messy_dir, without_broadcasts, name
):
    plan = physical_plan(QUERIES[name](spark, messy_dir))
    assert "HashAggregate(keys=[employee_id" in plan
    assert plan.count("ReadSchema: struct<response_id") == 1 and "_hot_key" not in plan


def test_date_filter_prunes_year_partitions_of_stored_fact(spark, messy_dir):
    monthly_totals = (
        trial.create_gold_warehouse(spark, messy_dir)
        .mart()
        .monthly_workforce("department_name")
    )
    plan = physical_plan(monthly_totals.where(col("snapshot_date") >= "2025-10-01"))
    assert re.search(r"PartitionFilters: \[[^\]]*dynamicpruning", plan)


def test_fact_and_excluded_rows_share_one_join_chain(
    spark, messy_dir, without_broadcasts
):
    warehouse = trial.create_gold_warehouse(spark, messy_dir)
    gold = warehouse.gold()
    for fact, expected_joins in zip(FACTS, (4, 3, 2), strict=True):
        fact_df = build_keyed_fact_rows(
            fact, warehouse.silver().read(fact.feed), gold.read, DEFAULTS
        )
        assert physical_plan(fact_df).count("SortMergeJoin") == expected_joins
        table_dirs = [
            gold.sole_folder(name) for name in (fact.table, f"{fact.table}_excluded")
        ]
        assert len({table_dir.rpartition("/")[0] for table_dir in table_dirs}) == 1


@pytest.mark.parametrize(
    "name",
    [
        "fact_survey",
        "fact_recruitment",
        "rejection_reason_groups",
        "reporting_chain",
        "org_rollup",
        "load_exclusions",
        "silver_withdraw_files",
        "publish_views",
        "engagement_vs_attrition",
        "executive_scorecard",
        "measure_query",
        "engagement_before_exit",
    ],
)
def test_results_are_unchanged_when_lookup_joins_are_salted(
    spark, messy_dir, with_salting, name
):
    assert_matches_sql(QUERIES[name](spark, messy_dir), messy_dir, name)
