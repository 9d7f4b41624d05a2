"""Reports on the organisation hierarchy derived from employees' manager ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from rosterlake.functions.arithmetic import Ratio
from rosterlake.measures import kpi
from rosterlake.measures.privacy import suppress_small_teams
from rosterlake.model import snapshot
from rosterlake.operators.hierarchy import subtree_totals, trace_to_root
from rosterlake.settings import Settings
from rosterlake.sources.scratch import materialize


def _reporting_edges(employees: DataFrame) -> DataFrame:
    return employees.select(
        col("employee_id").alias("node"), col("manager_id").alias("parent")
    )


def reporting_chain(employees: DataFrame) -> DataFrame:
    """Trace each Silver employee's reporting chain to its root, or flag it as broken or cyclic."""
    return trace_to_root(_reporting_edges(employees)).withColumnsRenamed(
        {"node": "employee_id", "status": "chain_status", "top": "top_employee_id"}
    )


def org_rollup(
    employees: DataFrame, answers: DataFrame, settings: Settings
) -> DataFrame:
    """Roll up size, voluntary exits and engagement over each leader's direct and indirect reports.

    Takes Silver employees and dated answers. Employees with a cyclic reporting chain are excluded.
    """
    engagement = Ratio.of_parts("engagement")
    employee_totals = answers.groupBy("employee_id").agg(
        *kpi.avg_engagement().parts("engagement")
    )
    team_totals = (
        employees.join(employee_totals, "employee_id", "left")
        .groupBy(col("manager_id").alias("node"))
        .agg(
            count("*").alias("org_size"),
            count_if(snapshot.employed_on(lit(settings.as_of))).alias(
                "active_headcount"
            ),
            count_if(snapshot.is_voluntary_termination()).alias("voluntary_exits"),
            *engagement.summed().parts("engagement"),
        )
    )
    # A leader's organisation is their direct team plus the teams of all leaders in their subtree.
    leaders = materialize(
        team_totals.join(_reporting_edges(employees), "node"), "leaders"
    )
    direct_reports = leaders.select("node", col("org_size").alias("direct_reports"))
    org_totals = subtree_totals(leaders, team_totals.columns[1:]).join(
        direct_reports, "node"
    )
    report = org_totals.select(
        col("node").alias("leader_id"),
        "direct_reports",
        "org_size",
        (col("height") + 1).alias("levels_below"),
        "active_headcount",
        "voluntary_exits",
        engagement.value().alias("avg_engagement"),
    )
    return suppress_small_teams(
        report, "org_size", ["voluntary_exits", "avg_engagement"], settings
    )
