"""Publishing of Gold tables and reporting views for ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.model.snapshot import FLAG_TOTALS
from rosterlake.plans.gold import GOLD_TABLES
from rosterlake.plans.stored_mart import StoredMart
from rosterlake.plans.warehouse import Warehouse
from rosterlake.reports.views import VIEWS
from rosterlake.sources.files import Location
from rosterlake.sources.store import Store

_TREND = "headcount_trend"


class _RolledUpMart(StoredMart):
    """A mart that rolls up monthly counts from the stored, finest-grain headcount trend."""

    def __init__(self, gold: Store, trend: DataFrame) -> None:
        super().__init__(gold)
        self._trend = trend

    def monthly_workforce(self, *by: str) -> DataFrame:
        aggregations = [F.sum(name).alias(name) for name in FLAG_TOTALS.values()]
        return self._trend.groupBy(*by, "snapshot_date").agg(*aggregations)


def precompute_views(warehouse: Warehouse) -> None:
    """Materialize the views so dashboards do not scan the fact tables for every visual."""
    version = warehouse.gold().version
    store = warehouse.precomputed_views()
    trend = store.replace(_TREND, VIEWS[_TREND].build(warehouse.mart(version)))
    mart = _RolledUpMart(warehouse.gold(version), trend)
    store.replace_all(
        {name: view.build(mart) for name, view in VIEWS.items() if name != _TREND}
    )
    store.commit(gold_version=version)


def publish_views(warehouse: Warehouse) -> list[str]:
    """Register the published Gold tables and reporting views as temp views and return their names.

    The views are pinned to the current Gold version until the next call. Precomputed results are
    used if they were built from that same version.
    """
    version = warehouse.gold().version
    view_store = warehouse.precomputed_views()
    mart = warehouse.mart(version)
    is_current = view_store.notes.get("gold_version") == version
    for name in GOLD_TABLES:
        mart.table(name).createOrReplaceTempView(name)
    for name, view in VIEWS.items():
        view_df = view_store.read(name) if is_current else view.build(mart)
        view_df.createOrReplaceTempView(name)
    return [*GOLD_TABLES, *VIEWS]


def publish_to_catalog(warehouse: Warehouse, database: str) -> None:
    """Register the Gold tables and precomputed views in a Spark catalog database.

    Other sessions can query them for the lifetime of the catalog: until the application ends with
    the in-memory catalog, or permanently with a metastore. Each entry is a view over a single
    Parquet folder, and republishing points it to the new folder.
    """
    spark, gold = warehouse.spark, warehouse.gold()
    if warehouse.precomputed_views().notes.get("gold_version") != gold.version:
        precompute_views(warehouse)
    view_store = warehouse.precomputed_views()
    tables_to_compact = {
        name: gold.read(name) for name in GOLD_TABLES if not gold.sole_folder(name)
    }
    if tables_to_compact:
        view_store.replace_all(tables_to_compact)
        view_store.commit()

    database_path = str(Location(spark, f"{warehouse.folder}/catalog"))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {{home}}",
        home=database_path,
    )
    for name in (*GOLD_TABLES, *VIEWS):
        select_sql = _build_select_sql(
            view_store if name in (*VIEWS, *tables_to_compact) else gold, name
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{name} AS {select_sql}"
        )


def _build_select_sql(store: Store, name: str) -> str:
    columns = ", ".join(map(_quote_identifier, store.read(name).columns))
    return f"SELECT {columns} FROM parquet.{_quote_identifier(store.sole_folder(name))}"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def attrition_with_versions(spark: SparkSession, database: str) -> DataFrame:
    """Read the attrition view from the catalog and add employee version and survey answer counts.

    `versions` counts the employee versions in the row's quarter and department. `answers` counts
    the survey answers linked to those versions in that quarter.
    """
    prefix = _quote_identifier(database)
    return spark.sql(f"""
        WITH referring AS (
            SELECT date_sk, employee_sk, department_sk, 0 AS answers
            FROM {prefix}.fact_employee_snapshot
            UNION ALL
            SELECT survey_date_sk, employee_sk, NULL, 1 FROM {prefix}.fact_survey
        ), per_version AS (
            -- All snapshot rows of a version have the same department.
            SELECT quarter_name, employee_sk, max(department_sk) AS department_sk,
                sum(answers) AS answers
            FROM referring JOIN {prefix}.dim_date USING (date_sk)
            GROUP BY ALL
        ), behind AS (
            SELECT quarter_name, department_sk, count(*) AS versions, sum(answers) AS answers
            FROM per_version
            GROUP BY ALL
        )
        SELECT report.*, versions, answers
        FROM behind JOIN {prefix}.dim_department USING (department_sk)
        JOIN {prefix}.attrition_by_department report USING (quarter_name, department_name)
        """).select(
        *spark.table(f"{prefix}.attrition_by_department").columns, "versions", "answers"
    )


def audit_views(spark: SparkSession) -> DataFrame:
    """Query each registered view through SQL and return its row count and control total."""
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{name}' AS view_name, count(*) AS row_count, "
            f"coalesce(sum({view.control_column}), 0) AS control_total FROM {name}"
            for name, view in VIEWS.items()
        )
    )
