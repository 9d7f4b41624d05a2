"""The seventeen post-load data quality checks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from rosterlake import vocabulary as words
from rosterlake.functions.periods import date_key
from rosterlake.model import dimensions, facts, silver, snapshot
from rosterlake.model.dimensions import DIM_DATE, DIM_EMPLOYEE
from rosterlake.model.mart import LiveMart
from rosterlake.operators.joins import full_outer_join_all
from rosterlake.settings import Settings
from rosterlake.sources.feeds import (
    CANDIDATES,
    EMPLOYEES,
    FEEDS,
    REQUISITIONS,
    SURVEY,
    Feed,
)


class Layers:
    """Readers for the tables to validate, memoized so all metrics on a table share one scan."""

    def __init__(
        self,
        bronze: Callable[[Feed], DataFrame],
        silver: Callable[[Feed], DataFrame],
        gold: Callable[[str], DataFrame],
        settings: Settings,
    ) -> None:
        self.bronze = cache(bronze)
        self.silver = cache(silver)
        self.gold = cache(gold)
        self.settings = settings

    @classmethod
    def preview(cls, mart: LiveMart) -> Layers:
        """Build the layers a load of the mart's raw tables would produce, without writing them."""
        builders = {
            DIM_EMPLOYEE: lambda: dimensions.dim_employee(mart.silver(EMPLOYEES)),
            facts.SNAPSHOT.table: lambda: mart.snapshot().withColumn(
                "date_sk", date_key(facts.SNAPSHOT.date)
            ),
            facts.RECRUITMENT.table: mart.applications,
            facts.SURVEY.table: mart.answers,
        }
        return cls(
            mart.bronze, mart.silver, lambda name: builders[name](), mart.settings
        )

    @cached_property
    def respondents(self) -> DataFrame:
        """Survey fact `count` per employee key, with `is_known` true for keys in the dimension.

        Aggregating per employee before the join avoids skew from shared logins.
        """
        counts = (
            self.gold(facts.SURVEY.table)
            .groupBy("employee_sk")
            .count()
            .alias("answered")
        )
        dim_df = self.gold(DIM_EMPLOYEE).alias("known")
        matches = dim_df.where(
            col("known.employee_sk") == col("answered.employee_sk").outer()
        )
        return counts.withColumn("is_known", matches.exists())


@dataclass(frozen=True)
class Metric:
    """An aggregate over a whole table."""

    table: DataFrame
    value: Column


@dataclass(frozen=True)
class Check:
    """An expectation that a metric equals another metric or a constant.

    A tolerant check warns instead of failing if any shortfall is within the tolerance. `unit` is
    appended to both the expected and actual values.
    """

    id: int
    name: str
    details: str
    actual: Metric
    expected: Metric | int = 0
    tolerant: bool = False
    unit: str = ""


def _rows(df: DataFrame, condition: Column | None = None) -> Metric:
    return Metric(df, F.count("*") if condition is None else count_if(condition))


def _duplicate_key_count(df: DataFrame, key: str) -> Metric:
    return _rows(df.groupBy(key).count(), col("count") > 1)


def _answer_count(layers: Layers, condition: Column | None = None) -> Metric:
    """Count survey facts, optionally only for respondents matching `condition`."""
    count = col("count") if condition is None else when(condition, col("count"))
    return Metric(layers.respondents, coalesce(F.sum(count), lit(0)))


def _gold_row_count(layers: Layers, name: str) -> Metric:
    """Return the row count metric for a Gold table.

    Survey facts reuse the orphan check's scan, except in previews, which lack surrogate keys.
    """
    df = layers.gold(name)
    if name == facts.SURVEY.table and "employee_sk" in df.columns:
        return _answer_count(layers)
    return _rows(df)


def table_sizes(layers: Layers) -> dict[tuple[str, str], Metric]:
    """Return row count metrics for the tables the checks already scan, keyed by layer and name."""
    raw_feeds = (EMPLOYEES, CANDIDATES, SURVEY)
    gold_tables = (DIM_DATE, DIM_EMPLOYEE, *(fact.table for fact in facts.FACTS))
    return {
        **{("bronze", feed.name): _rows(layers.bronze(feed)) for feed in raw_feeds},
        **{("silver", feed.name): _rows(layers.silver(feed)) for feed in FEEDS},
        **{("gold", name): _gold_row_count(layers, name) for name in gold_tables},
    }


def _row_count_checks(layers: Layers) -> list[Check]:
    employee_count = _rows(layers.silver(EMPLOYEES))
    return [
        Check(
            1,
            "Raw employee rows reach Silver",
            "Older versions, rows without an id and unreadable hire dates are left behind.",
            actual=employee_count,
            expected=_rows(layers.bronze(EMPLOYEES)),
            tolerant=True,
        ),
        Check(
            2,
            "Every Silver employee is in the dimension",
            "The dimension holds one current version of each employee.",
            actual=_rows(layers.gold(DIM_EMPLOYEE), col("is_current")),
            expected=employee_count,
        ),
        Check(
            3,
            "Raw applications reach their fact",
            "Older versions and rows without department, source or usable date are left behind.",
            actual=_rows(layers.gold(facts.RECRUITMENT.table)),
            expected=_rows(layers.bronze(CANDIDATES)),
            tolerant=True,
        ),
        Check(
            4,
            "Raw survey answers reach their fact",
            "Older versions and rows without known employee, labels or quarter are left behind.",
            actual=_gold_row_count(layers, facts.SURVEY.table),
            expected=_rows(layers.bronze(SURVEY)),
            tolerant=True,
        ),
    ]


def _key_integrity_checks(layers: Layers) -> list[Check]:
    employees = layers.gold(DIM_EMPLOYEE)
    return [
        Check(
            5,
            "Employee ids are unique in Silver",
            "Counts ids that have several rows.",
            _duplicate_key_count(layers.silver(EMPLOYEES), "employee_id"),
        ),
        Check(
            6,
            "Nobody has two current versions",
            "Counts ids with several current rows in the employee dimension.",
            _duplicate_key_count(employees.where("is_current"), "employee_id"),
        ),
        Check(
            7,
            "Every answer belongs to an employee",
            "Counts survey facts whose employee key is not in the dimension.",
            _answer_count(layers, ~col("is_known")),
        ),
    ]


def _business_rule_checks(layers: Layers) -> list[Check]:
    employees = layers.silver(EMPLOYEES)
    expected_status = silver.employment_status(col("termination_date"))
    is_in_range = col("score").between(*silver.score_bounds(col("category")))
    return [
        Check(
            8,
            "Nobody leaves before being hired",
            "Counts Silver employees whose dates are reversed.",
            _rows(employees, col("termination_date") < col("hire_date")),
        ),
        Check(
            9,
            "Status follows the termination date",
            "Counts Silver employees who are active with such a date, or terminated without.",
            _rows(employees, ~expected_status.eqNullSafe(col("employment_status"))),
        ),
        Check(
            10,
            "Scores lie on their scale",
            "Counts Silver answers with a score that their category does not allow.",
            _rows(layers.silver(SURVEY), ~is_in_range),
        ),
        Check(
            11,
            "No requisition closes before it opens",
            "Counts Silver requisitions whose dates are reversed.",
            _rows(layers.silver(REQUISITIONS), col("closed_date") < col("opened_date")),
        ),
    ]


def _kpi_reconciliation_checks(layers: Layers) -> list[Check]:
    employees = layers.silver(EMPLOYEES)
    snapshot_df = layers.gold(facts.SNAPSHOT.table)
    month_end = lit(layers.settings.month_end)
    closing_headcount = when(
        col("date_sk") == date_key(month_end), col("headcount_flag")
    )
    return [
        Check(
            12,
            "The snapshot shows every exit",
            "It lacks exits outside the calendar and those of employees without labels.",
            actual=Metric(snapshot_df, F.sum("termination_flag")),
            expected=Metric(employees, F.count("termination_date")),
        ),
        Check(
            13,
            "The snapshot shows every start",
            "It lacks hires outside the calendar and those of employees without labels.",
            actual=Metric(snapshot_df, F.sum("new_hire_flag")),
            expected=_rows(employees),
        ),
        Check(
            14,
            "The snapshot gives the right headcount",
            f"Compares it with a direct count of Silver employees on {layers.settings.month_end}.",
            actual=Metric(snapshot_df, F.sum(closing_headcount)),
            expected=_rows(employees, snapshot.employed_on(month_end)),
        ),
        Check(
            15,
            "The recruitment fact shows every hire",
            "It lacks hired candidates without department, source or a date in the calendar.",
            actual=Metric(layers.gold(facts.RECRUITMENT.table), F.sum("hired_flag")),
            expected=_rows(
                layers.silver(CANDIDATES), col("furthest_stage") == words.HIRED
            ),
        ),
    ]


def _calendar_checks(layers: Layers) -> list[Check]:
    dates = layers.gold(DIM_DATE)
    settings = layers.settings
    return [
        Check(
            16,
            "The calendar has every day",
            f"It should run from {settings.calendar_start} to {settings.calendar_end}.",
            Metric(dates, settings.calendar_days - F.count("*")),
            unit=" missing days",
        ),
        Check(
            17,
            "The calendar marks every month-end",
            "Snapshots are taken on those days.",
            _rows(dates, col("is_month_end")),
            expected=12 * len(settings.years),
        ),
    ]


CHECK_GROUPS = {
    "RowCounts": _row_count_checks,
    "KeyIntegrity": _key_integrity_checks,
    "BusinessRules": _business_rule_checks,
    "KPIReconciliation": _kpi_reconciliation_checks,
    "DimDate": _calendar_checks,
}


def check_status(
    expected: Column, actual: Column, tolerance_pct: int | None = None
) -> Column:
    """Return PASS if equal, WARN if actual is at least `tolerance_pct`% of expected, else FAIL."""
    result = when(actual == expected, words.PASS)
    if tolerance_pct is not None:
        result = result.when(actual * 100 >= expected * tolerance_pct, words.WARN)
    return result.otherwise(words.FAIL)


def run_checks(
    layers: Layers, groups: Sequence[str] = tuple(CHECK_GROUPS)
) -> DataFrame:
    """Return one result row per check in the given groups."""
    return _evaluate_checks(layers, groups).select(inline("outcomes"))


def build_report(layers: Layers, *, with_sizes: bool = False) -> DataFrame:
    """Return all check results, ranked most severe first, with the check count for each status.

    `with_sizes` adds `table_sizes` to each row as the `sizes` array, without an extra scan.
    """

    def with_severity(result: Column) -> Column:
        severity = array_position(lit(list(words.CHECK_STATUSES)), result["status"])
        return struct(severity, result.alias("check"))

    ranked_df = _evaluate_checks(layers, list(CHECK_GROUPS), with_sizes).select(
        "*", posexplode(sort_array(transform("outcomes", with_severity))["check"])
    )
    same_status = F.filter(
        "outcomes", lambda other: other["status"] == col("col.status")
    )
    return ranked_df.select(
        "col.*",
        (col("pos") + 1).alias("report_position"),
        size(same_status).cast("bigint").alias("status_checks"),
        *(["sizes"] if with_sizes else []),
    )


def summary(results: DataFrame) -> DataFrame:
    """Count checks by status, including statuses with a zero count."""
    counts = [
        count_if(col("status") == name).alias(name) for name in words.CHECK_STATUSES
    ]
    return results.agg(*counts).unpivot([], None, "status", "checks")


def _evaluate_checks(
    layers: Layers, groups: Sequence[str], with_sizes: bool = False
) -> DataFrame:
    """Return a single row with an `outcomes` array. Metrics on the same table share one scan."""
    agg_exprs: dict[DataFrame, list[Column]] = defaultdict(list)

    def register_metric(metric: Metric | int, name: str) -> Column:
        if isinstance(metric, int):
            return lit(metric)
        agg_exprs[metric.table].append(metric.value.alias(name))
        return col(name)

    def evaluate(check: Check, group: str) -> Column:
        expected = register_metric(check.expected, f"expected_{check.id}")
        actual = register_metric(check.actual, f"actual_{check.id}")
        tolerance = layers.settings.tolerance_pct if check.tolerant else None
        return struct(
            lit(check.id).alias("check_id"),
            lit(group).alias("check_group"),
            lit(check.name).alias("check_name"),
            check_status(expected, actual, tolerance).alias("status"),
            concat(expected.cast("string"), lit(check.unit)).alias("expected"),
            concat(actual.cast("string"), lit(check.unit)).alias("actual"),
            lit(check.details).alias("details"),
        )

    def build_size_struct(layer: str, name: str, row_count: Metric) -> Column:
        return struct(
            lit(layer).alias("layer"),
            lit(name).alias("object_name"),
            register_metric(row_count, f"{layer}_{name}").alias("row_count"),
        )

    results = [
        evaluate(check, group)
        for group in groups
        for check in CHECK_GROUPS[group](layers)
    ]
    columns = [array(*results).alias("outcomes")]
    if with_sizes:
        sizes = [
            build_size_struct(*key, metric)
            for key, metric in table_sizes(layers).items()
        ]
        columns.append(array(*sizes).alias("sizes"))
    metrics = full_outer_join_all(
        [df.agg(*exprs) for df, exprs in agg_exprs.items()], keys=[]
    )
    return metrics.select(columns)
