"""Workforce reports: headcount, composition and growth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    datediff,
    desc,
    explode,
    floor,
    getbit,
    grouping,
    lag,
    lit,
    pmod,
    posexplode,
    when,
    year,
)

from rosterlake.functions import periods
from rosterlake.functions.arithmetic import growth_rate, bit_mask
from rosterlake.functions.text import null_to_empty
from rosterlake.measures import kpi
from rosterlake.measures.query import query_measures
from rosterlake.measures.slicing import (
    Between,
    Filters,
    apply_shared_filters,
    has_period_filter,
)
from rosterlake.model import positions, snapshot
from rosterlake.model.dimensions import calendar_columns
from rosterlake.model.mart import Mart
from rosterlake.operators.grouping import (
    cube_within,
    rollup_within,
    subsets,
    with_share,
)
from rosterlake.operators.joins import full_outer_join_all, union_all
from rosterlake.settings import Settings

DISTRIBUTION_LABELS = {
    "department": "department_name",
    "location": "location_name",
    "job_level": "level_name",
}
_MONTHS_PER_GRAIN = {"month": 1, "quarter": 3}
# Number of months packed into one integer bitmap, one bit per month.
_MONTHS_PER_BITMAP = 60


def monthly_totals_to_date(mart: Mart, *by: str) -> DataFrame:
    """Return monthly totals through the reporting month.

    Later months contain only employees with a future-dated termination.
    """
    return mart.monthly_workforce(*by).where(
        col("snapshot_date") <= mart.settings.month_end
    )


def current_staff(mart: Mart) -> DataFrame:
    """Return the employees who are active at the end of the reporting month."""
    return mart.employments().where(snapshot.employed_on(lit(mart.settings.month_end)))


def workforce_measures(mart: Mart) -> DataFrame:
    """Return yearly workforce KPIs cubed by department, location, level and gender.

    `grain` has a 1 for each dimension that a row is grouped by, which distinguishes a subtotal
    from the group of employees with a null gender.
    """
    dimensions = ("department_name", "location_name", "level_name", "gender")
    grain = concat(*((1 - grouping(name)).cast("string") for name in dimensions))
    cube = cube_within(
        mart.monthly_workforce(*dimensions), "snapshot_date", *dimensions
    )
    monthly_totals = snapshot.sum_totals(cube, grain.alias("grain"))
    return monthly_totals.groupBy(
        year("snapshot_date").alias("year"), "grain", *dimensions
    ).agg(
        kpi.employee_months().alias("employee_months"),
        kpi.new_hires().alias("new_hires"),
        kpi.terminations().alias("terminations"),
        kpi.voluntary_terminations().alias("voluntary_terminations"),
        kpi.avg_monthly_headcount().value().alias("avg_monthly_headcount"),
        kpi.voluntary_attrition().value().alias("voluntary_attrition"),
    )


def workforce_planning_measures(mart: Mart) -> DataFrame:
    """Return headcount, open positions and span of control at each month-end to date.

    Results are cubed by department, location and level, with null for rolled-up dimensions.
    A manager counts in every group that contains one of their direct reports, but only once in a
    total.
    """
    dimensions = list(positions.LABEL_NAMES.values())
    staff = monthly_totals_to_date(mart, *dimensions, "manager_id").where(
        "headcount > 0"
    )
    openings = positions.monthly_openings(mart.requisitions(), mart.settings)
    headcount = coalesce(kpi.employee_months(), lit(0)).alias("headcount")
    totals = staff.groupBy("snapshot_date", *dimensions).agg(
        headcount, kpi.direct_reports().alias("direct_reports")
    )
    combined = union_all([totals, openings.where("open_requisitions > 0")])
    cube_totals = cube_within(combined, "snapshot_date", *dimensions).agg(
        headcount,
        kpi.open_position_count(),
        F.sum("direct_reports").alias("direct_reports"),
    )
    manager_counts = _manager_counts(
        staff.where(kpi.has_manager()), dimensions, mart.settings
    )
    joined = full_outer_join_all(
        [cube_totals, manager_counts], ["snapshot_date", *dimensions]
    )
    joined = joined.fillna(0, ["direct_reports", "managers"])
    return joined.withColumn("avg_span", kpi.span_of_control().value())


def _manager_counts(
    teams: DataFrame, labels: Sequence[str], settings: Settings
) -> DataFrame:
    """Count distinct managers per month-end for every grouping set of `labels`.

    Each team's active months are first packed into bitmaps, so subtotals process one row per
    manager and bitmap instead of one per manager and month.
    """
    start_month = periods.month_number(settings.calendar_start)
    month = periods.month_number("snapshot_date")
    bit_position = pmod(month - start_month, lit(_MONTHS_PER_BITMAP))
    bitmaps = teams.groupBy(
        *labels, "manager_id", (month - bit_position).alias("stretch")
    ).agg(bit_or(bit_mask(bit_position)).alias("months"))
    keys = ["manager_id", "stretch"]
    sets = [[*keys, *subset] for subset in subsets(labels)]
    managers = bitmaps.groupingSets(sets, *keys, *labels).agg(
        bit_or("months").alias("months")
    )
    monthly_counts = [
        F.sum(getbit("months", lit(bit))) for bit in range(_MONTHS_PER_BITMAP)
    ]
    counts = managers.groupBy("stretch", *labels).agg(
        array(*monthly_counts).alias("counts")
    )
    month_end = periods.end_of_month(col("stretch") + col("position"))
    return (
        counts.select(
            "stretch", *labels, posexplode("counts").alias("position", "managers")
        )
        .where("managers > 0")
        .select(month_end.alias("snapshot_date"), *labels, "managers")
    )


def current_headcount(mart: Mart) -> DataFrame:
    """Return headcount and mean tenure by department and location, with subtotals.

    Each group uses its own latest snapshot, so an empty group still appears, dated the month its
    headcount reached zero.
    """
    dimensions = ("department_name", "location_name")
    rollup = rollup_within(
        monthly_totals_to_date(mart, *dimensions), "snapshot_date", *dimensions
    )
    grouped = snapshot.sum_totals(rollup).groupBy(*dimensions)
    return grouped.agg(
        F.max("snapshot_date").alias("latest_snapshot"),
        kpi.current_headcount().alias("current_headcount"),
        kpi.average_tenure_years().alias("average_tenure_years"),
    )


def headcount_growth_yoy(mart: Mart) -> DataFrame:
    """Return year-over-year growth in closing headcount per quarter and department."""
    return query_measures(
        mart,
        ["current_headcount", "prior_headcount", "headcount_growth"],
        by=["quarter_name", "department_name"],
        filters={
            "date": Between(mart.settings.calendar_start, mart.settings.month_end)
        },
    )


def organizational_growth_rate(mart: Mart) -> DataFrame:
    """Return month-over-month and quarter-over-quarter closing headcount growth per department."""
    grains = create_map(
        *(lit(part) for item in _MONTHS_PER_GRAIN.items() for part in item)
    )
    period = floor(periods.month_number("snapshot_date") / col("months")).cast("int")
    closing_headcount = (
        monthly_totals_to_date(mart, "department_name")
        .select("*", explode(grains).alias("grain", "months"))
        .groupBy("grain", "months", period.alias("period"), "department_name")
        .agg(kpi.current_headcount().alias("headcount"))
    )
    previous_headcount = periods.in_period(
        -1, "headcount", "period", ["department_name", "grain"]
    )
    return closing_headcount.select(
        "grain",
        periods.end_of_month((col("period") + 1) * col("months") - 1).alias(
            "period_end"
        ),
        "department_name",
        "headcount",
        previous_headcount.alias("previous_headcount"),
        growth_rate(col("headcount"), previous_headcount)
        .percent()
        .value()
        .alias("growth_pct"),
    )


def headcount_distribution(mart: Mart, filters: Filters | None = None) -> DataFrame:
    """Return headcount and its share by department, by location and by job level.

    Uses the latest snapshot of the period selected by `filters`, or the reporting month by default.
    """
    if has_period_filter(filters):
        totals = monthly_totals_to_date(mart, *DISTRIBUTION_LABELS.values())
        totals = apply_shared_filters(totals, col("snapshot_date"), filters)
        staff = totals.where(
            col("snapshot_date") == totals.agg(F.max("snapshot_date")).scalar()
        )
    else:
        staff = apply_shared_filters(current_staff(mart), None, filters).withColumn(
            "headcount", lit(1)
        )
    wide_df = staff.where("headcount > 0").select(
        "headcount",
        *(col(label).alias(name) for name, label in DISTRIBUTION_LABELS.items()),
    )
    long_df = wide_df.unpivot("headcount", None, "dimension", "member_name")
    counts = long_df.groupBy("dimension", "member_name").agg(
        F.sum("headcount").alias("headcount")
    )
    return with_share(counts, "headcount", ["dimension"], "headcount_share")


def recent_headcount_trend(mart: Mart, quarters: int = 8) -> DataFrame:
    """Return monthly company headcount, hires and exits for the most recent quarters."""
    start_date = mart.settings.quarter_start(quarters_back=quarters - 1)
    recent_totals = monthly_totals_to_date(mart).where(
        col("snapshot_date") >= start_date
    )
    return recent_totals.select(
        "snapshot_date",
        *calendar_columns("snapshot_date", "quarter_name"),
        "headcount",
        "new_hires",
        "terminations",
        (col("new_hires") - col("terminations")).alias("net_change"),
    )


def headcount_bridge(historical_snapshot: DataFrame, settings: Settings) -> DataFrame:
    """Break down each department's monthly headcount change into hires, transfers and exits.

    Expects a snapshot with point-in-time departments, so a reorganization appears as transfers
    rather than growth. Null departments are reported as the empty string.
    """
    employee_window = Window.partitionBy("employee_id").orderBy("snapshot_date")
    employee_months = (
        historical_snapshot.where(col("snapshot_date") <= settings.month_end)
        .withColumn("now", null_to_empty("department_name"))
        .withColumn("before", coalesce(lag("now").over(employee_window), "now"))
    )
    # A transfer produces two rows: one for the previous department and one for the new one.
    departments = explode(array_distinct(array("now", "before")))
    is_current = col("department_name") == col("now")
    hires, exits, closing_headcount = (
        count_if(is_current & (col(flag) == 1))
        for flag in ("new_hire_flag", "termination_flag", "headcount_flag")
    )
    transfers_in = count_if(col("department_name") != col("before"))
    transfers_out = count_if(~is_current)
    return (
        employee_months.withColumn("department_name", departments)
        .groupBy("snapshot_date", "department_name")
        .agg(
            (closing_headcount - hires - transfers_in + transfers_out + exits).alias(
                "opening_headcount"
            ),
            hires.alias("new_hires"),
            transfers_in.alias("transfers_in"),
            transfers_out.alias("transfers_out"),
            exits.alias("terminations"),
            closing_headcount.alias("closing_headcount"),
        )
    )


def tenure_percentiles(
    mart: Mart, percents: Sequence[int] = (25, 50, 75, 90)
) -> DataFrame:
    """Return monthly tenure percentiles per department and company-wide (null department).

    Employees hired on the same day have the same tenure, so headcount per hire date forms a
    histogram whose size depends only on the date range. This is cheaper than building a quantile
    sketch over every snapshot row, and the percentiles are exact.
    """
    keys = ["snapshot_date", "department_name"]
    cohorts = mart.monthly_workforce("department_name", "hire_date").where(
        "headcount > 0"
    )
    histogram = cohorts.groupingSets(
        [[*keys, "hire_date"], ["snapshot_date", "hire_date"]], *keys, "hire_date"
    ).agg(F.sum("headcount").alias("people"))
    window = Window.partitionBy(keys)
    running_total = F.sum("people").over(window.orderBy(desc("hire_date")))
    ranked = histogram.withColumn(
        "percent", 100 * running_total / F.sum("people").over(window)
    )
    tenure = datediff("snapshot_date", "hire_date")
    return ranked.groupBy(keys).agg(
        F.sum("people").alias("headcount"),
        *(
            F.min(when(col("percent") >= p, tenure)).alias(f"p{p}_days")
            for p in percents
        ),
    )
