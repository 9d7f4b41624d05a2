"""Precomputed data for the dashboard's six visuals, for every slicer combination.

A selection is a period ("all", a year or a quarter), a department and a location, where null means
all. Each fact is aggregated once at its finest grain, and only those aggregates are exploded to
their matching selections. Answers and applications have no location, so they appear only in
selections without a location filter. Workforce data ends at the reporting month.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    inline,
    lit,
    struct,
    when,
    year,
)

from rosterlake import vocabulary as words
from rosterlake.functions.arithmetic import Ratio
from rosterlake.functions.periods import quarter_end, quarter_name
from rosterlake.functions.text import null_to_empty
from rosterlake.measures import kpi
from rosterlake.model import positions, snapshot
from rosterlake.model.mart import Mart
from rosterlake.operators.joins import union_all
from rosterlake.reports import attrition, executive
from rosterlake.reports.executive import ORG_SLICES
from rosterlake.reports.workforce import DISTRIBUTION_LABELS, monthly_totals_to_date
from rosterlake.sources.store import Store

ALL_TIME = "all"

_EXTRACT = "dashboard_extract"
_SELECTION_KEY = ["period", *ORG_SLICES]
_SCORECARD = "executive_scorecard"


def build_dashboard_extract(mart: Mart) -> DataFrame:
    """Build the extract: one row per selection, `visual` and `item` with a non-null `value`."""
    monthly_totals = monthly_totals_to_date(mart, *DISTRIBUTION_LABELS.values())
    leavers = attrition.leavers(mart).where(
        col("termination_date") <= mart.settings.month_end
    )
    heatmap = {
        name: kpi.category_score(category)
        for name, category in words.ENGAGEMENT_CATEGORIES.items()
    }
    funnel = {stage: kpi.reached(stage) for stage in words.STAGES}
    open_requisitions = mart.requisitions().where(positions.is_open())
    visual_dfs = [
        _workforce_cards(monthly_totals),
        _headcount_distribution(monthly_totals, mart),
        _exits(leavers),
        _open_requisitions(open_requisitions.withColumnsRenamed(positions.LABEL_NAMES)),
        _department_visuals(
            mart.answers(),
            "survey_date",
            {_SCORECARD: executive.survey_cards(), "engagement_heatmap": heatmap},
        ),
        _department_visuals(
            mart.with_time_to_fill(mart.applications()),
            "applied_date",
            {_SCORECARD: executive.recruiting_cards(), "funnel_stages": funnel},
        ),
    ]
    value = col("value").cast("double")
    return (
        union_all(visual_dfs)
        .select(*_SELECTION_KEY, "visual", "item", value)
        .dropna(subset="value")
    )


def store_extract(store: Store, mart: Mart, **commit_metadata: int) -> DataFrame:
    """Overwrite the stored extract and return it."""
    extract = store.replace(_EXTRACT, build_dashboard_extract(mart))
    store.commit(**commit_metadata)
    return extract


def read_visuals(
    store: Store,
    period: str = ALL_TIME,
    department: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Read `visual`, `item` and `value` for one selection from the stored extract."""
    extract = store.read(_EXTRACT)
    for column, value in zip(
        _SELECTION_KEY, (period, department, location), strict=True
    ):
        extract = extract.where(col(column).eqNullSafe(value))
    return extract.drop(*_SELECTION_KEY)


def _periods(date_col: str) -> list[Column]:
    return [lit(ALL_TIME), year(date_col).cast("string"), quarter_name(date_col)]


def _explode_selections(df: DataFrame, periods: list[Column]) -> DataFrame:
    """Emit each row once per matching selection. A missing label counts towards the total only."""
    null_label = lit(None).cast("string")
    df = df.withColumn("period", explode(array_compact(array(*periods))))
    for dimension in ORG_SLICES:
        label = col(dimension) if dimension in df.columns else null_label
        df = df.withColumn(dimension, explode(array_distinct(array(null_label, label))))
    return df


def _item(visual: str, item: Column | str, value: Column) -> Column:
    return struct(
        lit(visual).alias("visual"),
        lit(item).alias("item"),
        value.cast("double").alias("value"),
    )


def _aggregate_items(df: DataFrame, items: list[Column]) -> DataFrame:
    aggregated = df.groupBy(_SELECTION_KEY).agg(array(*items).alias("items"))
    return aggregated.select(*_SELECTION_KEY, inline("items"))


def _sum_items(df: DataFrame, items: list[Column]) -> DataFrame:
    item_values = df.select(*_SELECTION_KEY, inline(array(*items)))
    return item_values.groupBy(*_SELECTION_KEY, "visual", "item").agg(
        F.sum("value").alias("value")
    )


def _workforce_cards(monthly_totals: DataFrame) -> DataFrame:
    exploded = _explode_selections(monthly_totals, _periods("snapshot_date"))
    cards = [
        _item(_SCORECARD, name, value)
        for name, value in executive.workforce_cards().items()
    ]
    return _aggregate_items(
        snapshot.sum_totals(exploded.groupBy(*_SELECTION_KEY, "snapshot_date")), cards
    )


def _headcount_distribution(monthly_totals: DataFrame, mart: Mart) -> DataFrame:
    """Sum headcount in each period's last month, omitting selections whose data ends earlier."""
    is_latest = col("snapshot_date") == mart.settings.month_end
    month = F.month("snapshot_date")
    period_end_flags = (
        is_latest,
        is_latest | (month == 12),
        is_latest | (month % 3 == 0),
    )
    ending_periods = list(map(when, period_end_flags, _periods("snapshot_date")))
    members = [
        _item(
            "headcount_distribution",
            concat(lit(f"{dimension}:"), label),
            col("headcount"),
        )
        for dimension, label in DISTRIBUTION_LABELS.items()
    ]
    headcounts = monthly_totals.where("headcount > 0").withColumn(
        "member", explode(array(*members))
    )
    return _sum_items(_explode_selections(headcounts, ending_periods), [col("member")])


def _exits(leavers: DataFrame) -> DataFrame:
    exit_counts = leavers.groupBy(
        *ORG_SLICES,
        quarter_end("termination_date").alias("day"),
        null_to_empty("termination_reason").alias("reason"),
        *attrition.tenure_at_exit(),
    ).count()
    items = [
        _item("termination_reasons", col("reason"), col("count")),
        _item("attrition_by_tenure_band", col("tenure_band"), col("count")),
    ]
    return _sum_items(_explode_selections(exit_counts, _periods("day")), items)


def _open_requisitions(requisitions: DataFrame) -> DataFrame:
    exploded = _explode_selections(
        requisitions.groupBy(*ORG_SLICES).count(), [lit(ALL_TIME)]
    )
    return _sum_items(exploded, [_item(_SCORECARD, "open_requisitions", col("count"))])


def _department_visuals(
    fact_df: DataFrame,
    date_col: str,
    visuals: Mapping[str, Mapping[str, Ratio | Column]],
) -> DataFrame:
    """Compute ratios and sums for a fact with no location, from quarterly partial aggregates."""
    partial_aggs, items = [], []
    for visual, measures in visuals.items():
        for item, measure in measures.items():
            name = f"figure_{len(items)}"
            is_ratio = isinstance(measure, Ratio)
            partial_aggs += measure.parts(name) if is_ratio else [measure.alias(name)]
            total = Ratio.of_parts(name).summed().value() if is_ratio else F.sum(name)
            items.append(_item(visual, item, total))
    quarterly_totals = fact_df.groupBy(
        "department_name", quarter_end(date_col).alias("day")
    ).agg(*partial_aggs)
    return _aggregate_items(
        _explode_selections(quarterly_totals, _periods("day")), items
    )
