"""Detect workforce segments whose metrics changed anomalously relative to the rest of the company.

Uses difference-in-differences: for each metric, quarter and segment, the change from the segment's
trailing-year baseline is compared with the change for everyone outside it. Company-wide shifts and
long-standing differences between segments are therefore not reported.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    broadcast,
    col,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    row_number,
    sqrt,
    struct,
    transform,
    trunc,
    try_divide,
    xxhash64,
)

from rosterlake.functions.periods import end_of_quarter, quarter_name, quarter_number
from rosterlake.functions.text import null_to_empty
from rosterlake.measures import kpi
from rosterlake.model.facts import SNAPSHOT
from rosterlake.model.mart import Mart
from rosterlake.operators.joins import lookup_join, union_all
from rosterlake.reports.attrition import tenure_band
from rosterlake.sources.scratch import materialize

_BASELINE_QUARTERS = 4
# Every metric is a mean, `total` / `size`. The sum of squares, `squares`, is used for its variance.
_SUM_COLUMNS = ("size", "total", "squares")
_PERIOD_KEYS = ["metric", "quarter"]
_EMPLOYEE_DIMENSIONS = {
    "department": "department_name",
    "location": "location_name",
    "level": "level_name",
    "gender": "gender",
    "manager": "manager_id",
    "job_title": "job_title",
    "tenure": "tenure_band",
}
_HIRING_DIMENSIONS = {
    "department": "department_name",
    "location": "location",
    "level": "level",
    "source": "source_name",
}
# A cube cell has one column per dimension, which is null unless its segment filters on it.
_DIMENSIONS = list({**_EMPLOYEE_DIMENSIONS, **_HIRING_DIMENSIONS})
# Process high-cardinality dimensions first so that later steps have fewer cells.
_SEARCH_ORDER = list(
    dict.fromkeys(("manager", "source", "job_title", "location", *_DIMENSIONS))
)


def workforce_insights(
    mart: Mart, top: int = 3, min_size: int = 20, min_z_score: float = 2.0
) -> DataFrame:
    """Find the `top` anomalous segments per quarter in voluntary attrition, engagement and hire rate.

    Employees are segmented by every combination of department, location, level, gender, manager, job
    title and tenure band; applications by department, source and requisition location and level.

    Args:
        mart: Data mart to read the fact tables from.
        top: Maximum number of findings per metric and quarter.
        min_size: Minimum size of both the segment and its complement, in both periods.
        min_z_score: Minimum absolute z-score of a segment's change relative to its complement.

    Returns:
        One row per finding, with the `segment` and its size (`people`); its `value` and
        trailing-year `baseline`; `company_change` and the segment's leave-one-out `contribution` to
        it; the `z_score`; and `beyond_chance`, which indicates whether the z-score is significant
        after correcting for multiple comparisons.
    """
    min_size = max(min_size, mart.settings.min_team_size)
    cells = _build_metric_cube(mart, min_size)
    cells = _with_baseline(
        cells.where(col("quarter") <= quarter_number(mart.settings.as_of))
    )
    scored = _score_segments(
        materialize(cells.where(col("size") >= min_size), "segments"), min_size
    )
    segment_counts = scored.groupBy(_PERIOD_KEYS).agg(count("*").alias("searched"))

    abs_z_score = F.abs("z_score")
    rank_window = Window.partitionBy(_PERIOD_KEYS).orderBy(
        F.round(abs_z_score, 9).desc(), "segment"
    )
    findings = (
        _drop_redundant_findings(scored.where(abs_z_score >= min_z_score))
        .withColumn("finding_rank", row_number().over(rank_window))
        .where(col("finding_rank") <= top)
    )
    # By the Gaussian tail bound, this threshold limits the family-wise error rate to 5%.
    significance_threshold = sqrt(2 * log(col("searched") * 20))
    return findings.join(segment_counts, _PERIOD_KEYS).select(
        "metric",
        quarter_name(end_of_quarter(col("quarter"))).alias("quarter_name"),
        "finding_rank",
        array_join("segment", ", ").alias("segment"),
        F.round("size").cast("bigint").alias("people"),
        "value",
        "baseline",
        "company_change",
        "contribution",
        "z_score",
        (abs_z_score > significance_threshold).alias("beyond_chance"),
    )


def aggregate_survey_responses(mart: Mart) -> DataFrame:
    """Return the mean `score` and `answers` count per employee and survey, with employee attributes.

    Aggregating to one row per employee and survey stops a shared login from creating a false trend.
    """
    response_keys = ["employee_id", "survey_date", "department_name"]
    answers, measures = mart.answers_for({"score": kpi.avg_engagement()}, response_keys)
    score = measures["score"]
    employees = (
        mart.employees().drop("department").withColumnsRenamed(SNAPSHOT.label_names)
    )
    return (
        answers.groupBy(response_keys)
        .agg(score.value().alias("score"), score.denominator.alias("answers"))
        .dropna(subset="score")
        .join(employees, "employee_id")
    )


def _build_metric_cube(mart: Mart, min_size: int) -> DataFrame:
    def with_tenure_band(df: DataFrame, date_col: str) -> DataFrame:
        return df.withColumn("tenure_band", tenure_band(trunc(date_col, "quarter"))[0])

    resigned = col("voluntary_termination_flag")
    hired = col("hired_flag")
    score, one = col("score"), lit(1)
    snapshots = mart.snapshot("gender", "job_title", "manager_id", "hire_date")
    snapshots = snapshots.where(col("snapshot_date") <= mart.settings.month_end)
    requisitions = mart.requisitions().select("req_id", "location", "level")
    applications = lookup_join(
        mart.applications(), requisitions, "req_id", "left", spread_by="candidate_id"
    )
    cells_by_metric = {
        "voluntary_attrition": _aggregate_base_grain(
            with_tenure_band(snapshots, "snapshot_date"),
            "snapshot_date",
            _EMPLOYEE_DIMENSIONS,
            (col("headcount_flag") / 3, resigned, resigned),
        ),
        "engagement": _aggregate_base_grain(
            with_tenure_band(aggregate_survey_responses(mart), "survey_date"),
            "survey_date",
            _EMPLOYEE_DIMENSIONS,
            (one, score, score**2),
        ),
        "hire_rate": _aggregate_base_grain(
            applications, "applied_date", _HIRING_DIMENSIONS, (one, hired, hired)
        ),
    }
    base_cells = union_all(
        df.withColumn("metric", lit(name)) for name, df in cells_by_metric.items()
    )
    return _build_iceberg_cube(materialize(base_cells, "finest-segments"), min_size)


def _aggregate_base_grain(
    df: DataFrame,
    date_col: str,
    dimensions: Mapping[str, str],
    measures: Sequence[Column],
) -> DataFrame:
    """Sum `measures` by quarter and all `dimensions`."""
    dimension_cols = [
        null_to_empty(column).alias(name) for name, column in dimensions.items()
    ]
    grouped = df.groupBy(quarter_number(date_col).alias("quarter"), *dimension_cols)
    return grouped.agg(
        *(
            F.sum(measure).cast("double").alias(name)
            for name, measure in zip(_SUM_COLUMNS, measures)
        )
    )


def _build_iceberg_cube(base_cells: DataFrame, min_size: int) -> DataFrame:
    """Aggregate by quarter and segment. A segment is a list of filters, empty for the company total.

    Dimensions are processed one at a time. Each cell is rolled up over the dimension, and also kept
    as is if its filters so far meet `min_size`. If they do not, no narrower segment can either.
    """
    cells = _aggregate_cells(_nullify_rare_values(base_cells, min_size))
    for step, dimension in enumerate(_SEARCH_ORDER, start=1):
        cells = materialize(cells, "cells")
        detail_cells = _prune_small_segments(
            cells.dropna(subset=dimension), _SEARCH_ORDER[:step], min_size
        )
        rollup_cells = _aggregate_cells(
            cells.withColumn(dimension, lit(None).cast("string"))
        )
        cells = rollup_cells.unionByName(detail_cells)
    conditions = [concat(lit(f"{name}="), name) for name in _DIMENSIONS]
    segment = array_compact(array(*conditions)).alias("segment")
    return cells.select(*_PERIOD_KEYS, segment, *_SUM_COLUMNS).withColumn(
        "size", _round_size(col("size"))
    )


def _aggregate_cells(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*_PERIOD_KEYS, *_DIMENSIONS).agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def _keys_meeting_min_size(
    cells: DataFrame, key_cols: Sequence[str], min_size: int
) -> DataFrame:
    """Return the distinct keys that meet `min_size` in at least one quarter."""
    sizes = cells.groupBy(*key_cols, "quarter").agg(
        _round_size(F.sum("size")).alias("size")
    )
    return materialize(
        sizes.where(col("size") >= min_size).select(*key_cols).distinct(), "large"
    )


def _prune_small_segments(
    cells: DataFrame, dimensions: Sequence[str], min_size: int
) -> DataFrame:
    """Keep all cells whose segment over `dimensions` meets `min_size` in at least one quarter.

    A hash collision combines segment sizes, which at worst delays pruning a small segment.
    """
    join_key, salt_col = "segment_hash", "cell_hash"
    hashed = cells.withColumns(
        {join_key: xxhash64("metric", *dimensions), salt_col: _cell_hash()}
    )
    frequent_keys = _keys_meeting_min_size(hashed, [join_key], min_size)
    return lookup_join(
        hashed, frequent_keys, join_key, "left_semi", spread_by=salt_col
    ).select(cells.columns)


def _nullify_rare_values(cells: DataFrame, min_size: int) -> DataFrame:
    """Null out dimension values that never meet `min_size`, such as most manager ids.

    They cannot appear in a finding. Their rows still count in segments that omit the dimension.
    """
    unpivoted = cells.unpivot(
        [*_PERIOD_KEYS, "size"], _DIMENSIONS, "slice", "value"
    ).dropna(subset="value")
    frequent_values = _keys_meeting_min_size(
        unpivoted, ["metric", "slice", "value"], min_size
    )
    result = cells.withColumn("cell_hash", _cell_hash())
    for dimension in _DIMENSIONS:
        join_keys = ["metric", dimension]
        lookup = (
            frequent_values.where(col("slice") == dimension)
            .drop("slice")
            .withColumn(dimension, col("value"))
        )
        result = lookup_join(
            result, lookup, join_keys, "left", spread_by="cell_hash", keys_like=cells
        )
        result = result.drop(dimension).withColumnRenamed("value", dimension)
    return result.select(cells.columns)


def _cell_hash() -> Column:
    return xxhash64(*_PERIOD_KEYS, *_DIMENSIONS)


def _round_size(size: Column) -> Column:
    """Round sizes, which are sums of thirds, so floating-point error cannot affect size checks."""
    return F.round(size * 3) / 3


def _with_baseline(cells: DataFrame) -> DataFrame:
    segment_window = Window.partitionBy("metric", "segment").orderBy("quarter")
    baseline_window = segment_window.rangeBetween(-_BASELINE_QUARTERS, -1)
    return cells.withColumns(
        {f"past_{name}": F.sum(name).over(baseline_window) for name in _SUM_COLUMNS}
    )


def _score_segments(cells: DataFrame, min_size: int) -> DataFrame:
    """Score each segment's change against that of its complement, where both meet `min_size`."""
    sum_cols = [*_SUM_COLUMNS, *(f"past_{name}" for name in _SUM_COLUMNS)]
    # One row per metric and calendar quarter, so small enough to broadcast.
    totals = cells.where(F.size("segment") == 0).select(
        *_PERIOD_KEYS, struct(*sum_cols).alias("company")
    )
    segment = {name: col(name) for name in sum_cols}
    company = {name: col(f"company.{name}") for name in sum_cols}
    complement = {name: company[name] - segment[name] for name in sum_cols}

    sizes = [
        group[size] for group in (segment, complement) for size in ("size", "past_size")
    ]
    # Use the larger variance so that a few events in a small segment do not inflate the z-score.
    variance = greatest(_variance(segment), _variance(company))
    std_error = sqrt(variance * sum(try_divide(lit(1), size) for size in sizes))
    return (
        cells.join(broadcast(totals), _PERIOD_KEYS)
        .where(isnotnull("past_size") & (least(*sizes) >= min_size) & (variance > 0))
        .select(
            *_PERIOD_KEYS,
            "segment",
            "size",
            try_divide("total", "size").alias("value"),
            try_divide("past_total", "past_size").alias("baseline"),
            _change_from_baseline(company).alias("company_change"),
            (_change_from_baseline(company) - _change_from_baseline(complement)).alias(
                "contribution"
            ),
            try_divide(
                _change_from_baseline(segment) - _change_from_baseline(complement),
                std_error,
            ).alias("z_score"),
        )
    )


def _change_from_baseline(sums: Mapping[str, Column]) -> Column:
    current_mean = try_divide(sums["total"], sums["size"])
    return current_mean - try_divide(sums["past_total"], sums["past_size"])


def _variance(sums: Mapping[str, Column]) -> Column:
    """Return the larger of the current and baseline per-observation variances."""
    return greatest(
        *(
            try_divide(sums[f"{prefix}squares"], sums[f"{prefix}size"])
            - try_divide(sums[f"{prefix}total"], sums[f"{prefix}size"]) ** 2
            for prefix in ("", "past_")
        )
    )


def _drop_redundant_findings(findings: DataFrame) -> DataFrame:
    """Drop a finding if a direct parent segment has a same-sign z-score at least as extreme."""
    is_increase = (col("z_score") > 0).alias("rises")
    abs_z_score = F.round(F.abs("z_score"), 9)
    parent_segments = transform(
        "segment", lambda condition: array_remove("segment", condition)
    )
    parent_findings = findings.select(
        *_PERIOD_KEYS,
        is_increase,
        col("segment").alias("wider"),
        abs_z_score.alias("wider_strength"),
    )
    redundant_findings = (
        findings.select("*", is_increase, explode(parent_segments).alias("wider"))
        .join(parent_findings, [*_PERIOD_KEYS, "rises", "wider"])
        .where(col("wider_strength") >= abs_z_score)
    )
    return findings.join(redundant_findings, [*_PERIOD_KEYS, "segment"], "left_anti")
