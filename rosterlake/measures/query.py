"""Self-service KPI queries with configurable measures, grouping and shared filters."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    greatest,
    last_day,
    lit,
    max_by,
    struct,
    when,
)

from rosterlake.functions.arithmetic import Ratio
from rosterlake.functions.periods import quarter_end
from rosterlake.measures import kpi
from rosterlake.measures.catalogue import (
    ANSWERS,
    APPLICATIONS,
    EMPLOYEE_DIMENSIONS,
    MANAGER,
    POSITIONS,
    SUBJECTS,
    TEAMS,
    WORKFORCE,
    Aggregate,
    Formula,
    Subject,
    build_measure_catalogue,
)
from rosterlake.measures.privacy import SUPPRESSED_FLAG, suppress_small_teams
from rosterlake.measures.slicing import PERIOD_SLICES, Filters, apply_slice_filters
from rosterlake.model import positions, snapshot
from rosterlake.model.facts import SNAPSHOT
from rosterlake.model.mart import Mart
from rosterlake.operators.joins import lookup_join, full_outer_join_all


def query_measures(
    mart: Mart,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Filters | None = None,
    *,
    to_date: bool = False,
) -> DataFrame:
    """Compute the requested measures, with one row per group present in any of their facts.

    Each fact is filtered and aggregated separately, and only the aggregates are joined. When
    grouping or filtering by manager, a measure is suppressed if a contributing team was below the
    minimum size in the period it covers, and a flag column marks the affected rows.

    Args:
        mart: Data mart that provides the fact tables.
        measures: Measure names from the catalogue.
        by: Slices to group by. Each must apply to the facts of all the measures.
        filters: A value, a list of values or a `Between` per slice. A filter affects only the
            facts that have that slice: location filters headcount, but not applicants.
        to_date: Whether to cap all workforce measures at the reporting month, as "current"
            measures always are. Later months contain only employees who have given notice.

    Raises:
        ValueError: If a name is unknown, or a measure does not support the requested grouping.
    """
    filters = filters or {}
    catalogue = build_measure_catalogue(mart.settings)
    aggregates = _required_aggregates(measures, catalogue)
    _validate_slices(aggregates, by, filters)

    scans: dict[_Scan, dict[str, Aggregate]] = defaultdict(dict)
    for name, aggregate in aggregates.items():
        is_to_date = aggregate.to_date or (to_date and aggregate.subject is WORKFORCE)
        scans[_Scan(aggregate.subject, aggregate.months_back, is_to_date)][
            name
        ] = aggregate
    query = _MeasureQuery(mart, by, filters)
    scan_dfs = []
    flag_cols = []
    for scan, scan_aggregates in scans.items():
        scan_df = query.aggregate(scan, scan_aggregates)
        if MANAGER in (*by, *filters) and MANAGER in scan.subject.slices:
            flag_cols.append(f"_hidden_{len(flag_cols)}")
            scan_df = query.hide_small_teams(scan, scan_df).withColumnRenamed(
                SUPPRESSED_FLAG, flag_cols[-1]
            )
        scan_dfs.append(scan_df)
    output_cols = [_measure_column(name, catalogue[name]) for name in measures]
    if flag_cols:
        output_cols.append(greatest(lit(0), *flag_cols).alias(SUPPRESSED_FLAG))
    return full_outer_join_all(scan_dfs, by).select(*by, *output_cols)


def _required_aggregates(
    measures: Sequence[str], catalogue: Mapping[str, Aggregate | Formula]
) -> dict[str, Aggregate]:
    if not measures:
        raise ValueError("name at least one measure")
    aggregates = {}
    for name in measures:
        if name not in catalogue:
            raise ValueError(
                f"unknown measure {name!r}; choose from {', '.join(catalogue)}"
            )
        inputs = (
            catalogue[name].inputs if isinstance(catalogue[name], Formula) else (name,)
        )
        aggregates.update({input_name: catalogue[input_name] for input_name in inputs})
    return aggregates


def _validate_slices(
    aggregates: Mapping[str, Aggregate], by: Sequence[str], filters: Filters
) -> None:
    slices = frozenset().union(*(subject.slices for subject in SUBJECTS))
    for name in (*by, *filters):
        if name not in slices:
            raise ValueError(
                f"unknown slice {name!r}; choose from {', '.join(sorted(slices))}"
            )
    for measure, aggregate in aggregates.items():
        for name in by:
            if name not in aggregate.subject.slices:
                raise ValueError(
                    f"cannot group {measure} by {name}: "
                    f"that slice is not related to {aggregate.subject.name}"
                )


def _measure_column(name: str, measure: Aggregate | Formula) -> Column:
    """Return a measure's output column. Formulas propagate nulls, so they inherit suppression."""
    if isinstance(measure, Formula):
        return measure.compute(*map(col, measure.inputs)).alias(name)
    return col(name)


@dataclass(frozen=True)
class _Scan:
    """A single scan of a subject area, shared by the measures that cover the same period."""

    subject: Subject
    months_back: int
    to_date: bool


@dataclass(frozen=True)
class _MeasureQuery:
    mart: Mart
    by: Sequence[str]
    filters: Filters

    def aggregate(self, scan: _Scan, aggregates: Mapping[str, Aggregate]) -> DataFrame:
        subject = scan.subject
        required_cols = {
            column for aggregate in aggregates.values() for column in aggregate.needs
        }
        kpis = {name: aggregate.definition() for name, aggregate in aggregates.items()}
        if subject is ANSWERS and all(
            isinstance(expr, Ratio) for expr in kpis.values()
        ):
            active_slices = (subject.slices - PERIOD_SLICES) & {*self.by, *self.filters}
            df, kpis = self.mart.answers_for(
                kpis, [subject.date, *sorted(active_slices)]
            )
        else:
            df = self._rows(subject, required_cols)
        df = self._covered(df, scan)
        if subject is WORKFORCE:
            df = snapshot.sum_totals(df.groupBy(*self.by, subject.date))
        elif subject is TEAMS:
            df = df.groupBy(*self.by, subject.date).agg(*kpi.team_counts())
        elif subject is POSITIONS:
            df = df.groupBy(*self.by, subject.date).agg(kpi.open_position_count())
        # A global aggregation returns a row even for empty input, with counts of 0 instead of null.
        has_rows = count("*") > 0
        values = (
            expr.value() if isinstance(expr, Ratio) else expr for expr in kpis.values()
        )
        return df.groupBy(*self.by).agg(
            *(when(has_rows, value).alias(name) for name, value in zip(kpis, values))
        )

    def hide_small_teams(self, scan: _Scan, metrics_df: DataFrame) -> DataFrame:
        """Suppress metrics for groups whose smallest team is below the minimum size.

        Using the smallest team guards against differencing: subtracting the larger of two teams
        from their total would reveal the smaller one.
        """
        team_keys = list(dict.fromkeys((*self.by, MANAGER)))
        snapshot_df = self.mart.snapshot("employee_id", *self._attributes())
        if scan.subject is ANSWERS:
            employees = self._staff_in_surveyed_quarters(snapshot_df, scan, team_keys)
        else:
            employees = self._covered(snapshot_df, scan)
        # For point-in-time measures, team size is based only on the last month of the period.
        month = (col(WORKFORCE.date) if scan.to_date else lit(True)).alias("_month")
        min_team_sizes = (
            employees.groupBy(*team_keys, month)
            .agg(count_distinct("employee_id").alias("people"))
            .groupBy(*self.by)
            .agg(max_by("people", struct("_month", -col("people"))).alias("_team_size"))
        )
        joined_df = full_outer_join_all(
            [metrics_df.withColumn("_measured", lit(True)), min_team_sizes], self.by
        )
        metric_cols = metrics_df.columns[len(self.by) :]
        suppressed_df = suppress_small_teams(
            joined_df, "_team_size", metric_cols, self.mart.settings
        )
        return suppressed_df.where("_measured").drop("_measured", "_team_size")

    def _staff_in_surveyed_quarters(
        self, snapshot_df: DataFrame, scan: _Scan, team_keys: Sequence[str]
    ) -> DataFrame:
        """Return each team's employees for the quarters in which the scan has its answers."""
        surveyed_teams = (
            self._covered(self._rows(ANSWERS), scan)
            .select(*team_keys, ANSWERS.date)
            .distinct()
        )
        employee_slices = (ANSWERS.slices & WORKFORCE.slices) - PERIOD_SLICES
        join_keys = [
            *(name for name in team_keys if name in employee_slices),
            ANSWERS.date,
        ]
        employees = (
            apply_slice_filters(
                snapshot_df, col(WORKFORCE.date), self.filters, employee_slices
            )
            .withColumn(ANSWERS.date, quarter_end(WORKFORCE.date))
            .select(*join_keys, "employee_id")
        )
        team_members = lookup_join(
            employees, surveyed_teams, join_keys, "inner", spread_by="employee_id"
        )
        return team_members.unionByName(surveyed_teams, allowMissingColumns=True)

    def _attributes(self, needs: Collection[str] = ()) -> list[str]:
        return [
            name
            for name in EMPLOYEE_DIMENSIONS
            if name in (*self.by, *self.filters, *needs)
        ]

    def _rows(self, subject: Subject, needs: Collection[str] = ()) -> DataFrame:
        """Return the source rows for a subject's KPIs, with the columns the query requires."""
        mart = self.mart
        attributes = self._attributes(needs)
        label_cols = [
            name
            for name in SNAPSHOT.label_names.values()
            if name in (*self.by, *self.filters)
        ]
        if subject is POSITIONS:
            return positions.monthly_openings(mart.requisitions(), mart.settings)
        if subject is ANSWERS:
            return mart.answers(*attributes, *({"employee_id"} & set(needs)))
        if subject is APPLICATIONS:
            df = mart.applications()
            return mart.with_time_to_fill(df) if "time_to_fill_days" in needs else df
        return mart.monthly_workforce(*label_cols, *attributes)

    def _covered(self, df: DataFrame, scan: _Scan) -> DataFrame:
        """Apply the scan's date offset and cutoff, then the query's filters."""
        settings = self.mart.settings
        date_col = col(scan.subject.date)
        if scan.months_back:
            # Shift dates forward so that date filters and grouping refer to the reported period.
            date_col = last_day(add_months(date_col, scan.months_back))
            df = df.where(date_col <= settings.calendar_end)
        if scan.to_date:
            df = df.where(date_col <= settings.month_end)
        return apply_slice_filters(
            df, date_col, self.filters, scan.subject.slices, self.by
        )
