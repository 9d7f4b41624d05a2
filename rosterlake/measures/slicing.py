"""Slicers that filter fact tables by date, dimension labels and employee attributes."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rosterlake.functions.arithmetic import all_of
from rosterlake.model.dimensions import CALENDAR_ATTRIBUTES

Filters = Mapping[str, Any]

DATE = "date"
PERIOD_SLICES = frozenset((DATE, *CALENDAR_ATTRIBUTES))
# Slices that every dashboard report accepts as filters.
SHARED_SLICES = PERIOD_SLICES | {"department_name", "location_name"}


@dataclass(frozen=True)
class Between:
    """A filter on an inclusive range."""

    lowest: Any
    highest: Any


def apply_slice_filters(
    df: DataFrame,
    date_col: Column,
    filters: Filters,
    supported_slices: Collection[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the required calendar columns and apply the filters on `supported_slices`."""
    calendar_cols = {
        name: derive(date_col)
        for name, derive in CALENDAR_ATTRIBUTES.items()
        if name in (*by, *filters)
    }
    conditions = [
        _filter_condition(name, value)
        for name, value in filters.items()
        if name in supported_slices
    ]
    return df.withColumns({DATE: date_col, **calendar_cols}).where(all_of(conditions))


def apply_shared_filters(
    df: DataFrame, date_col: Column | None, filters: Filters | None
) -> DataFrame:
    """Apply a dashboard's shared filters, skipping those for which `df` has no column.

    Raises:
        ValueError: If a filter is not on a period, the department or the location.
    """
    if not filters:
        return df
    if unsupported := set(filters) - SHARED_SLICES:
        raise ValueError(
            f"reports cannot be filtered by {', '.join(sorted(unsupported))}"
        )
    label_cols = set(df.columns) - PERIOD_SLICES
    if date_col is None:
        conditions = [
            _filter_condition(name, value)
            for name, value in filters.items()
            if name in label_cols
        ]
        return df.where(all_of(conditions))
    return apply_slice_filters(
        df, date_col, filters, label_cols | PERIOD_SLICES
    ).select(df.columns)


def has_period_filter(filters: Filters | None) -> bool:
    """Check for a period filter, which overrides a report's default date range."""
    return not PERIOD_SLICES.isdisjoint(filters or ())


def _filter_condition(name: str, filter_value: Any) -> Column:
    column = col(name)
    if isinstance(filter_value, Between):
        return column.between(filter_value.lowest, filter_value.highest)
    values = (
        list(filter_value)
        if isinstance(filter_value, list | tuple | set | range)
        else [filter_value]
    )
    matches = column.isin([value for value in values if value is not None])
    return matches | column.isNull() if None in values else matches
