"""Aggregation helpers for subtotals, shares and row counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import TypeVar

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, xxhash64

from rosterlake.operators.joins import lookup_join, union_all

Item = TypeVar("Item")


def subsets(items: Sequence[Item]) -> list[tuple[Item, ...]]:
    """Return the power set of the items, ordered by subset size."""
    return [
        subset for size in range(len(items) + 1) for subset in combinations(items, size)
    ]


def rollup_within(df: DataFrame, fixed_col: str, *levels: str) -> GroupedData:
    """Group like `rollup(*levels)`, but include `fixed_col` in every grouping set."""
    grouping_sets = [[fixed_col, *levels[:depth]] for depth in range(len(levels) + 1)]
    return df.groupingSets(grouping_sets, fixed_col, *levels)


def cube_within(df: DataFrame, fixed_col: str, *dims: str) -> GroupedData:
    """Group like `cube(*dims)`, but include `fixed_col` in every grouping set."""
    return df.groupingSets(
        [[fixed_col, *subset] for subset in subsets(dims)], fixed_col, *dims
    )


def with_share(
    df: DataFrame, count_col: str, group_cols: Sequence[str], name: str
) -> DataFrame:
    """Add each row's share of its group's total. The group columns must not be null.

    Totals are aggregated and joined back, because a window would put a whole group in one task.
    """
    totals = df.groupBy(*group_cols).agg(F.sum(count_col).alias("_total"))
    hashed_rows = df.withColumn("_row", xxhash64(*df.columns))
    return lookup_join(
        hashed_rows, totals, group_cols, "inner", spread_by="_row"
    ).select(*df.columns, try_divide(count_col, "_total").alias(name))


def apply_deltas(
    totals: DataFrame | None, grain: Sequence[str], *, plus: DataFrame, minus: DataFrame
) -> DataFrame:
    """Add the measures in `plus` to the existing totals, if any, and subtract those in `minus`."""
    measures = [column for column in plus.columns if column not in grain]
    negated = minus.withColumns({name: -col(name) for name in measures})
    combined = union_all([plus, negated] if totals is None else [totals, plus, negated])
    return combined.groupBy(*grain).agg(*(F.sum(name).alias(name) for name in measures))


def row_counts(tables: Mapping[str, DataFrame], count_col: str) -> DataFrame:
    """Return each table's `table_name` and row count (as `count_col`), including empty tables."""
    return union_all(
        df.agg(lit(table_name).alias("table_name"), count("*").alias(count_col))
        for table_name, df in tables.items()
    )
