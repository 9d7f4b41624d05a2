"""Column cleaning transforms. Each preserves all rows and leaves other columns unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from rosterlake.functions.text import is_in_ignore_case, parse_date, parse_int, tidy
from rosterlake.vocabulary import UNKNOWN

_PARSERS = {"date": parse_date, "int": parse_int}


def blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim the given string columns and replace empty strings with null."""
    return df.withColumns({column: tidy(column) for column in columns})


def coerce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse string columns as "date" or "int". Malformed values become null."""
    return df.withColumns(
        {column: _PARSERS[dtype](column) for column, dtype in types.items()}
    )


def repair_interval(
    df: DataFrame, start_col: str, end_col: str, dependent_cols: Sequence[str] = ()
) -> DataFrame:
    """Null out the end and its dependent columns unless the end is on or after the start."""
    is_valid_interval = col(end_col) >= col(start_col)
    return df.withColumns(
        {
            column: when(is_valid_interval, col(column))
            for column in (end_col, *dependent_cols)
        }
    )


def restrict_domain(
    df: DataFrame, column: str, allowed: Sequence[str], ignore_case: bool = False
) -> DataFrame:
    """Replace nulls and values not in `allowed` with "Unknown". Valid values keep their casing."""
    value = col(column)
    is_allowed = (
        is_in_ignore_case(column, allowed) if ignore_case else value.isin(*allowed)
    )
    return df.withColumn(column, when(is_allowed, value).otherwise(UNKNOWN))


def null_out_of_range(
    df: DataFrame, column: str, lower: Column, upper: Column
) -> DataFrame:
    """Null out values that are outside the inclusive bounds or have a null bound."""
    value = col(column)
    return df.withColumn(column, when(value.between(lower, upper), value))
