"""Strict parsers for string columns. Invalid values become null instead of raising an error."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, trim

# Spark's casts also accept "2024", "2023-7-4" or a trailing tab, so validate the format first.
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER = r"\A[+-]?[0-9]+\z"


def tidy(column: str) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    return expr(f"nullif(trim(`{column}`), '')")


def parse_date(column: str) -> Column:
    """Parse a yyyy-MM-dd date, ignoring surrounding spaces."""
    return _cast_if_matches(column, _ISO_DATE, "DATE")


def parse_int(column: str) -> Column:
    """Parse a 32-bit integer, returning null if it is malformed or out of range."""
    return _cast_if_matches(column, _INTEGER, "INT")


def is_integer(column: str) -> Column:
    """Check whether the trimmed string is an optional sign and ASCII digits, of any length."""
    return trim(column).rlike(_INTEGER)


def is_in_ignore_case(column: str, values: Iterable[str]) -> Column:
    """Check whether the string equals one of `values`, ignoring ASCII case."""
    return col(column).rlike(rf"(?i)\A(?:{'|'.join(map(re.escape, values))})\z")


def null_to_empty(column: str) -> Column:
    """Replace null with an empty string."""
    return coalesce(column, lit(""))


def _cast_if_matches(column: str, pattern: str, sql_type: str) -> Column:
    trimmed = f"trim(`{column}`)"
    return expr(
        f"CASE WHEN {trimmed} RLIKE r'{pattern}' THEN try_cast({trimmed} AS {sql_type}) END"
    )
