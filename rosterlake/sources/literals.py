"""Build small parameter tables from literal values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame with its rows embedded in the query plan, so no Python worker starts.

    Args:
        spark: The Spark session.
        rows: Mappings from column names to strings, numbers or None.
        schema: Column names and types, such as `"name: string, size: long"`.
    """
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
