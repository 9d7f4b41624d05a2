"""Registry of built-in queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterlake.analytics import queries as analytics
from rosterlake.model import queries as model
from rosterlake.plans import queries as plans
from rosterlake.quality import queries as quality
from rosterlake.reports import queries as reports
from rosterlake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (model, reports, analytics, quality, plans, streaming)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
