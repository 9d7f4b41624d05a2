"""Full load of the Gold star schema."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rosterlake.model import dimensions, history
from rosterlake.model.dimensions import DIM_DATE, DIM_EMPLOYEE, NAME_DIMENSIONS
from rosterlake.model.facts import FACTS, Fact
from rosterlake.model.keyed_facts import IS_INCLUDED, build_keyed_fact_rows
from rosterlake.model.optional_rules import apply_optional_rules
from rosterlake.operators.grouping import row_counts
from rosterlake.operators.joins import full_outer_join_all
from rosterlake.plans.stored_mart import SILVER_COPIES
from rosterlake.plans.warehouse import Warehouse
from rosterlake.session import run_concurrently
from rosterlake.settings import DEFAULTS, Settings
from rosterlake.sources.feeds import ASSIGNMENTS, EMPLOYEES

log = logging.getLogger(__name__)

FACT_TABLES = tuple(fact.table for fact in FACTS)
GOLD_TABLES = (
    DIM_DATE,
    *(dimension.table for dimension in NAME_DIMENSIONS),
    DIM_EMPLOYEE,
    *FACT_TABLES,
)
NAME_MEMBERS = "name_members"

Listener = Callable[[str], None]


def excluded_table(fact: Fact) -> str:
    """Return the name of the table that stores the Silver rows excluded from `fact`."""
    return f"{fact.table}_excluded"


def load_gold(
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
    on_written: Listener | None = None,
) -> None:
    """Rebuild the dimensions and then the facts from Silver, and publish them in one commit.

    `on_written` is called with the name of each table as soon as it has been written.
    """
    spark = warehouse.spark
    silver = warehouse.silver()
    gold = warehouse.gold()
    read_silver = cache(
        lambda feed: apply_optional_rules(silver.read(feed), feed, settings)
    )

    def write_tables(tables: Mapping[str, DataFrame]) -> None:
        def write_table(name: str) -> None:
            with _track_table_write(name, on_written):
                gold.replace(name, tables[name])

        run_concurrently(spark, write_table, tables)

    def write_fact(fact: Fact) -> None:
        """Resolve dimension keys once and store included and excluded rows in a single write."""
        columns = {
            fact.table: fact.stored_columns,
            excluded_table(fact): fact.feed.columns,
        }
        target_table = when(col(IS_INCLUDED), fact.table).otherwise(
            excluded_table(fact)
        )
        with _track_table_write(fact.table, on_written):
            fact_df = build_keyed_fact_rows(
                fact, read_silver(fact.feed), gold.read, settings
            )
            gold.replace_split(fact_df, target_table, columns, partition_by=["year"])

    versions = None
    if settings.history:
        assignments = apply_optional_rules(silver.assignments(), ASSIGNMENTS, settings)
        versions = history.build_employee_versions(read_silver(EMPLOYEES), assignments)
    tables = {
        DIM_DATE: dimensions.dim_date(spark, settings),
        DIM_EMPLOYEE: dimensions.dim_employee(read_silver(EMPLOYEES), versions),
        **{table: read_silver(feed) for feed, table in SILVER_COPIES.items()},
    }
    if settings.history:
        # The name dimensions also need the SCD2 versions; rereading is cheaper than recomputing.
        write_tables({DIM_EMPLOYEE: tables.pop(DIM_EMPLOYEE)})
        versions = gold.read(DIM_EMPLOYEE)
    tables[NAME_MEMBERS] = dimensions.assign_member_keys(
        dimensions.count_name_usage(read_silver, versions)
    )
    write_tables(tables)
    members = gold.read(NAME_MEMBERS)
    write_tables(
        {
            dim.table: dimensions.build_name_dimension(members, dim)
            for dim in NAME_DIMENSIONS
        }
    )
    run_concurrently(spark, write_fact, FACTS)
    gold.commit(silver_version=silver.store.version, settings=settings.to_dict())


@contextmanager
def _track_table_write(name: str, on_written: Listener | None) -> Iterator[None]:
    start_time = time.monotonic()
    yield
    log.info("wrote %s in %.1f s", name, time.monotonic() - start_time)
    if on_written:
        on_written(name)


def gold_audit(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each Gold table and the number of Silver rows excluded per fact."""
    gold = warehouse.gold()
    loaded_counts = row_counts(
        {name: gold.read(name) for name in GOLD_TABLES}, "rows_loaded"
    )
    excluded_tables = {fact.table: gold.read(excluded_table(fact)) for fact in FACTS}
    excluded_counts = row_counts(excluded_tables, "rows_excluded")
    return full_outer_join_all([loaded_counts, excluded_counts], ["table_name"]).fillna(
        0, ["rows_excluded"]
    )
