"""Mart implementation that serves reports from the persisted star schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rosterlake.model import snapshot
from rosterlake.model.dimensions import DIM_DATE, DIM_EMPLOYEE, EMPLOYEE_ATTRIBUTES
from rosterlake.model.facts import RECRUITMENT, SNAPSHOT, SURVEY, Fact
from rosterlake.model.keyed_facts import REQUISITIONS_TABLE
from rosterlake.model.mart import Mart
from rosterlake.operators.joins import lookup_join
from rosterlake.settings import Settings
from rosterlake.sources.feeds import EMPLOYEES, REQUISITIONS
from rosterlake.sources.store import Store

# Copied to Gold alongside the star schema: requisitions without applications appear in no fact
# table, and deriving one row per employee from the snapshot would require scanning every month.
SILVER_COPIES = {REQUISITIONS: REQUISITIONS_TABLE, EMPLOYEES: "employees"}


class StoredMart(Mart):
    """A mart pinned to one version of the Gold tables, unaffected by later refreshes.

    Attributes:
        table: Returns a Gold table by name.
    """

    def __init__(self, gold: Store) -> None:
        super().__init__(Settings.from_dict(gold.notes["settings"]))
        self.table = cache(gold.read)

    def employees(self) -> DataFrame:
        return self.table(SILVER_COPIES[EMPLOYEES])

    def snapshot(self, *employee_attributes: str) -> DataFrame:
        df = self._dated(self._snapshot_with(employee_attributes), SNAPSHOT)
        return self._named(df, SNAPSHOT, spread_by="employee_sk")

    def monthly_workforce(self, *by: str) -> DataFrame:
        # Aggregate by surrogate key first so the dimension joins process far fewer rows.
        attributes = [name for name in by if name in EMPLOYEE_ATTRIBUTES]
        dimensions = [
            dimension for dimension in SNAPSHOT.dimensions if dimension.label in by
        ]
        grouped = self._snapshot_with(attributes).groupBy(
            "year", "date_sk", *(dimension.key for dimension in dimensions), *attributes
        )
        totals = self._dated(snapshot.sum_flags(grouped), SNAPSHOT)
        for dimension in dimensions:
            totals = totals.join(self.table(dimension.table), dimension.key)
        return totals.select(*by, SNAPSHOT.date, *snapshot.MONTHLY_TOTALS)

    def requisitions(self) -> DataFrame:
        return self.table(REQUISITIONS_TABLE)

    def applications(self) -> DataFrame:
        df = self._dated(self.table(RECRUITMENT.table), RECRUITMENT)
        return self._named(df, RECRUITMENT, spread_by="candidate_id")

    def with_time_to_fill(self, applications: DataFrame) -> DataFrame:
        return applications

    def answers(self, *employee_attributes: str) -> DataFrame:
        df = self._dated(self.table(SURVEY.table), SURVEY)
        if employee_attributes:
            employees = self._employees(employee_attributes)
            df = lookup_join(
                df, employees, "employee_sk", "inner", spread_by="response_id"
            )
        return self._named(df, SURVEY, spread_by="response_id")

    def _employees(self, attributes: Sequence[str]) -> DataFrame:
        return self.table(DIM_EMPLOYEE).select("employee_sk", *attributes)

    def _snapshot_with(self, attributes: Sequence[str]) -> DataFrame:
        # The join key cannot be skewed: each employee has at most one row per month.
        df = self.table(SNAPSHOT.table)
        return df.join(self._employees(attributes), "employee_sk") if attributes else df

    def _dated(self, df: DataFrame, fact: Fact) -> DataFrame:
        """Replace the date key with the date, broadcasting the small, fixed-size date dimension.

        Including the year in the join keys enables partition pruning for date filters.
        """
        keys = ["year", fact.date_key]
        dates = (
            self.table(DIM_DATE)
            .select("year", "date_sk", "full_date")
            .toDF(*keys, fact.date)
        )
        return df.join(broadcast(dates), keys).drop(*keys)

    def _named(self, df: DataFrame, fact: Fact, spread_by: str) -> DataFrame:
        """Replace the surrogate keys of the lookup dimensions with their labels."""
        fact_df = self.table(fact.table)
        for dimension in fact.dimensions:
            dimension_df = self.table(dimension.table)
            df = lookup_join(
                df,
                dimension_df,
                dimension.key,
                "inner",
                spread_by=spread_by,
                keys_like=fact_df,
            )
        return df.drop(*(dimension.key for dimension in fact.dimensions))
