"""Reporting data mart: facts with dimension labels in place of surrogate keys."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from rosterlake.functions.arithmetic import Ratio
from rosterlake.functions.text import tidy
from rosterlake.model import facts, silver, snapshot
from rosterlake.model.dimensions import EMPLOYEE_ATTRIBUTES
from rosterlake.model.optional_rules import apply_optional_rules
from rosterlake.operators.joins import fits_broadcast
from rosterlake.settings import DEFAULTS, Settings
from rosterlake.sources.feeds import (
    CANDIDATES,
    EMPLOYEES,
    REQUISITIONS,
    SURVEY,
    Feed,
    read_feed,
)


class Mart(ABC):
    """Interface to facts computed from raw tables or read from a published warehouse.

    Callers specify the employee attributes they need, so unnecessary joins can be skipped.
    """

    def __init__(self, settings: Settings) -> None:
        self.settings = settings

    @abstractmethod
    def employees(self) -> DataFrame:
        """Return one cleaned row per employee, including those not in the snapshot."""

    def employments(self) -> DataFrame:
        """Return one row per employee in the snapshot, with current labels and all attributes."""
        return facts.employments(self.employees(), self.settings)

    @abstractmethod
    def snapshot(self, *employee_attributes: str) -> DataFrame:
        """Return one row per employee and month-end."""

    @abstractmethod
    def monthly_workforce(self, *by: str) -> DataFrame:
        """Aggregate the snapshot by month-end and the given labels or employee attributes."""

    @abstractmethod
    def requisitions(self) -> DataFrame:
        """Return one cleaned row per requisition."""

    @abstractmethod
    def applications(self) -> DataFrame:
        """Return one row per application, with funnel flags."""

    @abstractmethod
    def with_time_to_fill(self, applications: DataFrame) -> DataFrame:
        """Return `applications` with a `time_to_fill_days` column."""

    @abstractmethod
    def answers(self, *employee_attributes: str) -> DataFrame:
        """Return one row per survey response."""

    def answers_for(
        self, ratios: Mapping[str, Ratio], columns: Sequence[str]
    ) -> tuple[DataFrame, Mapping[str, Ratio]]:
        """Return a DataFrame with the given survey and employee `columns`, and matching ratios.

        Responses may be pre-aggregated when that is cheaper, with `ratios` adjusted accordingly.
        """
        return (
            self.answers(*(name for name in columns if name in EMPLOYEE_ATTRIBUTES)),
            ratios,
        )

    def hires(self) -> DataFrame:
        """Return the applications that resulted in a hire, with their time to fill."""
        return self.with_time_to_fill(self.applications().where("hired_flag = 1"))


class LiveMart(Mart):
    """A mart that computes facts from raw tables at query time, reading only the tables it needs.

    Attributes:
        bronze: Returns a feed's raw rows.
        silver: Returns a feed's cleaned rows, with any enabled optional rules applied.
    """

    def __init__(
        self, bronze: Callable[[Feed], DataFrame], settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(settings)
        self.bronze = cache(bronze)
        self.silver = cache(self._cleaned)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> LiveMart:
        """Create a mart over a directory of raw Parquet tables."""
        return cls(lambda feed: read_feed(spark, data_dir, feed), settings)

    def employees(self) -> DataFrame:
        return self.silver(EMPLOYEES)

    def snapshot(self, *employee_attributes: str) -> DataFrame:
        return snapshot.expand_months(self.employments())

    def monthly_workforce(self, *by: str) -> DataFrame:
        if by:
            return snapshot.monthly_totals(self.employments(), by)
        department_totals = self.monthly_workforce("department_name")
        return snapshot.sum_totals(department_totals.groupBy("snapshot_date"))

    def requisitions(self) -> DataFrame:
        return self.silver(REQUISITIONS)

    def applications(self) -> DataFrame:
        return facts.applications(self.silver(CANDIDATES), self.settings)

    def with_time_to_fill(self, applications: DataFrame) -> DataFrame:
        raw_keys = self._raw_keys(CANDIDATES, "req_id")
        return facts.with_time_to_fill(applications, self.requisitions(), raw_keys)

    def answers(self, *employee_attributes: str) -> DataFrame:
        columns = dict.fromkeys(("employee_id", *employee_attributes))
        employees = self.silver(EMPLOYEES).select(*columns)
        raw_keys = self._raw_keys(SURVEY, "employee_id")
        return facts.answers(self.silver(SURVEY), employees, self.settings, raw_keys)

    def answers_for(
        self, ratios: Mapping[str, Ratio], columns: Sequence[str]
    ) -> tuple[DataFrame, Mapping[str, Ratio]]:
        attributes = [name for name in columns if name in EMPLOYEE_ATTRIBUTES]
        employees = self.silver(EMPLOYEES).select(
            *dict.fromkeys(("employee_id", *attributes))
        )
        if fits_broadcast(employees):
            return super().answers_for(ratios, columns)
        # Pre-aggregate responses to shrink the join input and avoid skew from shared logins.
        aggregated_df = (
            facts.with_survey_date(self.silver(SURVEY), self.settings)
            .groupBy(
                "employee_id", *(name for name in columns if name not in attributes)
            )
            .agg(
                *(part for name, ratio in ratios.items() for part in ratio.parts(name))
            )
        )
        summed_ratios = {name: Ratio.of_parts(name).summed() for name in ratios}
        return aggregated_df.join(employees, "employee_id"), summed_ratios

    def _cleaned(self, feed: Feed) -> DataFrame:
        return apply_optional_rules(
            silver.clean(self.bronze(feed), feed), feed, self.settings
        )

    def _raw_keys(self, feed: Feed, column: str) -> DataFrame:
        """Select a raw join key column to detect hot keys without the cost of deduplication."""
        return self.bronze(feed).select(tidy(column).alias(column))
