"""Definitions, Silver row filters and derived columns for the three fact tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    datediff,
    isnotnull,
    last_day,
    lit,
    make_date,
    substring,
    when,
)

from rosterlake import vocabulary as words
from rosterlake.functions.arithmetic import all_of, flag
from rosterlake.model import snapshot
from rosterlake.model.dimensions import (
    DEPARTMENT,
    DIM_DATE,
    DIM_EMPLOYEE,
    JOB_LEVEL,
    LOCATION,
    SOURCE,
    NameDimension,
)
from rosterlake.operators.joins import fits_broadcast, lookup_join
from rosterlake.operators.sieve import should_use_bloom_filter, split_by_bloom_filter
from rosterlake.settings import Settings
from rosterlake.sources import feeds
from rosterlake.sources.feeds import Feed
from rosterlake.sources.scratch import materialize

# Cumulative funnel flag per stage after the first: set if an application reached or passed it.
STAGE_FLAGS = {
    words.PHONE_SCREEN: "reached_phone_screen_flag",
    words.ONSITE: "reached_onsite_flag",
    words.OFFER: "reached_offer_flag",
    words.HIRED: "hired_flag",
}


def survey_date(settings: Settings) -> Column:
    """Return a response's quarter-end date, or null if the quarter is not in the calendar.

    The label must start with the year and end with the quarter; characters in between are ignored.
    """
    year, quarter = _quarter_label_parts()
    last_month = make_date(year.cast("int"), quarter.cast("int") * 3, lit(1))
    return when(_surveyed_in_calendar(settings), last_day(last_month))


def _quarter_label_parts() -> tuple[Column, Column]:
    return substring("survey_quarter", 1, 4), substring("survey_quarter", -1, 1)


def _surveyed_in_calendar(settings: Settings) -> Column:
    year, quarter = _quarter_label_parts()
    return year.isin(*map(str, settings.years)) & quarter.between("1", "4")


def _applied_in_calendar(settings: Settings) -> Column:
    return col("applied_date").between(settings.calendar_start, settings.calendar_end)


def _employed_in_calendar(settings: Settings) -> Column:
    first_month, last_month = snapshot.month_span(settings)
    return first_month <= last_month


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table definition.

    Attributes:
        table: The table name.
        feed: The source Silver table.
        date: The date column that maps to the date dimension.
        date_key: The name of the date key in the stored table.
        in_calendar: Builds the predicate for Silver rows within the calendar range.
        dimensions: The name dimensions it references.
        per_employee: Whether it references the employee dimension.
        values: Its columns other than foreign keys.
        labels: Required Silver columns in addition to the dimension labels.
    """

    table: str
    feed: Feed
    date: str
    date_key: str
    in_calendar: Callable[[Settings], Column]
    dimensions: tuple[NameDimension, ...]
    per_employee: bool
    values: tuple[str, ...]
    labels: tuple[str, ...] = ()

    @property
    def label_names(self) -> dict[str, str]:
        """Mapping from Silver column name to dimension label column name."""
        return {
            dimension.sources[self.feed]: dimension.label
            for dimension in self.dimensions
        }

    @property
    def foreign_keys(self) -> dict[str, str]:
        """Mapping from dimension table name to foreign key column in the stored table."""
        employee_key = {DIM_EMPLOYEE: "employee_sk"} if self.per_employee else {}
        name_keys = {dimension.table: dimension.key for dimension in self.dimensions}
        return {**employee_key, **name_keys, DIM_DATE: self.date_key}

    @property
    def stored_columns(self) -> list[str]:
        """The columns of the stored table, with the partition column last."""
        return [*self.foreign_keys.values(), *self.values, "year"]

    def has_labels(self) -> Column:
        """Return a predicate for Silver rows whose required labels are all non-null."""
        return all_of(isnotnull(name) for name in (*self.label_names, *self.labels))

    def admits(self, settings: Settings) -> Column:
        """Return a predicate for eligible Silver rows. Does not check that the employee exists."""
        return self.has_labels() & self.in_calendar(settings)

    def admitted(self, df: DataFrame, settings: Settings) -> DataFrame:
        """Filter to eligible Silver rows and rename label columns to match the dimensions."""
        return df.where(self.admits(settings)).withColumnsRenamed(self.label_names)


SNAPSHOT = Fact(
    table="fact_employee_snapshot",
    feed=feeds.EMPLOYEES,
    date="snapshot_date",
    date_key="date_sk",
    in_calendar=_employed_in_calendar,
    dimensions=(DEPARTMENT, LOCATION, JOB_LEVEL),
    per_employee=True,
    values=(*snapshot.FLAG_TOTALS, "tenure_days"),
)
RECRUITMENT = Fact(
    table="fact_recruitment",
    feed=feeds.CANDIDATES,
    date="applied_date",
    date_key="applied_date_sk",
    in_calendar=_applied_in_calendar,
    dimensions=(DEPARTMENT, SOURCE),
    per_employee=False,
    values=(
        "candidate_id",
        "req_id",
        "furthest_stage",
        "final_status",
        "rejection_reason",
        *STAGE_FLAGS.values(),
        "time_to_fill_days",
        "time_to_hire_days",
    ),
)
SURVEY = Fact(
    table="fact_survey",
    feed=feeds.SURVEY,
    date="survey_date",
    date_key="survey_date_sk",
    in_calendar=_surveyed_in_calendar,
    dimensions=(DEPARTMENT,),
    per_employee=True,
    values=("response_id", "survey_quarter", "category", "score"),
    labels=("category",),
)
FACTS = (SNAPSHOT, RECRUITMENT, SURVEY)


def employments(employees: DataFrame, settings: Settings) -> DataFrame:
    """Return the Silver employees eligible for the snapshot, with their month ranges."""
    return snapshot.with_month_span(SNAPSHOT.admitted(employees, settings), settings)


def build_snapshot_rows(employees: DataFrame, settings: Settings) -> DataFrame:
    """Build the snapshot from Silver employees, with natural keys instead of surrogate keys."""
    monthly_df = snapshot.expand_months(employments(employees, settings))
    return monthly_df.select(
        "employee_id", SNAPSHOT.date, *SNAPSHOT.label_names.values(), *SNAPSHOT.values
    )


def applications(candidates: DataFrame, settings: Settings) -> DataFrame:
    """Return eligible Silver candidates with funnel flags and time to hire."""
    return with_funnel(RECRUITMENT.admitted(candidates, settings))


def with_funnel(candidates: DataFrame) -> DataFrame:
    """Add cumulative funnel flags and time to hire in days.

    Hires are identified by `furthest_stage` alone, since `final_status` may be stale.
    """
    furthest_stage = col("furthest_stage")
    flags = {
        name: flag(furthest_stage.isin(*words.STAGES[words.STAGES.index(stage) :]))
        for stage, name in STAGE_FLAGS.items()
    }
    days = datediff("furthest_stage_date", "applied_date")
    return candidates.withColumns(
        {
            **flags,
            "time_to_hire_days": when(
                (furthest_stage == words.HIRED) & (days >= 0), days
            ),
        }
    )


def days_open() -> Column:
    """Return the days between a requisition's open and close dates, or null if not yet closed."""
    return datediff("closed_date", "opened_date")


def with_time_to_fill(
    df: DataFrame, requisitions: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add `time_to_fill_days` for hires whose requisition exists and is closed.

    An evergreen requisition can be a hot key; see `lookup_join` for `keys_like`.
    """
    lookup = requisitions.select(
        "req_id", days_open().alias("time_to_fill_days")
    ).dropna()
    df = lookup_join(
        df, lookup, "req_id", "left", spread_by="candidate_id", keys_like=keys_like
    )
    is_hire = col("hired_flag") == 1
    return df.withColumn("time_to_fill_days", when(is_hire, col("time_to_fill_days")))


def with_survey_date(survey: DataFrame, settings: Settings) -> DataFrame:
    """Return eligible Silver responses with `survey_date`, including unmatched employees'."""
    return SURVEY.admitted(survey, settings).withColumn(
        "survey_date", survey_date(settings)
    )


def answers(
    survey: DataFrame,
    employees: DataFrame,
    settings: Settings,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add `survey_date` to eligible responses and inner join `employees`, keeping all its columns.

    A shared login can be a hot key; see `lookup_join` for `keys_like`.
    """
    responses = with_survey_date(survey, settings)
    return lookup_join(
        responses,
        employees,
        "employee_id",
        "inner",
        spread_by="response_id",
        keys_like=keys_like,
    )


def filter_known_respondents(
    survey: DataFrame, employees: DataFrame, settings: Settings
) -> DataFrame:
    """Return the same rows as `answers` for a stored survey table, without employee attributes.

    If a join would shuffle all responses, anti-join the distinct respondents to find unmatched
    IDs, then join only the responses that a Bloom filter flags as possibly unmatched.
    """
    employee_ids = employees.select("employee_id")
    if not should_use_bloom_filter(survey) or fits_broadcast(employee_ids):
        return answers(survey, employee_ids, settings)
    unmatched_ids = (
        survey.select("employee_id")
        .distinct()
        .join(employee_ids, "employee_id", "left_anti")
    )
    maybe_unmatched, matched = split_by_bloom_filter(
        survey, materialize(unmatched_ids, "respondents")
    )
    return answers(maybe_unmatched, employee_ids, settings).unionByName(
        with_survey_date(matched, settings)
    )
