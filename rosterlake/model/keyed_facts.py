"""Dimension surrogate key lookups for the stored fact tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode_outer,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
    year,
)

from rosterlake.functions.arithmetic import all_of
from rosterlake.functions.periods import date_key, month_number
from rosterlake.model import facts, history, snapshot
from rosterlake.model.dimensions import DIM_EMPLOYEE
from rosterlake.model.facts import Fact
from rosterlake.operators.joins import estimated_bytes, fits_broadcast, lookup_join
from rosterlake.operators.keys import candidate_surrogate_key
from rosterlake.operators.sieve import (
    is_large,
    should_use_bloom_filter,
    split_by_bloom_filter,
)
from rosterlake.settings import Settings
from rosterlake.sources.scratch import materialize

IS_INCLUDED = "arrives"
REQUISITIONS_TABLE = "requisitions"
# Each employee expands into dozens of monthly rows, so keep the input per task small.
_EMPLOYEE_BYTES_PER_TASK = 256 << 10

GoldReader = Callable[[str], DataFrame]


def build_keyed_fact_rows(
    fact: Fact, silver_df: DataFrame, read_gold: GoldReader, settings: Settings
) -> DataFrame:
    """Return both the fact rows and the excluded Silver rows from a single chain of joins.

    Rows where `arrives` is true carry the fact's stored columns; the rest carry the feed's columns.
    """
    df = silver_df.withColumn(IS_INCLUDED, coalesce(fact.admits(settings), lit(False)))
    if fact is facts.SNAPSHOT:
        df = _with_employment_keys(
            _repartition_by_employee(df), read_gold(DIM_EMPLOYEE), settings
        )
    elif fact is facts.SURVEY:
        df = _with_answer_keys(df, read_gold(DIM_EMPLOYEE), settings)
    else:
        df = _with_time_to_fill(facts.with_funnel(df), read_gold(REQUISITIONS_TABLE))
    for dimension in fact.dimensions:
        join_key = dimension.sources[fact.feed]
        dim_df = read_gold(dimension.table).withColumnRenamed(dimension.label, join_key)
        df = lookup_join(
            df, dim_df, join_key, "left", spread_by=fact.feed.key, keys_like=silver_df
        )

    is_included = col(IS_INCLUDED)
    foreign_keys = [key for key in fact.foreign_keys.values() if key != fact.date_key]
    df = df.withColumn(IS_INCLUDED, is_included & all_of(map(isnotnull, foreign_keys)))
    if fact is facts.SNAPSHOT:
        last_month = when(is_included, col("last_month")).otherwise(col("first_month"))
        df = snapshot.expand_months(df.withColumn("last_month", last_month))
    fact_date = when(is_included, col(fact.date))
    feed_only_columns = [name for name in fact.feed.columns if name not in fact.values]
    return df.withColumns(
        {fact.date_key: date_key(fact_date), "year": year(fact_date)}
    ).select(
        IS_INCLUDED,
        *fact.stored_columns,
        *(when(~is_included, col(name)).alias(name) for name in feed_only_columns),
    )


def _repartition_by_employee(employees: DataFrame) -> DataFrame:
    """Repartition by `employee_id`; a join to a large dimension would need this shuffle anyway."""
    max_partitions = int(
        employees.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = min(
        max_partitions, estimated_bytes(employees) // _EMPLOYEE_BYTES_PER_TASK
    )
    return (
        employees.repartition(num_partitions, "employee_id")
        if num_partitions > 1
        else employees
    )


def _with_employment_keys(
    employees: DataFrame, dim_employee: DataFrame, settings: Settings
) -> DataFrame:
    """Add month ranges and `employee_sk`, splitting by SCD2 version if history is enabled."""
    employments = snapshot.with_month_span(employees, settings)
    if not settings.history:
        return employments.join(
            dim_employee.select("employee_id", "employee_sk"), "employee_id", "left"
        )
    start = col("first_month")
    end = col("last_month")
    overlapping_versions = F.filter(
        "versions",
        lambda v: col(IS_INCLUDED)
        & (v["valid_from"] <= end)
        & (v["valid_until"] >= start),
    )
    return (
        employments.join(
            history.versions_by_month(dim_employee, settings), "employee_id", "left"
        )
        .withColumn("version", explode_outer(overlapping_versions))
        .withColumns(
            {
                "employee_sk": col("version.employee_sk"),
                "department": coalesce("version.department", "department"),
                "first_month": greatest(start, "version.valid_from"),
                "last_month": least(end, "version.valid_until"),
            }
        )
    )


def _with_time_to_fill(applications: DataFrame, requisitions: DataFrame) -> DataFrame:
    """Add time to fill. It applies only to hires, so other rows of a large table skip the join."""
    if not is_large(applications):
        return facts.with_time_to_fill(applications, requisitions)
    is_hire = col("hired_flag") == 1
    hires = facts.with_time_to_fill(applications.where(is_hire), requisitions)
    return hires.unionByName(applications.where(~is_hire), allowMissingColumns=True)


def _with_answer_keys(
    survey: DataFrame, dim_employee: DataFrame, settings: Settings
) -> DataFrame:
    """Add `survey_date` and `employee_sk`, resolved as of that date if history is enabled.

    Most surrogate keys can be derived from `employee_id`, so if a join would shuffle all responses,
    only distinct respondents are looked up. Those whose key differs or is missing are materialized
    with their actual key and response count, which is all the join back to the responses needs.
    """
    responses = survey.withColumn("survey_date", facts.survey_date(settings))
    if settings.history:
        employees = history.versions_by_month(dim_employee, settings)
        month = month_number("survey_date")
        valid_versions = F.filter(
            "versions", lambda v: month.between(v["valid_from"], v["valid_until"])
        )
        join_keys, actual_sk = ["employee_id", "survey_date"], get(valid_versions, 0)[
            "employee_sk"
        ]
    else:
        employees = dim_employee.select("employee_id", "employee_sk")
        join_keys, actual_sk = ["employee_id"], col("employee_sk")

    if not should_use_bloom_filter(survey) or fits_broadcast(employees):
        joined = lookup_join(
            responses, employees, "employee_id", "left", spread_by="response_id"
        )
        return joined.select(*responses.columns, actual_sk.alias("employee_sk"))
    candidate_sk = candidate_surrogate_key(["employee_id"])
    respondents = (
        responses.groupBy(join_keys).count().join(employees, "employee_id", "left")
    )
    mismatches = respondents.where(~actual_sk.eqNullSafe(candidate_sk))
    overrides = materialize(
        mismatches.select(*join_keys, "count", actual_sk.alias("key")), "respondents"
    )

    def resolve_employee_sk(df: DataFrame) -> DataFrame:
        joined = lookup_join(
            df,
            overrides,
            join_keys,
            "left",
            spread_by="response_id",
            counted_in="count",
        )
        resolved_sk = when(isnull("count"), candidate_sk).otherwise(col("key"))
        return joined.select(*responses.columns, resolved_sk.alias("employee_sk"))

    if fits_broadcast(overrides):
        return resolve_employee_sk(responses)
    needs_lookup, no_override = split_by_bloom_filter(
        responses, overrides.select(join_keys)
    )
    return no_override.withColumn("employee_sk", candidate_sk).unionByName(
        resolve_employee_sk(needs_lookup)
    )
