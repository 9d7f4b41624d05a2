"""Engagement survey reports: scores, alerts and trends."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    year,
)

from rosterlake.functions.arithmetic import Ratio
from rosterlake.functions.periods import (
    end_of_quarter,
    in_period,
    quarter_name,
    quarter_number,
)
from rosterlake.functions.text import null_to_empty
from rosterlake.measures import kpi
from rosterlake.measures.query import query_measures
from rosterlake.measures.slicing import Filters, apply_shared_filters
from rosterlake.model.mart import Mart
from rosterlake.operators.grouping import rollup_within
from rosterlake.settings import Settings
from rosterlake.vocabulary import ENGAGEMENT_CATEGORIES

ALERT_GRAIN = ("survey_date", "department_name")
ALERT_COLUMNS = (
    "quarter_name",
    "department_name",
    "scored_answers",
    "avg_engagement",
    "alert_flag",
)


def _survey_quarter() -> Column:
    return quarter_name("survey_date").alias("quarter_name")


def engagement_totals(answers: DataFrame) -> DataFrame:
    """Aggregate answers by survey and department into the additive totals `with_alerts` uses."""
    return answers.groupBy(*ALERT_GRAIN).agg(
        count("*").alias("answers"), *kpi.avg_engagement().parts("engagement")
    )


def with_alerts(totals: DataFrame, settings: Settings) -> DataFrame:
    """Add mean engagement and the alert label to the output of `engagement_totals`."""
    engagement = Ratio.of_parts("engagement")
    return totals.select(
        "*",
        _survey_quarter(),
        engagement.denominator.alias("scored_answers"),
        engagement.value().alias("avg_engagement"),
        kpi.engagement_alert(engagement.value(), settings).alias("alert_flag"),
    )


def engagement_alerts(mart: Mart) -> DataFrame:
    """Return each department's quarterly engagement, labelled as healthy or at risk."""
    return with_alerts(engagement_totals(mart.answers()), mart.settings).select(
        *ALERT_COLUMNS
    )


def declining_engagement_runs(mart: Mart, min_declines: int = 2) -> DataFrame:
    """Find runs of consecutive quarters in which a department's engagement declined."""
    current = Ratio.of_parts("engagement")
    prior = Ratio.of_parts("before")
    lag_one_quarter = partial(in_period, -1, period="quarter", by=["department_name"])
    lagged_ratio = Ratio(
        lag_one_quarter(current.numerator), lag_one_quarter(current.denominator)
    )
    declines = (
        engagement_totals(mart.answers())
        .where(current.denominator > 0)
        .withColumn("quarter", quarter_number("survey_date"))
        .select("*", *lagged_ratio.parts("before"))
        .where(current.is_below(prior))
    )
    # Gaps and islands: quarter minus row number is constant within a consecutive run.
    row_num = row_number().over(
        Window.partitionBy("department_name").orderBy("quarter")
    )
    runs = declines.withColumn("run", col("quarter") - row_num).groupBy(
        "department_name", "run"
    )
    min_engagement = F.min(current.value())
    return (
        runs.agg(
            quarter_name(end_of_quarter(F.min("quarter") - 1)).alias("peak_quarter"),
            quarter_name(F.max("survey_date")).alias("last_quarter"),
            count("*").cast("int").alias("declines"),
            F.max(prior.value()).alias("peak_engagement"),
            min_engagement.alias("last_engagement"),
            (min_engagement < mart.settings.alert_threshold).alias("ended_at_risk"),
        )
        .where(col("declines") >= min_declines)
        .drop("run")
    )


def engagement_measures(mart: Mart) -> DataFrame:
    """Compute quarterly survey KPIs overall and by department, gender and employment status."""
    measures = {
        "avg_engagement": kpi.avg_engagement(),
        "manager_effectiveness": kpi.manager_effectiveness(),
        "enps": kpi.enps(),
    }
    attributes = ("employee_id", "gender", "employment_status")
    # Pre-aggregate per employee before the unpivot fans each row out into four slices.
    employee_totals = (
        mart.answers(*attributes)
        .groupBy(*attributes, "survey_date", "department_name")
        .agg(*(part for name, ratio in measures.items() for part in ratio.parts(name)))
    )
    slices = {
        "all": lit("all"),
        "department": col("department_name"),
        "gender": null_to_empty("gender"),
        "employment_status": col("employment_status"),
    }
    id_cols = [column for column in employee_totals.columns if column not in slices]
    unpivoted = employee_totals.withColumns(slices).unpivot(
        id_cols, list(slices), "slice_name", "slice_value"
    )
    slice_kpis = unpivoted.groupBy("survey_date", "slice_name", "slice_value").agg(
        kpi.respondents().alias("respondents"),
        *(Ratio.of_parts(name).summed().value().alias(name) for name in measures),
    )
    return slice_kpis.select(_survey_quarter(), *slice_kpis.columns[1:])


def survey_response_rate(mart: Mart) -> DataFrame:
    """Divide respondents by headcount per department and quarter. Transfers can push it above 1."""
    return query_measures(
        mart,
        ["respondents", "avg_monthly_headcount", "response_rate"],
        by=["quarter_name", "department_name"],
    )


def engagement_category_change(mart: Mart) -> DataFrame:
    """Compare each department's mean score per category with the previous calendar quarter."""
    series_keys = ["department_name", "category"]
    scores = (
        mart.answers()
        .where(kpi.is_engagement_answer())
        .groupBy("survey_date", *series_keys)
        .agg(kpi.avg_score().value().alias("avg_score"))
        .dropna(subset="avg_score")
    )
    prior_score = in_period(-1, "avg_score", quarter_number("survey_date"), series_keys)
    return scores.select(
        _survey_quarter(),
        *series_keys,
        "avg_score",
        prior_score.alias("prior_avg_score"),
    ).withColumn("score_change", col("avg_score") - col("prior_avg_score"))


def engagement_heatmap(
    mart: Mart,
    categories: Mapping[str, str] = ENGAGEMENT_CATEGORIES,
    filters: Filters | None = None,
) -> DataFrame:
    """Return mean scores per quarter and department, with one column per category."""
    answers = apply_shared_filters(mart.answers(), col("survey_date"), filters)
    grouped = answers.groupBy("survey_date", "department_name")
    scores = grouped.agg(*kpi.category_scores(categories)).dropna(
        how="all", subset=list(categories)
    )
    return scores.select(_survey_quarter(), "department_name", *categories)


def survey_wide(mart: Mart) -> DataFrame:
    """Return one row per employee and survey, with the three survey KPIs as columns."""
    by_response = mart.answers("employee_id").groupBy("employee_id", "survey_date")
    return by_response.agg(
        count("*").alias("answers"),
        kpi.avg_engagement().value().alias("engagement_score"),
        kpi.manager_effectiveness().value().alias("manager_effectiveness"),
        kpi.enps().value().alias("enps"),
    )


def approx_distinct_respondents(mart: Mart, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct respondents per quarter, year and overall, by department and company-wide.

    One HyperLogLog sketch is built per survey and department, and all totals are unions of those.
    With 14 bits the standard error is under 1%. Privacy rules must use exact counts instead.
    """
    sketches = (
        mart.answers("employee_id")
        .groupBy("survey_date", "department_name")
        .agg(
            count("*").alias("answers"),
            hll_sketch_agg("employee_id", sketch_bits).alias("sketch"),
        )
    )
    periods = array(
        quarter_name("survey_date"), year("survey_date").cast("string"), lit("all")
    )
    exploded = sketches.withColumn("period", explode(periods))
    return rollup_within(exploded, "period", "department_name").agg(
        F.sum("answers").alias("answers"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("respondents"),
    )
