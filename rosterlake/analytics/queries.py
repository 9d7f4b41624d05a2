"""Query entry points that run each analysis on a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlake.analytics import enps, forecast, hires, insights, risk, segments
from rosterlake.model import facts
from rosterlake.model.mart import LiveMart
from rosterlake.sources.feeds import EMPLOYEES, SURVEY
from rosterlake.sources.scratch import scratch_folder


def attrition_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's attrition risk as of a year ago, with the actual outcome."""
    mart = LiveMart.open(spark, data_dir)
    answers = facts.with_survey_date(mart.silver(SURVEY), mart.settings)
    output_dir = scratch_folder(spark, "risk")
    store = risk.run_backtest(
        mart.silver(EMPLOYEES), answers, mart.settings, output_dir
    )
    scores = store.read(risk.SCORES_TABLE)
    return scores.select("employee_id", col("resigned").cast("boolean"), "risk")


def attrition_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast voluntary attrition per department from engagement lagged two quarters."""
    return forecast.attrition_forecast(LiveMart.open(spark, data_dir))


def enps_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each survey category's effect on the eNPS score, per department."""
    return enps.enps_drivers(LiveMart.open(spark, data_dir))


def team_engagement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams into four segments by their survey profiles."""
    return segments.team_engagement_segments(LiveMart.open(spark, data_dir))


def source_quality_of_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality-of-hire metrics for each recruiting source."""
    return hires.source_quality_of_hire(LiveMart.open(spark, data_dir))


def workforce_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segments with anomalous quarterly changes in attrition, engagement and hiring."""
    return insights.workforce_insights(LiveMart.open(spark, data_dir))
