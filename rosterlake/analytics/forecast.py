"""Forecast attrition for the next two quarters from lagged engagement scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, try_divide, when

from rosterlake.model.mart import Mart
from rosterlake.reports.leading_indicators import leading_indicator_series
from rosterlake.sources.scratch import materialize


def attrition_forecast(mart: Mart) -> DataFrame:
    """Predict voluntary attrition by pooled linear regression on engagement lagged two quarters.

    Departments are weighted by headcount because rates for small departments are noisy. Rows with
    no observed attrition yet are flagged as forecasts.
    """
    x = col("engagement_2q_ago")
    y = col("voluntary_attrition")
    series = materialize(
        leading_indicator_series(mart).where(x.isNotNull()), "attrition-series"
    )
    coefficients = _weighted_linear_fit(
        series.where(y.isNotNull()), x, y, col("avg_monthly_headcount")
    )
    predicted = col("line.intercept") + col("line.slope") * x
    return series.withColumn("line", coefficients).select(
        "quarter_name",
        "department_name",
        x,
        y,
        when(predicted < 0, 0.0).otherwise(predicted).alias("predicted_attrition"),
        "line.slope",
        "line.intercept",
        y.isNull().alias("is_forecast"),
    )


def _weighted_linear_fit(df: DataFrame, x: Column, y: Column, weight: Column) -> Column:
    """Return the least-squares `slope` and `intercept` as a scalar; both null if x is constant."""

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    # Center x to avoid catastrophic cancellation between two large, nearly equal sums.
    centered = df.withColumn("offset", x - df.select(weighted_mean(x)).scalar())
    offset = col("offset")
    slope = when(
        F.min(x) < F.max(x),
        try_divide(weighted_mean(offset * y), weighted_mean(offset * offset)),
    )
    intercept = weighted_mean(y) - slope * weighted_mean(x)
    return centered.select(
        struct(slope.alias("slope"), intercept.alias("intercept"))
    ).scalar()
