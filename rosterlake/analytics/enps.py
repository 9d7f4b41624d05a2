"""Key driver analysis for employee Net Promoter Score (eNPS)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rosterlake.measures import kpi
from rosterlake.model.mart import Mart
from rosterlake.operators.regression import fit_per_group
from rosterlake.vocabulary import ENGAGEMENT_CATEGORIES, ENPS_CATEGORY


def enps_drivers(mart: Mart, min_observations: int = 50) -> DataFrame:
    """Regress the eNPS score on the engagement category scores for each department.

    Each observation is one employee's survey response with all six categories scored, so a shared
    login has the same weight as any other respondent.
    """
    responses = (
        mart.answers("employee_id")
        .groupBy("employee_id", "survey_date", "department_name")
        .agg(
            *kpi.category_scores({**ENGAGEMENT_CATEGORIES, "recommends": ENPS_CATEGORY})
        )
        .dropna()
    )
    coefficients = fit_per_group(
        responses, ["department_name"], list(ENGAGEMENT_CATEGORIES), "recommends"
    )
    return coefficients.where(col("observations") >= min_observations)
