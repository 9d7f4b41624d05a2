"""Attrition risk model that predicts whether an employee will resign within a year.

Point-in-time features are built for a cutoff date and the same date in prior years. The model is
trained on the prior years, whose labels were all known by the cutoff, and scores employees active
at the cutoff. To prevent leakage, features never use later terminations or survey answers.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    datediff,
    explode,
    lit,
    when,
)

from rosterlake import vocabulary as words
from rosterlake.functions.arithmetic import Ratio, flag
from rosterlake.functions.periods import DAYS_PER_YEAR, month_number
from rosterlake.measures import kpi
from rosterlake.model import snapshot
from rosterlake.session import run_concurrently
from rosterlake.settings import Settings, last_day_of_month
from rosterlake.sources.scratch import materialize
from rosterlake.sources.store import Store

log = logging.getLogger(__name__)

SCORES_TABLE = "risk_scores"

# Hash job levels into a fixed number of buckets so that misspellings cannot grow the model.
_LEVEL_BUCKETS = 128
_RECENT_MONTHS = 6


def build_employee_features(
    employees: DataFrame, answers: DataFrame, cutoff: date, settings: Settings
) -> DataFrame:
    """Build one row per active employee as of `cutoff` and the same date in each prior year.

    Takes Silver employees and dated answers. `years_back` is 0 for the cutoff itself, `features`
    covers the year before the snapshot date, and the `resigned` label covers the year after.
    """
    year_offsets = list(range(max(cutoff.year - settings.first_year, 0) + 1))
    snapshot_date = add_months(lit(cutoff), col("years_back") * -12)
    snapshots = (
        employees.withColumn("years_back", explode(lit(year_offsets)))
        .where(snapshot.employed_on(snapshot_date))
        .join(_survey_history(answers, cutoff), ["employee_id", "years_back"], "left")
    )
    numeric_features = _numeric_features(snapshot_date)
    hasher = FeatureHasher(
        inputCols=["job_level"], outputCol="level", numFeatures=_LEVEL_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "level"], outputCol="features"
    )
    resigned = snapshot.is_voluntary_termination() & (
        col("termination_date") <= add_months(snapshot_date, 12)
    )
    return assembler.transform(
        hasher.transform(snapshots.withColumns(numeric_features))
    ).select(
        "employee_id",
        "years_back",
        "features",
        resigned.cast("double").alias("resigned"),
        *Ratio.of_parts("engagement").parts("engagement"),
    )


def _survey_history(answers: DataFrame, cutoff: date) -> DataFrame:
    months_back = month_number(cutoff) - month_number("survey_date")
    is_recent = months_back % 12 < _RECENT_MONTHS
    return (
        answers.where(col("survey_date") <= cutoff)
        .groupBy("employee_id", (months_back / 12).cast("int").alias("years_back"))
        .agg(
            *kpi.avg_engagement().parts("engagement"),
            avg(when(is_recent & kpi.is_engagement_answer(), col("score"))).alias(
                "recent"
            ),
            *kpi.category_scores(
                {"manager": words.MANAGER_CATEGORY, "enps": words.ENPS_CATEGORY}
            ),
        )
    )


def _numeric_features(snapshot_date: Column) -> dict[str, Column]:
    """Build numeric features. Scores are centered on the scale midpoint, with nulls imputed as 0."""

    def center_score(score: Column, scale: tuple[int, int]) -> Column:
        return coalesce(score - sum(scale) / 2, lit(0.0))

    engagement = Ratio.of_parts("engagement").value()
    tenure_years = datediff(snapshot_date, "hire_date") / DAYS_PER_YEAR
    return {
        "engagement": center_score(engagement, words.ENGAGEMENT_SCALE),
        "recent_change": coalesce(col("recent") - engagement, lit(0.0)),
        "manager_gap": coalesce(col("manager") - engagement, lit(0.0)),
        "recommends": center_score(col("enps"), words.ENPS_SCALE),
        "never_answered": flag(engagement.isNull()),
        "first_year": flag(tenure_years < 1),
        "newness": 1 / (1 + tenure_years),
    }


def score_risk(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Train on `build_employee_features` output, save the model to a new `model_dir`, and score.

    Returns:
        The rows for the cutoff date, with a `risk` column. If there is no training data, no model
        is saved and every risk is 0.
    """
    train_df = features_df.where("years_back > 0")
    cutoff_df = features_df.where("years_back = 0")
    if train_df.isEmpty():
        return cutoff_df.withColumn("risk", lit(0.0))
    estimator = LogisticRegression(labelCol="resigned", regParam=0.01, tol=1e-4)
    estimator.fit(train_df).save(model_dir)
    scored = LogisticRegressionModel.load(model_dir).transform(cutoff_df)
    return scored.select(
        *cutoff_df.columns, vector_to_array("probability")[1].alias("risk")
    )


def run_backtest(
    employees: DataFrame, answers: DataFrame, settings: Settings, output_dir: str
) -> Store:
    """Score employees as of a year before the reporting date and evaluate on actual resignations.

    Returns:
        The store in the new `output_dir`, containing the model and the scores. Its notes record the
        ROC AUC of the model and of a baseline that ranks employees by lowest engagement.
    """
    cutoff = last_day_of_month(settings.as_of, months_later=-12)
    features_df = materialize(
        build_employee_features(employees, answers, cutoff, settings), "risk-features"
    )
    store = Store(features_df.sparkSession, output_dir)
    scored = store.replace(SCORES_TABLE, score_risk(features_df, f"{output_dir}/model"))

    engagement = Ratio.of_parts("engagement")
    company_mean = scored.select(engagement.summed().value()).scalar()
    baseline = -coalesce(engagement.value(), company_mean, lit(0.0))
    eval_df = scored.withColumn("baseline", baseline)
    model_auc, baseline_auc = run_concurrently(
        store.spark,
        lambda score_col: _area_under_roc(eval_df, score_col),
        ["risk", "baseline"],
    )
    log.info(
        "area under the ROC curve: model %.3f, baseline %.3f", model_auc, baseline_auc
    )
    store.commit(
        cutoff=cutoff.isoformat(), model_auc=model_auc, baseline_auc=baseline_auc
    )
    return store


def _area_under_roc(scored: DataFrame, score_col: str) -> float:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="resigned", numBins=0
    )
    return evaluator.evaluate(scored)
