"""Test analytics models and searches against brute force, held-out labels and injected effects."""

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rosterlake.analytics import hires, insights, queries, risk, segments
from rosterlake.model import facts
from rosterlake.model.mart import LiveMart
from rosterlake.plain_sql import statement
from rosterlake.settings import DEFAULTS
from rosterlake.sources.feeds import EMPLOYEES, SURVEY
from rosterlake.vocabulary import ENGAGEMENT_CATEGORIES, ENPS_CATEGORY
from tests.builders import (
    survey_response,
    candidate,
    employee,
    terminated_employee,
    build_mart,
    requisition,
)
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    collect_sorted_rows,
    run_sql,
)

_CATEGORY_MEANS = ", ".join(
    f"avg(score) FILTER (category = '{name}')"
    for name in ENGAGEMENT_CATEGORIES.values()
)


def _risk_inputs(mart):
    return mart.silver(EMPLOYEES), facts.with_survey_date(mart.silver(SURVEY), DEFAULTS)


def _compute_risk_scores(employees_df, responses_df, output_dir):
    store = risk.run_backtest(employees_df, responses_df, DEFAULTS, output_dir)
    return collect_by_key(store.read(risk.SCORES_TABLE), "employee_id", "risk")


def _area_under_roc(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_risk_model_beats_engagement_baseline_on_held_out_year(
    spark, large_sample_dir, tmp_path
):
    ground_truth = run_sql(
        large_sample_dir,
        f"""WITH answers AS (FROM ({statement("scored_answers")}) WHERE year = 2024)
        SELECT employee_id,
            coalesce(year(termination_date) = 2025 AND termination_reason ^@ 'Voluntary', false),
            coalesce((SELECT avg(engagement) FROM answers a WHERE a.employee_id = e.employee_id),
                (SELECT avg(engagement) FROM answers))
        FROM ({statement("silver_employees")}) e
        WHERE year(hire_date) <= 2024 AND coalesce(year(termination_date) > 2024, true)""",
    )
    employee_ids, resigned, engagement = map(np.array, zip(*ground_truth))
    inputs = _risk_inputs(LiveMart.open(spark, large_sample_dir))
    store = risk.run_backtest(*inputs, DEFAULTS, tmp_path)
    scored = collect_by_key(
        store.read(risk.SCORES_TABLE), "employee_id", "resigned", "risk"
    )
    labels, risk_scores = np.array(
        [scored[employee_id] for employee_id in employee_ids]
    ).T

    assert len(scored) == len(employee_ids) and (labels == resigned).all()
    assert ((0 <= risk_scores) & (risk_scores <= 1)).all()
    assert 0.5 < risk_scores.mean() / resigned.mean() < 2
    model_auc = _area_under_roc(risk_scores, resigned)
    baseline_auc = _area_under_roc(-engagement, resigned)
    assert model_auc > baseline_auc
    assert store.notes["model_auc"] == pytest.approx(model_auc, abs=0.002)
    assert store.notes["baseline_auc"] == pytest.approx(baseline_auc, abs=0.002)
    assert (tmp_path / "model").is_dir()


def test_risk_scores_do_not_leak_data_after_cutoff(spark, messy_dir, tmp_path):
    employees_df, responses_df = _risk_inputs(LiveMart.open(spark, messy_dir))
    cutoff = date(2024, 12, 31)
    terminated_by_cutoff = col("termination_date") <= cutoff
    exit_columns = ("termination_date", "termination_reason")
    snapshot_df = employees_df.withColumns(
        {name: when(terminated_by_cutoff, col(name)) for name in exit_columns}
    )

    full_data_scores = _compute_risk_scores(
        employees_df, responses_df, tmp_path / "all"
    )
    snapshot_scores = _compute_risk_scores(
        snapshot_df,
        responses_df.where(col("survey_date") <= cutoff),
        tmp_path / "known",
    )
    assert full_data_scores == pytest.approx(snapshot_scores, abs=1e-9)


@pytest.mark.parametrize("hire_date", ["2020-01-01", "2024-06-01"])
def test_risk_is_scored_with_insufficient_training_data(spark, tmp_path, hire_date):
    inputs = _risk_inputs(
        build_mart(spark, [employee("E1", hire_date, job_level=None)])
    )
    assert _compute_risk_scores(*inputs, tmp_path) == {"E1": 0.0}


def test_enps_coefficients_match_numpy_least_squares(spark, any_dir):
    forms = run_sql(
        any_dir,
        f"""SELECT department_name, 1, {_CATEGORY_MEANS},
            avg(score) FILTER (category = '{ENPS_CATEGORY}')
        FROM ({statement("fact_survey")}) GROUP BY department_name, employee_id, survey_date""",
    )
    observations = defaultdict(list)
    for department, *values in forms:
        if None not in values:
            observations[department].append(values)
    expected = []
    for department, rows in observations.items():
        if len(rows) >= 50:
            x = np.array(rows)[:, :-1]
            y = np.array(rows)[:, -1]
            coefficients, residual, *_ = np.linalg.lstsq(x, y, rcond=None)
            expected.append(
                (
                    department,
                    len(rows),
                    *coefficients,
                    1 - residual[0] / len(y) / y.var(),
                )
            )
    assert_same_rows(
        collect_sorted_rows(queries.enps_drivers(spark, any_dir)), expected
    )


def test_segments_cover_exactly_the_unsuppressed_teams(spark, any_dir):
    teams = run_sql(
        any_dir,
        f"""SELECT manager_id, count(DISTINCT employee_id) AS people, {_CATEGORY_MEANS}
        FROM ({statement("scored_answers")})
        WHERE score IS NOT NULL AND category IN {tuple(ENGAGEMENT_CATEGORIES.values())}
        GROUP BY manager_id HAVING people >= 5""",
    )
    actual = collect_sorted_rows(queries.team_engagement_segments(spark, any_dir))
    assert_same_rows(
        [row[:-1] for row in actual], [team for team in teams if None not in team]
    )
    assert {row[-1] for row in actual} <= {1, 2, 3, 4}


def test_segments_are_ordered_and_have_lower_inertia_than_quartiles(spark, sample_dir):
    segments_df = queries.team_engagement_segments(spark, sample_dir)
    teams = np.array(
        collect_sorted_rows(segments_df, *ENGAGEMENT_CATEGORIES, "segment")
    )
    features = teams[:, :-1]
    labels = teams[:, -1].astype(int) - 1
    centroids = np.array([features[labels == i].mean(axis=0) for i in range(4)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    quartiles = np.array_split(features[features.sum(axis=1).argsort()], 4)

    assert (np.diff(centroids.sum(axis=1)) > 0).all()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    inertia = distances[np.arange(len(labels)), labels].sum()
    assert inertia < sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles
    )


def test_single_team_is_assigned_to_first_segment(spark):
    employee_ids = [f"E{i}" for i in range(5)]
    survey = [
        survey_response(employee_id, 3, category, employee_id=employee_id)
        for employee_id, category in zip(
            employee_ids, ENGAGEMENT_CATEGORIES.values(), strict=True
        )
    ]
    mart = build_mart(spark, list(map(employee, employee_ids)), survey=survey)
    assert collect_sorted_rows(segments.team_engagement_segments(mart)) == [
        ("M1", 5, *[3.0] * 5, 1)
    ]


def test_hire_links_prefer_position_match_and_are_one_to_one(spark):
    stage_fields = {"furthest_stage_date": "2024-02-01"}
    mart = build_mart(
        spark,
        employees=[
            employee("too early", "2024-01-31"),
            employee("other office", "2024-02-02", location="Office"),
            employee("same position", "2024-02-15"),
            employee("too late", "2024-09-01", department="Care"),
        ],
        requisitions=[requisition("R1")],
        candidates=[
            candidate("C1", "Hired", **stage_fields),
            candidate("C2", "Hired", req_id=None, **stage_fields),
            candidate("C3", "Hired", department="Care", **stage_fields),
            candidate("C4", "Offer", **stage_fields),
        ],
    )
    assert collect_by_key(
        hires.link_hires(mart), "candidate_id", "employee_id", "link"
    ) == {
        "C1": ("same position", "position"),
        "C2": ("other office", "department"),
        "C3": (None, None),
    }


def test_source_with_highest_retention_has_best_quality_of_hire(spark):
    sources = {
        f"2024-02-{day:02}": "Referral" if day % 2 else "Agency" for day in range(1, 13)
    }
    sources["2024-02-20"] = "Walk-in"
    mart = build_mart(
        spark,
        employees=[
            (
                terminated_employee(day, day, "2024-08-01")
                if source == "Agency"
                else employee(day, day)
            )
            for day, source in sources.items()
        ],
        requisitions=[requisition("R1")],
        candidates=[
            candidate(day, "Hired", source=source, furthest_stage_date=day)
            for day, source in sources.items()
        ],
        survey=[
            survey_response(day, 2 if source == "Agency" else 5, employee_id=day)
            for day, source in sources.items()
        ],
    )
    retention_columns = ["retention_90d", "retention_1y", "retention_1y_floor"]
    columns = ["linked_hires", *retention_columns, "avg_engagement"]
    quality = collect_by_key(
        hires.source_quality_of_hire(mart), "source_name", *columns
    )
    assert quality == {
        "Referral": pytest.approx((6, 1.0, 1.0, 0.6097, 5.0), abs=1e-4),
        "Agency": pytest.approx((6, 1.0, 0.0, 0.0, 2.0), abs=1e-4),
        "Walk-in": (1, None, None, None, None),
    }


def _hires_every_ten_days(spark, notice_days, no_shows=()):
    """Build a mart with 40 hires for one position. Referral hires stay and Agency hires leave."""
    employees, applications = [], []
    for i in range(40):
        accepted_date = date(2023, 1, 1) + timedelta(10 * i)
        hire_date = accepted_date + timedelta(notice_days)
        source = ("Referral", "Agency")[i % 2]
        date_fields = {
            "applied_date": "2022-12-01",
            "furthest_stage_date": str(accepted_date),
        }
        applications.append(candidate(f"C{i}", "Hired", source=source, **date_fields))
        termination_date = (
            str(hire_date + timedelta(200)) if source == "Agency" else None
        )
        if i not in no_shows:
            employees.append(
                terminated_employee(f"E{i}", str(hire_date), termination_date)
            )
    return build_mart(spark, employees, [requisition("R1")], applications)


@pytest.mark.parametrize("notice_days", [14, 30, 60])
def test_source_ranking_is_robust_to_overlapping_notice_periods(spark, notice_days):
    quality_df = hires.source_quality_of_hire(_hires_every_ten_days(spark, notice_days))
    columns = ["linked_hires", "ambiguous_links", "retention_1y", "retention_1y_floor"]
    assert collect_by_key(quality_df, "source_name", *columns) == {
        "Referral": pytest.approx((20, 0, 1.0, 0.8389), abs=1e-4),
        "Agency": pytest.approx((20, 0, 0.0, 0.0), abs=1e-4),
    }


def test_no_show_is_counted_and_makes_links_ambiguous(spark):
    quality_df = hires.source_quality_of_hire(
        _hires_every_ten_days(spark, 30, no_shows=[5])
    )
    columns = ["linked_hires", "ambiguous_links", "expired_links", "retention_1y_floor"]
    assert collect_by_key(quality_df, "source_name", *columns) == {
        "Referral": (20, 20, 0, None),
        "Agency": (19, 19, 1, None),
    }


def test_hire_counts_include_unlinked_hires(spark, any_dir):
    expected = run_sql(
        any_dir,
        f"""SELECT source_name, count(*) FROM ({statement("fact_recruitment")})
        WHERE hired_flag = 1 GROUP BY ALL""",
    )
    quality_df = queries.source_quality_of_hire(spark, any_dir)
    assert collect_by_key(quality_df, "source_name", "hires") == dict(expected)


def _company_with_a_bad_quarter(spark):
    """Build a mart with low remote Care engagement, L2 attrition and no Agency hires in 2024-Q3."""
    rng = random.Random(4)
    employees, survey, applications = [], [], []
    for i in range(800):
        employee_id = f"E{i}"
        department = rng.choice(["Sales", "Care", "Legal"])
        location = rng.choice(["Remote", "North", "South"])
        level = rng.choice(["L1", "L2", "L3"])
        termination_date = (
            "2024-08-15" if level == "L2" and rng.random() < 0.3 else None
        )
        job_fields = {
            "department": department,
            "location": location,
            "job_level": level,
        }
        employees.append(
            terminated_employee(
                employee_id, "2020-01-01", termination_date, **job_fields
            )
        )
        for quarter in (1, 2, 3):
            key = f"{i}-{quarter}"
            is_disengaged = (quarter, department, location) == (3, "Care", "Remote")
            score = rng.randint(3, 5) - 2 * is_disengaged
            survey_fields = {
                "department": department,
                "survey_quarter": f"2024-Q{quarter}",
            }
            survey.append(
                survey_response(key, score, employee_id=employee_id, **survey_fields)
            )
            source = rng.choice(["Agency", "Referral", "Fair"])
            is_hired = rng.random() < 0.4 and (quarter, source) != (3, "Agency")
            candidate_fields = {
                "source": source,
                "applied_date": f"2024-{3 * quarter:02}-01",
            }
            applications.append(
                candidate(key, "Hired" if is_hired else "Applied", **candidate_fields)
            )
    return build_mart(spark, employees, candidates=applications, survey=survey)


def test_insights_detect_injected_anomalies_without_earlier_false_positives(spark):
    insights_df = insights.workforce_insights(_company_with_a_bad_quarter(spark))
    top_findings_df = insights_df.where(
        "beyond_chance AND finding_rank = 1 AND quarter_name <= '2024-Q3'"
    )
    assert collect_sorted_rows(
        top_findings_df, "metric", "quarter_name", "segment", col("contribution") > 0
    ) == [
        ("engagement", "2024-Q3", "department=Care, location=Remote", False),
        ("hire_rate", "2024-Q3", "source=Agency", False),
        ("voluntary_attrition", "2024-Q3", "level=L2", True),
    ]


def test_insights_detect_manager_engagement_drop_and_location_hiring_freeze(spark):
    rng = random.Random(6)
    locations = ["North", "South", "Remote"]
    employees, survey, applications = [], [], []
    for i in range(600):
        manager_id = f"M{i % 12 if i < 480 else i}"
        employees.append(employee(f"E{i}", "2020-01-01", manager_id=manager_id))
        for quarter in (1, 2, 3):
            key, location = f"{i}-{quarter}", rng.choice(locations)
            score = rng.randint(3, 5) - 2 * ((quarter, manager_id) == (3, "M7"))
            survey_fields = {
                "employee_id": f"E{i}",
                "survey_quarter": f"2024-Q{quarter}",
            }
            survey.append(survey_response(key, score, **survey_fields))
            is_hired = rng.random() < 0.4 and (quarter, location) != (3, "South")
            candidate_fields = {
                "req_id": location,
                "applied_date": f"2024-{3 * quarter:02}-01",
            }
            applications.append(
                candidate(key, "Hired" if is_hired else "Applied", **candidate_fields)
            )
    requisitions = [requisition(location, location=location) for location in locations]
    insights_df = insights.workforce_insights(
        build_mart(spark, employees, requisitions, applications, survey)
    )
    assert collect_sorted_rows(
        insights_df.where("beyond_chance AND finding_rank = 1"),
        "quarter_name",
        "segment",
    ) == [
        ("2024-Q3", "location=South"),
        ("2024-Q3", "manager=M7"),
    ]


def test_insights_count_responses_from_employees_missing_from_snapshot(
    spark, messy_dir
):
    expected = run_sql(
        messy_dir, f"SELECT count(engagement) FROM ({statement('scored_answers')})"
    )
    aggregated_df = insights.aggregate_survey_responses(LiveMart.open(spark, messy_dir))
    assert collect_sorted_rows(aggregated_df.agg(F.sum("answers"))) == expected


def test_insights_meet_minimum_group_size_and_z_score(spark, any_dir):
    for group_size, z_score in collect_sorted_rows(
        queries.workforce_insights(spark, any_dir), "people", "z_score"
    ):
        assert group_size >= 20 and abs(z_score) >= 2
