"""Catalogue of the named measures and slices available to `query_measures`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import try_divide

from rosterlake.functions.arithmetic import Ratio, growth_rate
from rosterlake.measures import kpi
from rosterlake.measures.slicing import PERIOD_SLICES
from rosterlake.model import positions
from rosterlake.model.facts import RECRUITMENT, SNAPSHOT, SURVEY, Fact
from rosterlake.settings import Settings
from rosterlake.vocabulary import HIRED

MANAGER = "manager_id"
EMPLOYEE_DIMENSIONS = ("gender", "employment_status", "job_title", MANAGER)


@dataclass(frozen=True, eq=False)
class Subject:
    """A subject area, with its date column and the slices it can be grouped and filtered by."""

    name: str
    date: str
    slices: frozenset[str]

    @classmethod
    def of_fact(cls, name: str, fact: Fact, *extra_slices: str) -> Subject:
        employee_slices = EMPLOYEE_DIMENSIONS if fact.per_employee else ()
        return cls(
            name,
            fact.date,
            PERIOD_SLICES.union(
                fact.label_names.values(), employee_slices, extra_slices
            ),
        )


WORKFORCE = Subject.of_fact("the workforce", SNAPSHOT)
TEAMS = Subject.of_fact("teams", SNAPSHOT)
APPLICATIONS = Subject.of_fact("applications", RECRUITMENT, "req_id")
ANSWERS = Subject.of_fact("survey answers", SURVEY, "survey_quarter")
POSITIONS = Subject(
    "requisitions", SNAPSHOT.date, PERIOD_SLICES.union(positions.LABEL_NAMES.values())
)
SUBJECTS = (WORKFORCE, TEAMS, APPLICATIONS, ANSWERS, POSITIONS)


@dataclass(frozen=True)
class Aggregate:
    """A measure that aggregates a single subject area.

    Attributes:
        subject: Subject area to aggregate.
        definition: Function that builds the KPI expression.
        months_back: Lookback from the reported period, in months.
        needs: Required columns that add a join or need a finer grain.
        to_date: Whether this is a point-in-time measure taken at period end, capped at the
            reporting month.
    """

    subject: Subject
    definition: Callable[[], Column | Ratio]
    months_back: int = 0
    needs: tuple[str, ...] = ()
    to_date: bool = False


@dataclass(frozen=True)
class Formula:
    """A measure derived from aggregates, which may come from different facts or periods."""

    inputs: tuple[str, ...]
    compute: Callable[..., Column]


def build_measure_catalogue(settings: Settings) -> dict[str, Aggregate | Formula]:
    """Return all measures by name. Rates are unrounded fractions; eNPS and `_pp` are in points."""
    workforce = partial(Aggregate, WORKFORCE)
    point_in_time = partial(workforce, to_date=True)
    teams = partial(Aggregate, TEAMS, needs=(MANAGER,), to_date=True)
    recruiting = partial(Aggregate, APPLICATIONS)
    survey = partial(Aggregate, ANSWERS)
    return {
        "headcount": workforce(kpi.employee_months),
        "current_headcount": point_in_time(kpi.current_headcount),
        "prior_headcount": point_in_time(kpi.current_headcount, months_back=12),
        "headcount_growth": Formula(
            ("current_headcount", "prior_headcount"),
            lambda current, prior: growth_rate(current, prior).value(),
        ),
        "average_tenure_years": point_in_time(kpi.average_tenure_years),
        "avg_monthly_headcount": workforce(kpi.avg_monthly_headcount),
        "new_hires": workforce(kpi.new_hires),
        "terminations": workforce(kpi.terminations),
        "voluntary_terminations": workforce(kpi.voluntary_terminations),
        "overall_attrition": workforce(lambda: kpi.attrition_rate(kpi.terminations())),
        "involuntary_attrition": workforce(
            lambda: kpi.attrition_rate(kpi.involuntary_terminations())
        ),
        "voluntary_attrition": workforce(kpi.voluntary_attrition),
        "attrition_prior_year": workforce(kpi.voluntary_attrition, months_back=12),
        "attrition_change_pp": Formula(
            ("voluntary_attrition", "attrition_prior_year"),
            lambda current, prior: (current - prior) * 100,
        ),
        "managers": teams(partial(kpi.at_close, "managers")),
        "span_of_control": teams(lambda: kpi.at_close(kpi.span_of_control().value())),
        "open_requisitions": Aggregate(
            POSITIONS, partial(kpi.at_close, "open_requisitions")
        ),
        "applicants": recruiting(kpi.applicants),
        **{
            name: recruiting(partial(kpi.reached, stage))
            for name, stage in kpi.STAGE_REACHED_MEASURES.items()
        },
        "hires": recruiting(kpi.hires),
        **{
            name: recruiting(partial(kpi.conversion, stage))
            for name, stage in kpi.CONVERSIONS.items()
        },
        "offer_acceptance": recruiting(partial(kpi.conversion, HIRED)),
        "hire_rate": recruiting(kpi.hire_rate),
        "avg_time_to_fill_days": recruiting(
            kpi.avg_time_to_fill, needs=("time_to_fill_days",)
        ),
        "avg_time_to_hire_days": recruiting(kpi.avg_time_to_hire),
        "avg_engagement": survey(kpi.avg_engagement),
        "engagement_2q_ago": survey(kpi.avg_engagement, months_back=6),
        "alert_flag": Formula(
            ("avg_engagement",), partial(kpi.engagement_alert, settings=settings)
        ),
        "manager_effectiveness": survey(kpi.manager_effectiveness),
        "enps": survey(kpi.enps),
        "respondents": survey(kpi.respondents, needs=("employee_id",)),
        "response_rate": Formula(("respondents", "avg_monthly_headcount"), try_divide),
    }
