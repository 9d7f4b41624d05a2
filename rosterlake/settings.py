"""Reporting dates and thresholds shared by all jobs."""

from __future__ import annotations

import calendar
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any


def last_day_of_month(day: date, months_later: int = 0) -> date:
    """Return the last day of the month that is `months_later` months after `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + months_later, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


@dataclass(frozen=True)
class Settings:
    """Reporting parameters. No metric depends on the system clock, so runs are reproducible.

    Attributes:
        as_of: The reporting date. Active employees are counted through the end of its month.
        first_year: The first year of the reporting calendar.
        last_year: The last year of the reporting calendar.
        min_team_size: Metrics are suppressed for teams smaller than this.
        alert_threshold: Groups with a mean engagement score below this are flagged as at risk.
        tolerance_pct: The minimum percentage of rows a load must retain to warn rather than fail.
        aliases_dir: A source directory whose `label_aliases` table is used to standardize labels.
        one_answer_per_period: Whether to keep only the latest answer per employee, question and
            period.
        history: Whether Gold tracks department and manager history and uses point-in-time values
            for each month. Reports computed directly from raw tables always use current values.
    """

    as_of: date = date(2025, 12, 31)
    first_year: int = 2022
    last_year: int = 2026
    min_team_size: int = 5
    alert_threshold: float = 3.0
    tolerance_pct: int = 98
    aliases_dir: str | None = None
    one_answer_per_period: bool = False
    history: bool = False

    def __post_init__(self) -> None:
        if not self.first_year <= self.as_of.year <= self.last_year:
            raise ValueError(
                f"as_of {self.as_of} lies outside the calendar "
                f"{self.first_year} to {self.last_year}"
            )

    def to_dict(self) -> dict[str, Any]:
        """Return the settings as a JSON-serializable dict."""
        return {**asdict(self), "as_of": self.as_of.isoformat()}

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Create settings from the output of `to_dict`."""
        return cls(**{**values, "as_of": date.fromisoformat(values["as_of"])})

    @property
    def years(self) -> range:
        return range(self.first_year, self.last_year + 1)

    @property
    def calendar_start(self) -> date:
        return date(self.first_year, 1, 1)

    @property
    def calendar_end(self) -> date:
        return date(self.last_year, 12, 31)

    @property
    def calendar_days(self) -> int:
        return (self.calendar_end - self.calendar_start).days + 1

    @property
    def month_end(self) -> date:
        """The last day of the reporting month."""
        return last_day_of_month(self.as_of)

    @property
    def quarter_end(self) -> date:
        """The last day of the reporting quarter."""
        return last_day_of_month(self.as_of, -self.as_of.month % 3)

    def quarter_start(self, quarters_back: int = 0) -> date:
        """Return the first day of the quarter `quarters_back` before the reporting quarter."""
        return last_day_of_month(self.quarter_end, -2 - 3 * quarters_back).replace(
            day=1
        )


DEFAULTS = Settings()
