"""Run configuration: reference dates and the output location.

No job reads the system clock, so every run is reproducible.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from tellerlake.functions.dates import DayRange


@dataclass(frozen=True)
class Settings:
    """Parameters shared by every job.

    Attributes:
        run_ts: When the current files were received, in UTC. New versions are valid from this timestamp.
        business_date: The as-of date of the run. Later dates are treated as future dates.
        window_days: Length of the activity window, including the business date.
        report_start: The first day covered by daily and monthly reports.
        warehouse_dir: Root directory for tables. If unset, a job creates an empty warehouse in
            the session's shared scratch folder.
    """

    run_ts: datetime = datetime(2025, 9, 22, 23, 0)
    business_date: date = date(2025, 9, 22)
    window_days: int = 90
    report_start: date = date(2024, 1, 1)
    warehouse_dir: str | None = None

    def __post_init__(self) -> None:
        if self.window_days < 1:
            raise ValueError(f"window_days must be at least 1, not {self.window_days}")
        if self.run_ts.tzinfo is not None:
            raise ValueError("run_ts must be a UTC time without a zone")

    @property
    def window(self) -> DayRange:
        """The trailing date range in which an event marks a customer as active."""
        return DayRange.trailing(self.business_date, self.window_days)

    @property
    def reported_days(self) -> DayRange:
        """The date range from ``report_start`` through the business date."""
        return DayRange(self.report_start, self.business_date)

    @property
    def closed_months(self) -> DayRange:
        """The date range covering the reporting months that are complete as of the business date."""
        next_day = self.business_date + timedelta(days=1)
        return DayRange(
            self.report_start.replace(day=1),
            next_day.replace(day=1) - timedelta(days=1),
        )


DEFAULTS = Settings()
