"""Date and timestamp expressions that are independent of the session time zone.

``date_trunc`` and ``date_format`` convert a ``timestamp_ntz`` through the session time zone, which
shifts times that fall in a daylight-saving gap. The expressions here use arithmetic instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    day,
    expr,
    lit,
    lpad,
    month,
    sequence,
    substring_index,
    trunc,
    when,
    year,
)

from tellerlake.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

# Options for JSON and CSV, which would otherwise truncate timestamps to milliseconds.
MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def trailing(cls, end_date: date, num_days: int) -> DayRange:
        """Create a range of ``num_days`` days ending on ``end_date``."""
        return cls(end_date - timedelta(days=num_days - 1), end_date)

    @property
    def days(self) -> int:
        """The number of days in the range."""
        return (self.last - self.first).days + 1

    def previous(self) -> DayRange:
        """Return the range of the same length that ends the day before this one starts."""
        return DayRange.trailing(self.first - timedelta(days=1), self.days)

    def months(self) -> list[date]:
        """Return the first day of every month that overlaps the range."""
        return sorted(
            {
                (self.first + timedelta(days=offset)).replace(day=1)
                for offset in range(self.days)
            }
        )

    def contains(self, moment: ColumnOrName) -> Column:
        """Return whether a date or timestamp is in the range. Supports predicate pushdown."""
        return day_of(moment).between(self.first, self.last)


def timestamp_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; ``lit`` alone would interpret the value in the local time zone."""
    return lit(moment.isoformat(" ")).cast("timestamp_ntz")


def day_of(moment: ColumnOrName) -> Column:
    """Cast a date or timestamp to a date."""
    return as_column(moment).cast("date")


def start_of_day(moment: ColumnOrName) -> Column:
    """Truncate a date or timestamp to midnight, as a ``timestamp_ntz``."""
    return day_of(moment).cast("timestamp_ntz")


def second_of_day(moment: ColumnOrName) -> Column:
    """Return the whole seconds since midnight, from 0 to 86399."""
    return F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment)


def whole_seconds(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the second."""
    return start_of_day(moment) + second_of_day(moment).cast("interval second")


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(moment) + F.hour(moment).cast("interval hour")


def format_time_of_day(hour: Column, minute: Column, second: Column) -> Column:
    """Format a time of day as ``HH:mm:ss``; null if any part is null."""
    hh, mm, ss = (lpad(part.cast("string"), 2, "0") for part in (hour, minute, second))
    return concat(hh, lit(":"), mm, lit(":"), ss)


def day_number(moment: ColumnOrName) -> Column:
    """Encode a date as a ``yyyyMMdd`` integer."""
    return (year(moment) * 10_000 + month(moment) * 100 + day(moment)).cast("bigint")


def second_stamp(moment: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyyMMddHHmmss``."""
    hhmmss = F.hour(moment) * 10_000 + F.minute(moment) * 100 + F.second(moment)
    return lpad((day_number(moment) * 1_000_000 + hhmmss).cast("string"), 14, "0")


def is_weekend(day_of_week: ColumnOrName) -> Column:
    """Return whether a day of the week (1 = Sunday) is Saturday or Sunday."""
    return as_column(day_of_week).isin(1, 7)


def week_start(moment: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(day_of(moment), "week")


def month_start(moment: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(moment), "month")


def format_month(moment: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring_index(day_of(moment).cast("string"), "-", 2)


def months_apart(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the month boundaries between two dates."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )


def month_sequence(start_date: Column, end_date: Column) -> Column:
    """Return an array with the first day of every month that overlaps a date range; null for an empty range."""
    months = sequence(
        month_start(start_date), month_start(end_date), expr("INTERVAL 1 MONTH")
    )
    return when(start_date <= end_date, months)
