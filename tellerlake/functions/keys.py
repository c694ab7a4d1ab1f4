"""Surrogate keys. Each is a pure function of the row, so assigning one needs no join."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    make_date,
    md5,
    unhex,
    when,
)

from tellerlake.functions import ColumnOrName, as_column
from tellerlake.functions.dates import DayRange, day_number

# The null placeholder and separator used when hashing key parts. Keys already stored
# in downstream systems depend on both.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"

# The date range covered by the calendar dimension.
CALENDAR = DayRange(date(2010, 1, 1), date(2099, 12, 30))


def surrogate_key(*columns: ColumnOrName) -> Column:
    """Hash the columns, cast to strings, into a hex MD5 key. Nulls get a placeholder, so the key is never null."""
    key_parts = [
        coalesce(as_column(column).cast("string"), lit(NULL_KEY_PART))
        for column in columns
    ]
    return md5(concat_ws(KEY_SEPARATOR, *key_parts))


def key_bytes(key: ColumnOrName) -> Column:
    """Convert a hex surrogate key to binary, halving its size in a shuffle."""
    return unhex(key)


def key_text(key: ColumnOrName) -> Column:
    """Convert a binary key back to lowercase hex; the inverse of ``key_bytes``."""
    return lower(F.hex(key))


def date_key(moment: ColumnOrName, calendar: DayRange = CALENDAR) -> Column:
    """Return the calendar dimension key for a date or timestamp; null outside the calendar."""
    return when(calendar.contains(moment), day_number(moment))


def date_of_key(key: ColumnOrName) -> Column:
    """Convert a ``yyyyMMdd`` date key to a date."""
    key = as_column(key)
    year, month, day = (
        part.cast("int") for part in (key / 10_000, key % 10_000 / 100, key % 100)
    )
    return make_date(year, month, day)


def date_key_within(key: ColumnOrName, date_range: DayRange) -> Column:
    """Return whether a date key is in the date range. Supports predicate pushdown."""
    return as_column(key).between(
        int(f"{date_range.first:%Y%m%d}"), int(f"{date_range.last:%Y%m%d}")
    )


def time_key(second_of_day: ColumnOrName) -> Column:
    """Return the time-of-day dimension key for a second of the day; null if the input is null."""
    return md5(as_column(second_of_day).cast("string"))
