"""Helpers for querying SCD Type 2 history tables.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). A null ``valid_to`` is open-ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_union,
    col,
    collect_set,
    date_sub,
    expr,
    get,
    greatest,
    last_day,
    least,
    lit,
    posexplode,
    sort_array,
)

from tellerlake.functions.dates import DayRange, day_of, month_start


def is_open() -> Column:
    """Return whether a version is open-ended."""
    return col("valid_to").isNull()


def valid_at(
    ts: Column, start_col: str = "valid_from", end_col: str = "valid_to"
) -> Column:
    """Return whether a version is valid at ``ts``, or null if ``ts`` is null."""
    return (col(start_col) <= ts) & (col(end_col).isNull() | (ts < col(end_col)))


def with_current_flag(history: DataFrame) -> DataFrame:
    """Add a non-null ``is_current`` flag that is true for open-ended versions."""
    return history.withColumn("is_current", is_open())


def current_rows(history: DataFrame) -> DataFrame:
    """Return only the current (open-ended) versions."""
    return history.filter(is_open())


def valid_month_end_bounds(months: DayRange) -> tuple[Column, Column]:
    """Return the first and last month end in range on which a version is valid at 23:59:59; first > last if none."""

    def get_effective_date(bound_col: str) -> Column:
        # A timestamp after 23:59:59 misses that day's cutoff and takes effect the next day.
        return day_of(col(bound_col) + expr("INTERVAL 0.999999 SECOND"))

    first_month_end = last_day(
        greatest(get_effective_date("valid_from"), lit(months.first))
    )
    last_month_end = least(
        date_sub(month_start(get_effective_date("valid_to")), 1), lit(months.last)
    )
    return first_month_end, last_month_end


def flatten_overlaps(
    history: DataFrame, key: str, column: str, agg_fn: Callable[[str], Column]
) -> DataFrame:
    """Flatten each key's overlapping versions into disjoint intervals, so a point-in-time lookup matches at most one.

    Interval bounds are run timestamps, so after the first aggregation a key's row count depends on
    the number of runs rather than on how many entities share the key.

    Args:
        agg_fn: ``min`` or ``max``; selects the ``column`` value when versions overlap.
    """
    intervals = (
        history.filter(col(key).isNotNull())
        .groupBy(key, "valid_from", "valid_to")
        .agg(agg_fn(column).alias(column))
    )
    key_window = Window.partitionBy(key)
    bounds = array_union(
        collect_set("valid_from").over(key_window),
        collect_set("valid_to").over(key_window),
    )
    subintervals = intervals.withColumn("_bounds", sort_array(bounds)).select(
        "*", posexplode("_bounds").alias("_index", "_start")
    )
    return (
        subintervals.filter(valid_at(col("_start")))
        .groupBy(
            key,
            col("_start").alias("valid_from"),
            get("_bounds", col("_index") + 1).alias("valid_to"),
        )
        .agg(agg_fn(column).alias(column))
    )
