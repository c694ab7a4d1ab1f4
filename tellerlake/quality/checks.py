"""Generic data quality checks. Most return violations (empty means pass); freshness and volume return grades."""

from __future__ import annotations

import operator
from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    explode,
    lit,
    percentile,
    when,
)

from tellerlake.functions.aggregates import zero_if_null
from tellerlake.functions.dates import DayRange, day_of, timestamp_literal
from tellerlake.functions.text import folded
from tellerlake.operators.rows import date_spine, drop_missing
from tellerlake.sources.folders import materialize


def not_local_mobile(column: str) -> Column:
    """Return whether a normalized mobile number lacks the leading ``0``, or null for null input."""
    return ~col(column).startswith("0")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null in a required column, with the column identified by ``column_name``."""
    return _explode_failing_columns(df, {name: col(name).isNull() for name in columns})


def check_no_future_dates(
    df: DataFrame, columns: Sequence[str], as_of: date
) -> DataFrame:
    """Return one row per column value dated after ``as_of``, with its ``value_date`` and ``days_ahead``."""
    violations_df = _explode_failing_columns(
        df, {name: day_of(name) > as_of for name in columns}
    )
    value_date = coalesce(
        *(when(col("column_name") == name, day_of(name)) for name in columns)
    )
    return violations_df.withColumns(
        {"value_date": value_date, "days_ahead": datediff(value_date, lit(as_of))}
    )


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count``. Keys containing a null are ignored."""
    return _counted(drop_missing(df, *columns), *columns).filter(col("row_count") > 1)


def check_accepted_values(
    df: DataFrame, column: str, values: Collection[object]
) -> DataFrame:
    """Return each non-null value that has no exact match in ``values``, with its ``row_count``."""
    return _counted(df.filter(~col(column).isin(*values)), column)


def orphaned_keys(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return each non-null foreign key missing from the parent table, with its ``row_count``."""
    return _counted(drop_missing(child_df, column), column).join(
        parent_df.select(col(parent_column).alias(column)).distinct(),
        column,
        "left_anti",
    )


def check_relationships(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return child rows whose non-null foreign key is missing from the parent table.

    Orphaned keys are derived from per-key counts and materialized first. The result is usually small
    enough for Spark to broadcast, which avoids shuffling the child rows.
    """
    orphaned_keys_df = materialize(
        orphaned_keys(child_df, column, parent_df, parent_column).select(column)
    )
    return child_df.join(orphaned_keys_df, column, "left_semi").select(
        *child_df.columns
    )


def check_mobile_format(df: DataFrame, column: str) -> DataFrame:
    """Return rows whose normalized mobile number is not in local format. Length is not validated."""
    return df.filter(not_local_mobile(column))


def check_payable_amounts(
    df: DataFrame, amount_col: str, status_col: str, statuses: Collection[str]
) -> DataFrame:
    """Return rows with one of ``statuses`` and a zero or null amount. The output status is normalized."""
    zero_or_null_df = df.filter(col(amount_col).isNull() | (col(amount_col) == 0))
    return zero_or_null_df.withColumn(status_col, folded(status_col)).filter(
        col(status_col).isin(*statuses)
    )


def check_freshness(
    df: DataFrame,
    column: str,
    now: datetime,
    warn_after: timedelta,
    error_after: timedelta,
) -> DataFrame:
    """Return one row with the latest timestamp up to ``now``, its age, and a ``grade`` of pass, warn or error.

    Timestamps after ``now`` are ignored, so future-dated rows cannot make a stale table look fresh.
    """
    row_ts = col(column).cast("timestamp_ntz")
    now_ts = timestamp_literal(now)
    age_seconds = (now_ts - col("newest_ts")).cast("bigint")
    grade = (
        when(age_seconds <= warn_after.total_seconds(), "pass")
        .when(age_seconds <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return (
        df.filter(row_ts <= now_ts)
        .agg(F.max(row_ts).alias("newest_ts"))
        .withColumns({"age_seconds": age_seconds, "grade": grade})
    )


def check_load_volumes(
    df: DataFrame, column: str, days: DayRange, weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Compare each day's loaded row count with the median for the same weekday over the preceding ``weeks``.

    The ``grade`` is ``missing`` for no rows, ``low`` or ``high`` if off by more than ``factor``, otherwise ``pass``.
    """
    counts_df = (
        df.filter(days.contains(column))
        .groupBy(day_of(column).alias("load_date"))
        .count()
    )
    daily_df = date_spine(df.sparkSession, days, "load_date").join(
        counts_df, "load_date", "left"
    )
    lookback_window = (
        Window.partitionBy(dayofweek("load_date"))
        .orderBy("load_date")
        .rowsBetween(-weeks, -1)
    )
    row_count = col("row_count")
    baseline_count = col("usual_count")
    grade = (
        when(row_count == 0, "missing")
        .when(row_count * factor < baseline_count, "low")
        .when(row_count > baseline_count * factor, "high")
        .otherwise("pass")
    )
    return (
        daily_df.select("load_date", zero_if_null("count").alias("row_count"))
        .withColumn("usual_count", percentile(row_count, 0.5).over(lookback_window))
        .withColumn("grade", grade)
    )


def _counted(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(count("*").alias("row_count"))


def _explode_failing_columns(
    df: DataFrame, failure_conditions: Mapping[str, Column]
) -> DataFrame:
    has_failure = reduce(operator.or_, failure_conditions.values())
    failing_columns = array(
        *(when(condition, name) for name, condition in failure_conditions.items())
    )
    return drop_missing(
        df.filter(has_failure).withColumn("column_name", explode(failing_columns)),
        "column_name",
    )
