"""Date, time, customer, product and interaction dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    day,
    dayofweek,
    floor,
    last_day,
    month,
    quarter,
    weekofyear,
    year,
)

from tellerlake.functions.dates import (
    SECONDS_PER_DAY,
    DayRange,
    format_time_of_day,
    day_number,
    is_weekend,
    month_start,
)
from tellerlake.functions.keys import CALENDAR, time_key
from tellerlake.operators.rows import date_spine, drop_blank
from tellerlake.operators.versions import with_current_flag


def dim_date(spark: SparkSession, calendar: DayRange = CALENDAR) -> DataFrame:
    """Build the date dimension, with one row per calendar day. Weeks are ISO weeks, and Sunday is day 1."""
    return date_spine(spark, calendar).select(
        "date",
        day_number("date").alias("date_pk"),
        year("date").alias("year"),
        quarter("date").alias("quarter"),
        month("date").alias("month"),
        day("date").alias("day"),
        weekofyear("date").alias("week_of_year"),
        dayofweek("date").alias("day_of_week"),
        is_weekend(dayofweek("date")).alias("is_weekend"),
        last_day("date").alias("month_end_date"),
        month_start("date").alias("month_start_date"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """Build the time dimension, with one row per second of the day."""
    elapsed_seconds = col("id").cast("int")
    hour = floor(elapsed_seconds / 3600)
    minute = floor(elapsed_seconds / 60) % 60
    second = elapsed_seconds % 60
    return spark.range(SECONDS_PER_DAY, numPartitions=1).select(
        time_key(elapsed_seconds).alias("time_pk"),
        elapsed_seconds.alias("second_of_day"),
        hour.alias("hour"),
        minute.alias("minute"),
        second.alias("second"),
        format_time_of_day(hour, minute, second).alias("time_label"),
    )


def dim_customer(history: DataFrame) -> DataFrame:
    """Build the SCD2 customer dimension, with one row per customer version."""
    return with_current_flag(history)


def dim_product(history: DataFrame) -> DataFrame:
    """Return one row per enrollment version. A product is one account, so this grows with the account count."""
    return with_current_flag(
        history.select(
            "enrollment_pk", "product_id", "product_type", "valid_from", "valid_to"
        )
    )


def dim_interactions(staged: DataFrame) -> DataFrame:
    """Build the interaction dimension, with one row per interaction that has a non-blank type."""
    return drop_blank(staged, "interaction_type").select(
        "interaction_pk", "interaction_id", "interaction_type"
    )
