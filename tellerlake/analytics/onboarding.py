"""Customer onboarding funnel: signup, first account, first transaction and additional account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    lit,
    median,
)

from tellerlake.functions import explode_rows
from tellerlake.functions.dates import DayRange, month_start
from tellerlake.operators.rows import drop_missing, union_all

FUNNEL_STAGES = ("signed_up", "enrolled", "transacted", "expanded")


def onboarding_funnel(
    customers: DataFrame,
    enrollments: DataFrame,
    movements: DataFrame,
    date_range: DayRange,
) -> DataFrame:
    """Compute the customer count, conversion rate and median days since signup per signup month and stage.

    Only signups and events in ``date_range`` count. Each stage is reached on the first qualifying date
    on or after the previous stage's date. Events are collected into sets of dates per customer, so
    their size is bounded by ``date_range`` regardless of event volume.
    """
    signups = customers.select("customer_id", "signup_date")
    accounts = drop_missing(enrollments, "product_id").groupBy(
        "customer_id", "product_id"
    )
    openings = accounts.agg(F.min("enrollment_date").alias("opened")).filter(
        date_range.contains("opened")
    )
    events = union_all(
        [signups, openings, movements.filter(date_range.contains("day"))]
    )
    customer_dates = (
        drop_missing(events, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.min("signup_date").alias("signed_up"),
            collect_set("opened").alias("opening_days"),
            collect_set("day").alias("movement_days"),
        )
        .filter(date_range.contains("signed_up"))
    )
    stage_dates = (
        customer_dates.withColumn(
            "enrolled", _first_day_on_or_after("opening_days", col("signed_up"))
        )
        .withColumn(
            "transacted", _first_day_on_or_after("movement_days", col("enrolled"))
        )
        .withColumn(
            "expanded",
            _first_day_on_or_after("opening_days", date_add("transacted", 1)),
        )
    )
    lags = explode_rows(
        *(
            {"stage": lit(stage), "days": datediff(stage, "signed_up")}
            for stage in FUNNEL_STAGES
        )
    )
    return (
        stage_dates.select(month_start("signed_up").alias("cohort_month"), lags)
        .groupBy("cohort_month", "stage")
        .agg(
            count("days").alias("customers"),
            (count("days") / count("*")).alias("conversion"),
            # An exact median is cheap here: it stores one count per distinct value, and lags are whole days.
            median("days").alias("median_days"),
        )
    )


def _first_day_on_or_after(dates_col: str, min_date: Column) -> Column:
    return array_min(F.filter(dates_col, lambda day: day >= min_date))
