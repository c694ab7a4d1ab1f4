"""Backfill of point-in-time customer profiles for past month ends."""

from __future__ import annotations

from calendar import monthrange

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    when,
)

from tellerlake.functions.aggregates import activity_flag, conditional_sum, zero_if_null
from tellerlake.functions.dates import (
    DayRange,
    start_of_day,
    month_start,
    month_sequence,
)
from tellerlake.functions.money import (
    merge_subtotals,
    subtotal_to_decimal,
    subtotal,
    whole_units,
)
from tellerlake.models.events import is_contact
from tellerlake.models.vocabulary import CREDIT_CARD
from tellerlake.operators.rows import union_all
from tellerlake.operators.versions import valid_month_end_bounds, valid_at
from tellerlake.sources.tables import Table


def build_month_end_profiles(
    events: DataFrame,
    customer_history: DataFrame,
    enrollment_history: DataFrame,
    date_range: DayRange,
    window_days: int,
) -> DataFrame:
    """Build a profile per month end (``as_of``) for each active customer with a record valid at that time.

    All month ends are computed in one scan. Events and enrollments are aggregated by the span of month
    ends they contribute to, and each customer's few spans are exploded to months only after the last shuffle.
    """
    spans = union_all(
        [
            _aggregate_event_spans(events, date_range, window_days),
            _aggregate_holding_spans(enrollment_history, date_range),
        ]
    )
    month = explode(
        month_sequence(col("first_seen"), coalesce("last_seen", "first_seen"))
    )
    in_window = col("last_seen").isNotNull()
    monthly_metrics = (
        spans.repartition("customer_id")
        .withColumn("month", month)
        .groupBy("customer_id", "month")
        .agg(
            conditional_sum("movements", in_window).alias("txn_count_90d"),
            merge_subtotals(when(in_window, col("amount"))).alias("amount"),
            conditional_sum("contacts", in_window).alias("interactions_90d"),
            merge_subtotals(
                when(col("month") <= col("first_seen"), col("amount"))
            ).alias("added_value"),
            zero_if_null(F.sum("products")).alias("products_held_count"),
            merge_subtotals("limits").alias("limits"),
        )
    )
    cumulative_value = merge_subtotals(
        "added_value", Window.partitionBy("customer_id").orderBy("month")
    )
    active_months = monthly_metrics.withColumns(
        {"as_of": last_day("month"), "value": cumulative_value}
    ).filter(activity_flag("txn_count_90d", "interactions_90d"))
    profiles = active_months.join(customer_history, "customer_id").filter(
        valid_at(start_of_day("as_of") + expr("INTERVAL '23:59:59' HOUR TO SECOND"))
    )
    return profiles.select(
        "as_of",
        "customer_id",
        "email",
        "mobile",
        "txn_count_90d",
        subtotal_to_decimal("amount").alias("txn_amount_90d"),
        "interactions_90d",
        whole_units(subtotal_to_decimal("value")).alias("lifetime_value"),
        "products_held_count",
        subtotal_to_decimal("limits").alias("total_credit_limit"),
    )


def overwrite_profiles(table: Table, profiles: DataFrame, date_range: DayRange) -> None:
    """Overwrite only the month-end partitions for the months in ``date_range``."""
    month_ends = [
        month.replace(day=monthrange(month.year, month.month)[1])
        for month in date_range.months()
    ]
    table.replace_partitions(profiles, "as_of", month_ends)


def _aggregate_event_spans(
    events: DataFrame, date_range: DayRange, window_days: int
) -> DataFrame:
    first_month_end = last_day(greatest("day", lit(date_range.first)))
    last_month_end = least(
        date_sub(month_start(date_add("day", window_days)), 1), lit(date_range.last)
    )
    # An event outside every trailing window gets a null last month end, but still counts towards lifetime value.
    last_month_end = when(last_month_end >= first_month_end, last_month_end)
    return (
        events.filter(col("day") <= date_range.last)
        .groupBy(
            "customer_id",
            first_month_end.alias("first_seen"),
            last_month_end.alias("last_seen"),
        )
        .agg(
            count("amount").alias("movements"),
            subtotal("amount").alias("amount"),
            count_if(is_contact()).alias("contacts"),
        )
    )


def _aggregate_holding_spans(
    enrollment_history: DataFrame, date_range: DayRange
) -> DataFrame:
    first_month_end, last_month_end = valid_month_end_bounds(date_range)
    card_limit = when(col("product_type") == CREDIT_CARD.upper(), col("credit_limit"))
    return (
        enrollment_history.filter(first_month_end <= last_month_end)
        .groupBy(
            "customer_id",
            first_month_end.alias("first_seen"),
            last_month_end.alias("last_seen"),
        )
        .agg(count("*").alias("products"), subtotal(card_limit).alias("limits"))
    )
