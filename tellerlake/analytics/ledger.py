"""Transaction volumes by period, product and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    dayofweek,
    hour,
    lag,
    lit,
    quarter,
    trunc,
    unix_date,
)

from tellerlake.functions import explode_rows
from tellerlake.functions.aggregates import conditional_sum, max_struct, zero_if_null
from tellerlake.functions.dates import (
    DayRange,
    day_of,
    is_weekend,
    format_month,
    month_start,
    whole_seconds,
)
from tellerlake.functions.money import (
    merge_subtotals,
    subtotal_to_decimal,
    credit,
    debit,
    money_sum,
    total_or_zero,
    subtotal,
)
from tellerlake.operators.joins import point_in_time_join
from tellerlake.operators.rows import drop_zero_amounts
from tellerlake.operators.versions import flatten_overlaps


def transaction_rollup(
    transactions: DataFrame, dim_product: DataFrame, date_range: DayRange
) -> DataFrame:
    """Roll up non-zero transactions by month, quarter, year and point-in-time product type, with subtotals.

    Distinct counts are not additive, so each customer is counted only at their first occurrence in a
    period. Subtotals can then be computed from a pre-aggregated table whose size depends on the date
    range, without reshuffling customers for each rollup level.
    """
    totals = _aggregate_monthly_totals(
        _join_product_types(
            transactions.filter(date_range.contains("transaction_date")), dim_product
        )
    )
    year = F.year("month").cast("string")
    periods = explode_rows(
        {"period": format_month("month"), "period_start": "month"},
        {
            "period": concat(year, lit("-Q"), quarter("month")),
            "period_start": trunc("month", "quarter"),
        },
        {"period": year, "period_start": trunc("month", "year")},
        {"period": lit("all"), "period_start": month_start(lit(date_range.first))},
    )
    scopes = explode_rows(
        {"scope": "product_type", "earlier": "earlier_of_type"},
        {"scope": lit("all"), "earlier": "earlier_of_any"},
    )
    expanded = totals.select("*", periods).select("*", scopes)
    is_first_in_period = col("earlier").isNull() | (
        col("earlier") < col("period_start")
    )
    return expanded.groupBy("period", col("scope").alias("product_type")).agg(
        F.sum("rows").alias("txn_count"),
        conditional_sum("customers", col("identified") & is_first_in_period).alias(
            "customers"
        ),
        subtotal_to_decimal(merge_subtotals("credits")).alias("credit_amount"),
        subtotal_to_decimal(merge_subtotals("debits")).alias("debit_amount"),
    )


def compute_hourly_profile(transactions: DataFrame, date_range: DayRange) -> DataFrame:
    """Compute the transaction volume and peak date for each of the 168 hours of the week."""
    slot_keys = ["day_of_week", "hour"]
    events = transactions.filter(date_range.contains("transaction_date")).select(
        dayofweek("transaction_date").alias("day_of_week"),
        hour("transaction_date").alias("hour"),
        day_of("transaction_date").alias("day"),
        "customer_id",
        "transaction_amount",
    )
    hourly_totals = events.groupBy(*slot_keys, "day").agg(
        count("*").alias("rows"), money_sum(F.abs("transaction_amount")).alias("gross")
    )
    slot_totals = hourly_totals.groupBy(*slot_keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("gross").alias("gross"),
        max_struct("rows", -unix_date("day"), "day").alias("peak"),
    )
    customer_counts = events.groupBy(*slot_keys).agg(
        count_distinct("customer_id").alias("customers")
    )
    slot_spine = transactions.sparkSession.range(7 * 24, numPartitions=1).select(
        (col("id") / 24 + 1).cast("int").alias("day_of_week"),
        (col("id") % 24).cast("int").alias("hour"),
    )
    return slot_spine.join(
        slot_totals.join(customer_counts, slot_keys), slot_keys, "left"
    ).select(
        *slot_keys,
        is_weekend("day_of_week").alias("is_weekend"),
        zero_if_null("rows").alias("txn_count"),
        zero_if_null("customers").alias("customers"),
        total_or_zero("gross").alias("gross_amount"),
        zero_if_null("peak.rows").alias("peak_count"),
        col("peak.day").alias("peak_date"),
    )


def _join_product_types(transactions: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Join each non-zero transaction to its point-in-time product type.

    Overlapping versions are flattened first so that joint accounts are not double-counted.
    """
    type_history = flatten_overlaps(
        dim_product.filter(col("product_type") != ""),
        "product_id",
        "product_type",
        F.min,
    )
    events = drop_zero_amounts(transactions, "transaction_amount").select(
        "product_id",
        "customer_id",
        col("transaction_amount").alias("amount"),
        whole_seconds("transaction_date").alias("moment"),
        month_start("transaction_date").alias("month"),
    )
    joined = point_in_time_join(
        events, type_history, "product_id", "moment", {"product_type": "product_type"}
    )
    return joined.fillna({"product_type": "unknown"})


def _aggregate_monthly_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate by month, product type and the customer's previous active month, both per type and overall."""
    customer_totals = transactions.groupBy("customer_id", "product_type", "month").agg(
        count("*").alias("rows"),
        subtotal(credit("amount")).alias("credits"),
        subtotal(debit("amount")).alias("debits"),
    )
    previous_month_cols = {
        "earlier_of_type": lag("month").over(
            Window.partitionBy("customer_id", "product_type").orderBy("month")
        ),
        "earlier_of_any": lag("month").over(
            Window.partitionBy("customer_id").orderBy("month")
        ),
    }
    return (
        customer_totals.repartition("customer_id")
        .withColumns(previous_month_cols)
        .groupBy(
            "month",
            "product_type",
            *previous_month_cols,
            col("customer_id").isNotNull().alias("identified"),
        )
        .agg(
            count("*").alias("customers"),
            F.sum("rows").alias("rows"),
            merge_subtotals("credits").alias("credits"),
            merge_subtotals("debits").alias("debits"),
        )
    )
