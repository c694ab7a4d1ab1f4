"""Product affinity and credit exposure history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    last_day,
    lit,
    nullif,
    sort_array,
    when,
)

from tellerlake.functions.dates import DayRange, month_sequence
from tellerlake.functions.money import merge_subtotals, subtotal_to_decimal, subtotal
from tellerlake.functions.text import folded
from tellerlake.operators.rows import drop_blank, drop_missing
from tellerlake.operators.versions import valid_month_end_bounds
from tellerlake.sources.folders import materialize


def normalize_holdings(enrollments: DataFrame) -> DataFrame:
    """Drop enrollments missing a customer ID or product type, and normalize the product type."""
    valid_enrollments = drop_blank(
        drop_missing(enrollments, "customer_id"), "product_type"
    )
    return valid_enrollments.withColumn("product_type", folded("product_type"))


def build_baskets(holdings: DataFrame) -> DataFrame:
    """Build each customer's ``basket`` of sorted, distinct product types from ``normalize_holdings`` output."""
    return holdings.groupBy("customer_id").agg(
        sort_array(collect_set("product_type")).alias("basket")
    )


def product_affinity(enrollments: DataFrame) -> DataFrame:
    """Compute confidence and lift for each ordered pair of product types held together by at least one customer.

    Identical baskets are aggregated before pairs are generated, so pair generation scales with the
    product catalog rather than the number of customers.
    """
    baskets = materialize(
        build_baskets(normalize_holdings(enrollments))
        .groupBy("basket")
        .agg(count("*").alias("holders"))
    )
    basket_items = baskets.withColumn("type_a", explode("basket"))
    item_counts = basket_items.groupBy("type_a").agg(
        F.sum("holders").alias("holders_a")
    )
    pair_counts = (
        # Repartition to spread pair generation for a very large basket across tasks.
        basket_items.repartition("basket", "type_a")
        .withColumn("type_b", explode(array_remove("basket", col("type_a"))))
        .groupBy("type_a", "type_b")
        .agg(F.sum("holders").alias("holders_both"))
    )
    confidence = col("holders_both") / col("holders_a")
    base_rate = col("holders_b") / baskets.agg(F.sum("holders")).scalar()
    return (
        pair_counts.join(item_counts, "type_a")
        .join(item_counts.toDF("type_b", "holders_b"), "type_b")
        .select(
            "type_a",
            "type_b",
            "holders_a",
            "holders_b",
            "holders_both",
            confidence.alias("confidence"),
            (confidence / base_rate).alias("lift"),
        )
    )


def compute_exposure_history(
    enrollment_history: DataFrame, date_range: DayRange
) -> DataFrame:
    """Aggregate enrollments, holders and credit limits by product type at each month end.

    Versions are pre-aggregated by the interval of month ends at which they are valid. Intervals are
    exploded into months only after the last large shuffle.
    """
    first, last = valid_month_end_bounds(date_range)
    intervals = (
        enrollment_history.withColumns(
            {"product_type": _type_or_unknown(), "first": first, "last": last}
        )
        .groupBy("customer_id", "product_type", "first", "last")
        .agg(count("*").alias("enrollments"), subtotal("credit_limit").alias("limits"))
    )
    customer_exposure = (
        intervals.repartition("customer_id", "product_type")
        .withColumn("month", explode(month_sequence(col("first"), col("last"))))
        .groupBy("customer_id", "product_type", "month")
        .agg(
            F.sum("enrollments").alias("enrollments"),
            merge_subtotals("limits").alias("limits"),
        )
    )
    return customer_exposure.groupBy(
        last_day("month").alias("as_of"), "product_type"
    ).agg(
        F.sum("enrollments").alias("enrollments"),
        count("customer_id").alias("customers"),
        subtotal_to_decimal(merge_subtotals("limits")).alias("total_limit"),
        F.max(
            when(col("customer_id").isNotNull(), subtotal_to_decimal("limits"))
        ).alias("largest_customer_limit"),
    )


def _type_or_unknown() -> Column:
    return coalesce(nullif("product_type", lit("")), lit("unknown"))
