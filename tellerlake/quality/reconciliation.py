"""Reconcile the ledger against its own running balances, the account records and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, lit, when

from tellerlake.functions.aggregates import max_struct, zero_if_null
from tellerlake.functions.dates import DayRange, day_of, whole_seconds
from tellerlake.functions.money import (
    AMOUNT_TYPE,
    cents,
    from_cents,
    money_sum,
    is_nonzero_amount,
    total_or_zero,
)
from tellerlake.functions.text import folded
from tellerlake.models.vocabulary import FAILED
from tellerlake.operators.joins import point_in_time_join
from tellerlake.operators.ordered import SlicedWindow, previous_row
from tellerlake.operators.rows import (
    drop_missing,
    drop_zero_amounts,
    union_all,
    value_list,
)
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.operators.versions import flatten_overlaps

CONTROL_BUCKETS = (
    "no_customer_id",
    "unknown_customer",
    "no_date",
    "after_window",
    "before_window",
    "zero_amount",
    "counted",
)


def control_totals(
    transactions_df: DataFrame, dim_customer: DataFrame, window: DayRange
) -> DataFrame:
    """Return row counts and amounts by the first reason for exclusion from the mart's window, or ``counted``."""
    txn_date = day_of("transaction_date")
    txn_bucket = (
        when(txn_date.isNull(), "no_date")
        .when(txn_date > window.last, "after_window")
        .when(txn_date < window.first, "before_window")
        .when(is_nonzero_amount("transaction_amount"), "counted")
        .otherwise("zero_amount")
    )
    customer_totals_df = transactions_df.groupBy(
        "customer_id", txn_bucket.alias("bucket")
    ).agg(
        count("*").alias("row_count"), money_sum("transaction_amount").alias("amount")
    )
    known_customers_df = (
        dim_customer.select("customer_id").distinct().withColumn("known", lit(True))
    )
    bucket = (
        when(col("customer_id").isNull(), "no_customer_id")
        .when(col("known").isNull(), "unknown_customer")
        .otherwise(col("bucket"))
    )
    classified_df = customer_totals_df.join(
        known_customers_df, "customer_id", "left"
    ).withColumn("bucket", bucket)
    return (
        union_all(
            [
                classified_df,
                value_list(transactions_df.sparkSession, "bucket", CONTROL_BUCKETS),
            ]
        )
        .groupBy("bucket")
        .agg(
            zero_if_null(F.sum("row_count")).alias("row_count"),
            total_or_zero(F.sum("amount")).alias("amount"),
        )
    )


def balance_breaks(transactions_df: DataFrame) -> DataFrame:
    """Return ledger entries whose balance differs from the account's previous balance plus their amount.

    Failed and incomplete rows are excluded, and entries are deduplicated by keeping the latest ``landed_at``.
    """
    sort_keys = ["transaction_date", "transaction_id"]
    complete_df = drop_missing(
        transactions_df,
        "product_id",
        *sort_keys,
        "transaction_amount",
        "closing_balance",
    )
    latest_entry = max_struct(
        "landed_at",
        cents("transaction_amount").alias("amount"),
        cents("closing_balance").alias("balance"),
    )
    entries_df = (
        complete_df.filter(~folded("status").eqNullSafe(FAILED))
        .groupBy("product_id", *sort_keys)
        .agg(latest_entry.alias("latest"))
        .select("product_id", *sort_keys, "latest.amount", "latest.balance")
    )
    account_window = SlicedWindow(
        drop_missing(transactions_df, "product_id"), ["product_id"], sort_keys
    )
    expected_cents = col("before.balance") + col("amount")
    breaks_df = account_window.add(entries_df, before=previous_row("balance")).filter(
        col("balance") != expected_cents
    )
    return breaks_df.select(
        "product_id",
        "transaction_id",
        col("transaction_date").alias("transaction_ts"),
        from_cents(col("balance")).cast(AMOUNT_TYPE).alias("closing_balance"),
        from_cents(expected_cents).cast(AMOUNT_TYPE).alias("expected_balance"),
        from_cents(col("balance") - expected_cents)
        .cast(AMOUNT_TYPE)
        .alias("difference"),
    )


def non_holder_account_activity(
    transactions_df: DataFrame, enrollments_df: DataFrame
) -> DataFrame:
    """Aggregate each customer's transactions on accounts they never held, skipping accounts with no holders."""
    key_columns = ["product_id", "customer_id"]
    holders_df = (
        drop_missing(enrollments_df, *key_columns).select(*key_columns).distinct()
    )
    valid_df = drop_missing(transactions_df, *key_columns)
    activity_df = valid_df.groupBy(*key_columns).agg(
        count("*").alias("txn_count"),
        money_sum("transaction_amount").alias("txn_amount"),
        F.max("transaction_date").alias("last_ts"),
    )
    holder_counts_df = holders_df.groupBy("product_id").agg(
        count("*").alias("holder_count")
    )
    non_holder_df = activity_df.join(holders_df, key_columns, "left_anti")
    return salted_join(
        non_holder_df,
        holder_counts_df,
        ["product_id"],
        hot=HotKeys.find(valid_df, ["product_id"]),
    )


def closed_account_activity(
    transactions_df: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Aggregate non-zero, non-failed transactions for each period in which all of an account's enrollments had ended."""
    open_periods_df = flatten_overlaps(
        dim_product.withColumn("open", lit(True)), "product_id", "open", F.max
    )
    next_start = lead("valid_from").over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )
    gaps_df = open_periods_df.select(
        "product_id", col("valid_to").alias("valid_from"), next_start.alias("valid_to")
    )
    closed_periods_df = gaps_df.filter(~col("valid_from").eqNullSafe(col("valid_to")))
    activity_df = drop_zero_amounts(transactions_df, "transaction_amount").filter(
        ~folded("status").eqNullSafe(FAILED)
    )
    closed_activity_df = point_in_time_join(
        activity_df.select(
            "product_id",
            "transaction_amount",
            whole_seconds("transaction_date").alias("moment"),
        ),
        closed_periods_df,
        "product_id",
        "moment",
        {"closed_at": "valid_from", "reopened_at": "valid_to"},
        "inner",
    )
    return closed_activity_df.groupBy("product_id", "closed_at", "reopened_at").agg(
        count("*").alias("txn_count"),
        money_sum("transaction_amount").alias("txn_amount"),
        F.max("moment").alias("last_ts"),
    )
