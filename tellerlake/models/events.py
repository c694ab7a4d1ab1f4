"""Business rules for customer activity events and account balances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tellerlake.functions.aggregates import max_struct
from tellerlake.functions.dates import DayRange, day_of
from tellerlake.functions.money import money_sum
from tellerlake.operators.rows import drop_missing, drop_zero_amounts, union_all


def movements(transactions: DataFrame) -> DataFrame:
    """Return ``customer_id``, ``day`` and ``amount`` for every customer's non-zero transactions, of any status."""
    nonzero_transactions = drop_zero_amounts(
        drop_missing(transactions, "customer_id"), "transaction_amount"
    )
    return nonzero_transactions.select(
        "customer_id",
        day_of("transaction_date").alias("day"),
        col("transaction_amount").alias("amount"),
    )


def activity_events(transactions: DataFrame, interactions: DataFrame) -> DataFrame:
    """Union non-zero transactions with interactions of any type.

    Interactions have a null ``amount``, and undated events have a null ``day``.
    """
    interaction_events = drop_missing(interactions, "customer_id").select(
        "customer_id", col("interaction_date").alias("day")
    )
    return union_all([movements(transactions), interaction_events])


def is_contact() -> Column:
    """Return whether an activity event is an interaction."""
    return col("amount").isNull()


def aggregate_window_activity(events: DataFrame, window: DayRange) -> DataFrame:
    """Compute event counts, net amount and last activity date for each customer active in the window."""
    return (
        events.filter(window.contains("day"))
        .groupBy("customer_id")
        .agg(
            count("amount").alias("txn_count_90d"),
            money_sum("amount").alias("txn_amount_90d"),
            count_if(is_contact()).alias("interactions_90d"),
            F.max("day").alias("last_activity_date"),
        )
    )


def filter_balance_rows(transactions: DataFrame) -> DataFrame:
    """Return the ledger rows that have an account, date and closing balance, regardless of status."""
    return drop_missing(
        transactions, "product_id", "transaction_date", "closing_balance"
    )


def latest_entry() -> Column:
    """Aggregate to the latest ledger row by event time, so late-arriving data can't override a newer event."""
    return max_struct(
        "transaction_date", "transaction_id", "landed_at", "closing_balance"
    )
