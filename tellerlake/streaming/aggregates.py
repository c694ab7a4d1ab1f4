"""Aggregations that are independent of arrival order and work on both batch and streaming DataFrames."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from tellerlake.functions.dates import day_of, hour_start
from tellerlake.functions.money import credit, debit, money_sum
from tellerlake.functions.text import folded
from tellerlake.models.events import filter_balance_rows, latest_entry
from tellerlake.models.vocabulary import FAILED
from tellerlake.operators.rows import drop_missing


def hourly_totals(transactions: DataFrame) -> DataFrame:
    """Aggregate total and failed counts, and non-failed credit and debit amounts, by event-time hour."""
    is_failed = col("failed")
    non_failed_amount = when(~is_failed, col("transaction_amount"))
    return (
        drop_missing(transactions, "transaction_date")
        .withColumn("failed", folded("status").eqNullSafe(FAILED))
        .groupBy(hour_start("transaction_date").alias("hour_start"))
        .agg(
            count("*").alias("txn_count"),
            count_if(is_failed).alias("failed_count"),
            money_sum(credit(non_failed_amount)).alias("credit_amount"),
            money_sum(debit(non_failed_amount)).alias("debit_amount"),
        )
    )


def latest_entries(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return each account's latest ledger entry up to ``as_of``, plus its latest entry for each later day.

    Future-dated entries are retained, with their date in ``held_until``. This lets the stream resume
    with a later ``as_of`` while ``get_current_balances`` still returns correct results.
    """
    day = day_of("transaction_date")
    latest_df = (
        filter_balance_rows(transactions)
        .groupBy("product_id", when(day > as_of, day).alias("held_until"))
        .agg(latest_entry().alias("latest"))
    )
    return latest_df.select("product_id", "held_until", "latest.*")
