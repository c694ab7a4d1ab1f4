"""Transaction-level streams: the deduplicated fact table and over-limit alerts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tellerlake.functions.dates import week_start, whole_seconds
from tellerlake.functions.money import AMOUNT_TYPE, to_decimal_amount
from tellerlake.models.facts import fact_transactions
from tellerlake.models.staging import stg_transaction_history
from tellerlake.models.vocabulary import CREDIT_CARD
from tellerlake.operators.joins import (
    point_in_time_join,
    filter_by_incoming_hashes,
    filter_by_incoming_timestamps,
)
from tellerlake.operators.rows import drop_missing
from tellerlake.operators.versions import flatten_overlaps
from tellerlake.sources.feeds import FEED_LAYOUTS, TRANSACTIONS
from tellerlake.sources.tables import Table
from tellerlake.streaming.sinks import start_stream

# The fact table truncates timestamps to seconds, but deduplication needs the full-precision source timestamp.
DELIVERED_TS = "delivered_ts"
# Partition column of the fact table.
PERIOD = "period"


def append_deliveries(
    transactions: DataFrame,
    fact_table: Table,
    every: str | None = None,
    period_fn: Callable[[str], Column] = week_start,
) -> StreamingQuery:
    """Append deduplicated transactions to the fact table, however late a duplicate arrives.

    Duplicates share an event time, so each batch is checked only against the partitions and time
    range it covers. Keeping every row in streaming state would double the storage of the largest table.

    Args:
        period_fn: Maps an event-time column to its partition value.
    """
    source_cols = list(FEED_LAYOUTS[TRANSACTIONS])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        if fact_table.exists():
            existing_df = fact_table.read().withColumnRenamed(
                DELIVERED_TS, "transaction_date"
            )
            incoming_df = batch_df.withColumn(PERIOD, period_fn("transaction_date"))
            pruned_df = filter_by_incoming_timestamps(
                existing_df, incoming_df, "transaction_date", PERIOD
            ).select(*source_cols)
            new_df = new_df.subtract(
                filter_by_incoming_hashes(pruned_df, batch_df, source_cols)
            )
        extra_cols = ["status", DELIVERED_TS]
        staged_df = stg_transaction_history(
            new_df.withColumn(DELIVERED_TS, col("transaction_date")), keep=extra_cols
        )
        fact_df = fact_transactions(staged_df, keep=extra_cols).withColumn(
            PERIOD, period_fn(DELIVERED_TS)
        )
        fact_table.append(fact_df, PERIOD, batch_id=batch_id)

    return start_stream(
        transactions.select(*source_cols), fact_table, write_batch, every=every
    )


def card_limits(enrollment_history: DataFrame) -> DataFrame:
    """Return each credit card's maximum limit over time, as non-overlapping versions."""
    cards_df = drop_missing(enrollment_history, "credit_limit").filter(
        col("product_type") == CREDIT_CARD.upper()
    )
    return flatten_overlaps(cards_df, "product_id", "credit_limit", F.max)


def over_limit_debits(transactions: DataFrame, limits: DataFrame) -> DataFrame:
    """Return debits that left the amount owed above the ``card_limits`` in effect at transaction time."""
    debits_df = transactions.filter(col("transaction_amount") < 0).select(
        "transaction_id",
        "customer_id",
        "product_id",
        whole_seconds("transaction_date").alias("transaction_ts"),
        (-col("closing_balance")).alias("owed"),
    )
    joined_df = point_in_time_join(
        debits_df,
        limits,
        "product_id",
        "transaction_ts",
        {"credit_limit": "credit_limit"},
        "inner",
    )
    owed = to_decimal_amount("owed")
    limit = to_decimal_amount("credit_limit")
    return joined_df.filter(col("owed") > col("credit_limit")).withColumns(
        {
            "owed": owed,
            "credit_limit": limit,
            "excess": (owed - limit).cast(AMOUNT_TYPE),
        }
    )


def raise_alerts(
    transactions: DataFrame, limits: Table, alerts: Table, every: str | None = None
) -> StreamingQuery:
    """Append an alert for every over-limit debit. Each micro-batch reads the latest committed limits."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts.append(over_limit_debits(batch_df, limits.read()), batch_id=batch_id)

    return start_stream(transactions, alerts, write_batch, every=every)
