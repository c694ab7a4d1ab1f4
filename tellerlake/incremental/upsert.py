"""Upsert transactions, keeping one row per transaction as duplicates and corrections arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tellerlake.functions.aggregates import max_struct
from tellerlake.functions.dates import week_start, whole_seconds
from tellerlake.models.staging import transaction_key
from tellerlake.operators.joins import (
    filter_by_incoming_hashes,
    filter_by_incoming_timestamps,
)
from tellerlake.operators.skew import salted_join
from tellerlake.session import run_concurrently
from tellerlake.sources.tables import Table, distinct_periods

# Deduplication compares these columns in order and keeps the greatest record for each transaction.
PRECEDENCE_COLUMNS = (
    "landed_at",
    "status",
    "transaction_amount",
    "closing_balance",
    "customer_id",
    "product_id",
)

# Partition column of the target table.
PERIOD_COLUMN = "period"

_TRANSACTION_KEY_COLUMNS = ["transaction_id", "transaction_ts"]


def upsert_transactions(
    target: Table,
    quarantine: Table,
    batch: DataFrame,
    partition_fn: Callable[[str], Column] = week_start,
) -> None:
    """Upsert a batch of complete loads into the target, quarantining rows with a null ID or timestamp.

    The record kept for each key doesn't depend on processing order, so loads can safely be batched,
    reordered and replayed.

    Args:
        partition_fn: Maps the event time column to a partition value. All records of a transaction
            share the same event time, so only the partitions in ``batch`` are scanned, and only
            those that contain one of its keys are rewritten.
    """
    has_key = col("transaction_id").isNotNull() & col("transaction_date").isNotNull()
    updates = batch.filter(has_key).select(
        "transaction_id",
        whole_seconds("transaction_date").alias("transaction_ts"),
        col("landed_at").alias("first_landed_at"),
        *PRECEDENCE_COLUMNS,
    )
    run_concurrently(
        batch.sparkSession,
        [
            lambda: _merge_deliveries(target, updates, partition_fn("transaction_ts")),
            lambda: _set_aside(quarantine, batch.filter(~has_key)),
        ],
    )


def _merge_deliveries(
    target: Table, updates: DataFrame, partition_expr: Column
) -> None:
    matched_partitions = []
    if target.exists():
        # Late rows span many old partitions, but most have new keys and can be appended without a rewrite.
        candidates = filter_by_incoming_timestamps(
            target.read(),
            updates.withColumn(PERIOD_COLUMN, partition_expr),
            "transaction_ts",
            PERIOD_COLUMN,
        )
        matched_partitions = distinct_periods(
            filter_by_incoming_hashes(candidates, updates, _TRANSACTION_KEY_COLUMNS),
            PERIOD_COLUMN,
        )
        existing_rows = target.read().filter(
            col(PERIOD_COLUMN).isin(matched_partitions)
        )
        updates = updates.unionByName(existing_rows.select(*updates.columns))
    target.replace_partitions(
        _deduplicate_deliveries(updates).withColumn(PERIOD_COLUMN, partition_expr),
        PERIOD_COLUMN,
        matched_partitions,
    )


def _deduplicate_deliveries(df: DataFrame) -> DataFrame:
    deduplicated = df.groupBy(*_TRANSACTION_KEY_COLUMNS).agg(
        max_struct(*PRECEDENCE_COLUMNS).alias("winner"),
        F.min("first_landed_at").alias("first_landed_at"),
    )
    return deduplicated.select(
        transaction_key("transaction_ts"),
        "transaction_id",
        "transaction_ts",
        "winner.customer_id",
        "winner.product_id",
        "winner.transaction_amount",
        "winner.closing_balance",
        "winner.status",
        "first_landed_at",
        "winner.landed_at",
    )


def _set_aside(quarantine: Table, invalid_rows: DataFrame) -> None:
    """Append invalid rows to the quarantine table, skipping loads that it already contains."""
    if quarantine.exists():
        quarantined_loads = quarantine.read().select("landed_at").distinct()
        invalid_rows = salted_join(
            invalid_rows, quarantined_loads, ["landed_at"], "left_anti"
        )
    quarantine.append(invalid_rows)
