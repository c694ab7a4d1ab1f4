"""Restate daily transaction totals to account for late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff

from tellerlake.functions.aggregates import conditional_sum
from tellerlake.functions.dates import day_of
from tellerlake.functions.money import money_sum, total_or_zero
from tellerlake.operators.rows import drop_missing
from tellerlake.sources.folders import materialize
from tellerlake.sources.tables import Table

# A row is on time if it lands no later than the day after its event date.
GRACE_DAYS = 1


def restate_daily_totals(
    daily_totals: Table, contributions: Table, batch: DataFrame
) -> None:
    """Apply a batch of complete loads to the daily totals, restating only the affected dates.

    ``contributions`` stores partial aggregates per load and event date, so old transactions are never
    rescanned. Replays are idempotent because a load replaces its own aggregates. Both tables grow
    with the number of days rather than the number of transactions.
    """
    batch_totals = materialize(
        drop_missing(batch, "transaction_date")
        .groupBy("landed_at", day_of("transaction_date").alias("event_date"))
        .agg(
            count("*").alias("row_count"),
            money_sum("transaction_amount").alias("amount"),
        )
    )
    contributions.replace(_upsert_rows(contributions, batch_totals, "landed_at"))
    affected_contributions = contributions.read().join(
        batch_totals, "event_date", "left_semi"
    )
    daily_totals.replace(
        _upsert_rows(
            daily_totals, _compute_daily_totals(affected_contributions), "event_date"
        )
    )


def _upsert_rows(table: Table, updates: DataFrame, key: str) -> DataFrame:
    return (
        updates.unionByName(table.read().join(updates, key, "left_anti"))
        if table.exists()
        else updates
    )


def _compute_daily_totals(contributions: DataFrame) -> DataFrame:
    delay_days = datediff(day_of("landed_at"), "event_date")
    is_late = delay_days > GRACE_DAYS
    return contributions.groupBy("event_date").agg(
        conditional_sum("row_count", ~is_late).alias("on_time_count"),
        total_or_zero(conditional_sum("amount", ~is_late)).alias("on_time_amount"),
        conditional_sum("row_count", is_late).alias("late_count"),
        total_or_zero(conditional_sum("amount", is_late)).alias("late_amount"),
        total_or_zero(F.sum("amount")).alias("restated_amount"),
        F.max(delay_days).alias("max_delay_days"),
    )
