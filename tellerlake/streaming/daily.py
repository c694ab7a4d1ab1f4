"""Live tables over both event streams, kept through stored totals per customer and day.

A micro-batch appends its own totals and recomputes only the keys that it touches. So there is no
streaming state to grow, and when the activity window moves, the totals answer instead of the feeds.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_sub,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tellerlake.functions.aggregates import activity_flag, conditional_sum, zero_if_null
from tellerlake.functions.dates import DayRange, day_of, month_start
from tellerlake.functions.money import (
    money_sum,
    is_nonzero_amount,
    total_or_zero,
    whole_units,
)
from tellerlake.functions.text import folded
from tellerlake.models.vocabulary import FAILED
from tellerlake.operators.rows import drop_missing, union_all
from tellerlake.sources.tables import Table, distinct_periods
from tellerlake.streaming.sinks import KeyedTable, is_batch_committed, start_stream


def follow_customer_activity(
    transactions: DataFrame,
    interactions: DataFrame,
    window: DayRange,
    daily: Table,
    customers: KeyedTable,
    every: str | None = None,
) -> StreamingQuery:
    """Keep one row of window measures and exact lifetime value per customer; see ``as_mart_columns``."""
    label = f"{window.first}..{window.last}"
    progress = customers.table.latest().tags
    if progress.get("window", label) != label:
        # Totals that a stopped batch left ahead of the customers are added when that batch comes again.
        recent = daily.read().filter(
            _month_partition_filter(window) & (col("batch_id") <= progress["batch_id"])
        )
        values = customers.read().select("customer_id", "lifetime_value")
        moved = _sum_metrics(
            _customer_metrics(recent, window).drop("lifetime_value"), values
        )
        customers.replace(moved, progress["batch_id"], window=label)

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("customer_id", "day").agg(
            count_if(is_nonzero_amount("transaction_amount")).alias("movements"),
            money_sum("transaction_amount").alias("amount"),
            count_if("is_contact").alias("contacts"),
        )
        changes = _customer_metrics(
            _append_batch_totals(daily, totals, batch_id), window
        )
        if customers.table.exists():
            changes = _sum_metrics(changes, customers.read(changes))
        customers.upsert(changes, batch_id, window=label)

    return start_stream(
        _union_events(transactions, interactions), customers.table, write, every=every
    )


def as_mart_columns(customers: DataFrame) -> DataFrame:
    """The mart's activity and value columns, from the rows that ``follow_customer_activity`` keeps."""
    return customers.select(
        "customer_id",
        activity_flag("txn_count_90d", "interactions_90d").alias("is_active90"),
        "txn_count_90d",
        col("txn_amount_90d").cast("double"),
        "last_transaction_date",
        "interactions_90d",
        "last_interaction_date",
        whole_units("lifetime_value").cast("double").alias("total_txn_value_lifetime"),
    )


def stream_contacts_after_failures(
    transactions: DataFrame,
    interactions: DataFrame,
    daily: Table,
    matches: KeyedTable,
    follow_up_days: int = 2,
    every: str | None = None,
) -> StreamingQuery:
    """Keep, per customer and day with a failed transaction, their contacts on that day and the next ones."""
    failures = transactions.filter(folded("status") == FAILED)
    days_served = explode(
        array(*(date_sub("day", back) for back in range(follow_up_days + 1)))
    )
    margin = timedelta(days=follow_up_days)

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("customer_id", "day").agg(
            count_if(~col("is_contact")).alias("failures"),
            count_if("is_contact").alias("contacts"),
        )
        added = _append_batch_totals(daily, totals, batch_id)
        nearby = [
            DayRange(day - margin, day + margin)
            for day in distinct_periods(added, "day")
        ]
        stored = daily.read().filter(
            col("month").isin(
                list({month for days in nearby for month in days.months()})
            )
        )
        # The stored totals include the batch's own, so they tell which keys it touches. A join to those keys
        # would be planned by the size of their compressed files, and broadcast a whole backlog.
        recomputed = (
            stored.withColumn("failure_date", days_served)
            .groupBy("customer_id", "failure_date")
            .agg(
                conditional_sum("failures", col("day") == col("failure_date")).alias(
                    "failed_count"
                ),
                F.sum("contacts").alias("contacts"),
                F.min(when(col("contacts") > 0, col("day"))).alias(
                    "first_contact_date"
                ),
                bool_or(col("batch_id") == batch_id).alias("touched"),
            )
        )
        matches.upsert(
            recomputed.filter(col("touched") & (col("failed_count") > 0)).drop(
                "touched"
            ),
            batch_id,
        )

    return start_stream(
        drop_missing(_union_events(failures, interactions), "day"),
        matches.table,
        write,
        every=every,
    )


def _union_events(transactions: DataFrame, interactions: DataFrame) -> DataFrame:
    payments = transactions.select(
        "customer_id",
        day_of("transaction_date").alias("day"),
        lit(False).alias("is_contact"),
        "transaction_amount",
    )
    contacts = interactions.select(
        "customer_id",
        col("interaction_date").alias("day"),
        lit(True).alias("is_contact"),
    )
    return drop_missing(union_all([payments, contacts]), "customer_id")


def _append_batch_totals(daily: Table, totals: DataFrame, batch_id: int) -> DataFrame:
    """Append a batch's totals unless an earlier attempt did, and return them as written."""
    labels = {"batch_id": lit(batch_id).cast("bigint"), "month": month_start("day")}
    written = daily.stage(totals.withColumns(labels), "month")
    if not is_batch_committed(daily, batch_id):
        daily.publish(daily.latest().contents + written, batch_id=batch_id)
    return daily.scan(written)


def _month_partition_filter(days: DayRange) -> Column:
    return col("month").between(days.first.replace(day=1), days.last)


def _customer_metrics(totals: DataFrame, window: DayRange) -> DataFrame:
    in_window = window.contains("day")
    return totals.groupBy("customer_id").agg(
        conditional_sum("movements", in_window).alias("txn_count_90d"),
        total_or_zero(conditional_sum("amount", in_window)).alias("txn_amount_90d"),
        F.max(when(in_window & (col("movements") > 0), col("day"))).alias(
            "last_transaction_date"
        ),
        conditional_sum("contacts", in_window).alias("interactions_90d"),
        F.max(when(in_window & (col("contacts") > 0), col("day"))).alias(
            "last_interaction_date"
        ),
        total_or_zero(F.sum("amount")).alias("lifetime_value"),
    )


def _sum_metrics(*measures: DataFrame) -> DataFrame:
    return (
        union_all(measures)
        .groupBy("customer_id")
        .agg(
            zero_if_null(F.sum("txn_count_90d")).alias("txn_count_90d"),
            total_or_zero(F.sum("txn_amount_90d")).alias("txn_amount_90d"),
            F.max("last_transaction_date").alias("last_transaction_date"),
            zero_if_null(F.sum("interactions_90d")).alias("interactions_90d"),
            F.max("last_interaction_date").alias("last_interaction_date"),
            total_or_zero(F.sum("lifetime_value")).alias("lifetime_value"),
        )
    )
