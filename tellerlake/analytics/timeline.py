"""Each customer's latest events across all feeds, as one document for downstream apps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
)

from tellerlake.functions.dates import day_of
from tellerlake.functions.text import folded
from tellerlake.operators.rows import drop_missing, union_all


def build_timeline_documents(
    transactions: DataFrame,
    interactions: DataFrame,
    enrollments: DataFrame,
    as_of: date,
    max_events: int = 20,
) -> DataFrame:
    """Return one row per customer with an ``events`` array of their latest ``max_events`` events, newest first.

    Spark pushes the ``row_number`` limit below the shuffle, so each input task emits at most
    ``max_events`` events per customer, even for hot keys.
    """

    def select_events(
        feed: DataFrame,
        kind: str,
        id_col: str,
        ts_col: str,
        amount: Column,
        detail_col: str,
    ) -> DataFrame:
        return drop_missing(feed.filter(day_of(ts_col) <= as_of), "customer_id").select(
            "customer_id",
            lit(kind).alias("kind"),
            col(id_col).alias("record_id"),
            col(ts_col).cast("timestamp_ntz").alias("event_ts"),
            amount.cast("double").alias("amount"),
            folded(detail_col).alias("detail"),
        )

    all_events = union_all(
        [
            select_events(
                transactions,
                "transaction",
                "transaction_id",
                "transaction_date",
                col("transaction_amount"),
                "status",
            ),
            select_events(
                interactions,
                "interaction",
                "interaction_id",
                "interaction_date",
                lit(None),
                "interaction_type",
            ),
            select_events(
                enrollments,
                "enrollment",
                "product_id",
                "enrollment_date",
                col("limit_amount"),
                "product_type",
            ),
        ]
    )
    recency_window = Window.partitionBy("customer_id").orderBy(
        desc("event_ts"), "kind", "record_id", "amount", "detail"
    )
    latest_events = all_events.withColumn(
        "position", row_number().over(recency_window)
    ).filter(col("position") <= max_events)
    event = struct("position", "kind", "record_id", "event_ts", "amount", "detail")
    return latest_events.groupBy("customer_id").agg(
        sort_array(collect_list(event)).alias("events")
    )
