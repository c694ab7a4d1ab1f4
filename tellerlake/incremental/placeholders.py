"""Build inferred (placeholder) dimension members for late-arriving customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tellerlake.functions.dates import start_of_day, whole_seconds
from tellerlake.operators.rows import drop_missing
from tellerlake.sources.folders import materialize


def build_inferred_members(
    transactions: DataFrame, interactions: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Return an inferred member for each customer with events before any dimension version, covering just those events.

    ``kind`` is ``early`` if a real version follows, and ``unknown`` otherwise. Affected customers are
    identified from their earliest event and materialized. The result is usually small enough for Spark
    to broadcast, so the events are counted without being shuffled.
    """
    transaction_events = drop_missing(
        transactions, "customer_id", "transaction_date"
    ).select(
        "customer_id",
        whole_seconds("transaction_date").alias("moment"),
        lit(True).alias("is_transaction"),
    )
    interaction_events = drop_missing(
        interactions, "customer_id", "interaction_date"
    ).select(
        "customer_id",
        start_of_day("interaction_date").alias("moment"),
        lit(False).alias("is_transaction"),
    )
    first_versions = dim_customer.groupBy("customer_id").agg(
        F.min("valid_from").alias("known_since")
    )
    events = transaction_events.unionByName(interaction_events)
    known_since = col("known_since")
    is_uncovered = known_since.isNull() | (col("moment") < known_since)
    first_events = events.groupBy("customer_id").agg(F.min("moment").alias("moment"))
    late_customers = materialize(
        first_events.join(first_versions, "customer_id", "left")
        .filter(is_uncovered)
        .drop("moment")
    )
    return (
        events.join(late_customers, "customer_id")
        .filter(is_uncovered)
        .groupBy("customer_id")
        .agg(
            when(F.min(known_since).isNull(), "unknown")
            .otherwise("early")
            .alias("kind"),
            count_if("is_transaction").alias("uncovered_transactions"),
            count_if(~col("is_transaction")).alias("uncovered_interactions"),
            F.min("moment").alias("valid_from"),
            F.min(known_since).alias("valid_to"),
        )
    )
