"""Settlement lag metrics for pending transactions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit, struct, when

from tellerlake.functions.dates import day_of, start_of_day, whole_seconds
from tellerlake.functions.money import to_decimal_amount
from tellerlake.functions.text import folded
from tellerlake.models.vocabulary import PENDING, SETTLED
from tellerlake.operators.joins import filter_by_incoming_hashes
from tellerlake.operators.rows import drop_missing

_TRANSACTION_KEY_COLUMNS = ["transaction_id", "transaction_ts"]


def compute_settlement_lags(transactions: DataFrame, as_of: date) -> DataFrame:
    """Return the first pending record, first settled record and lag of each transaction that was ever pending.

    The lag is the number of days between the two loads, or up to ``as_of`` if still unsettled. Most
    transactions are never pending, so records are pre-filtered to pending keys before aggregating.
    """
    records = drop_missing(
        transactions, "transaction_id", "transaction_date"
    ).withColumns(
        {
            "transaction_ts": whole_seconds("transaction_date"),
            "status": folded("status"),
        }
    )
    status = col("status")
    pending = records.filter(status == PENDING)
    candidates = filter_by_incoming_hashes(
        records.filter(status.isin(PENDING, SETTLED)), pending, _TRANSACTION_KEY_COLUMNS
    )
    first_records = candidates.groupBy(*_TRANSACTION_KEY_COLUMNS).agg(
        *(_first_delivery(name).alias(name) for name in (PENDING, SETTLED))
    )
    lag_days = datediff(
        coalesce(day_of("settled.landed_at"), lit(as_of)), day_of("pending.landed_at")
    )
    return drop_missing(first_records, "pending").select(
        *_TRANSACTION_KEY_COLUMNS,
        "pending.customer_id",
        "pending.product_id",
        col("pending.landed_at").alias("pending_at"),
        to_decimal_amount("pending.transaction_amount").alias("pending_amount"),
        col("settled.landed_at").alias("settled_at"),
        to_decimal_amount("settled.transaction_amount").alias("settled_amount"),
        col("settled").isNotNull().alias("is_settled"),
        greatest(lag_days, lit(0)).alias("lag_days"),
    )


def _first_delivery(status: str) -> Column:
    """Aggregate to the earliest-loaded record with the given status, breaking ties by the largest field values."""
    load_priority = (start_of_day("transaction_date") - col("landed_at")).alias(
        "earliness"
    )
    record = struct(
        load_priority, "transaction_amount", "customer_id", "product_id", "landed_at"
    )
    return F.max(when(col("status") == status, record))
