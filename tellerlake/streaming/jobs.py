"""Streaming jobs that process all available input and return the updated table. Reruns read only new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tellerlake.analytics.accounts import get_current_balances
from tellerlake.models.snapshots import (
    SNP_PRODUCT_ENROLLMENTS,
    StaleRunError,
    StoredHistory,
)
from tellerlake.models.star import StarSchema
from tellerlake.settings import DEFAULTS, Settings
from tellerlake.sources.delimited import landed_files, write_landing_files
from tellerlake.sources.feeds import (
    ENROLLMENT_EXTRACTS,
    INTERACTIONS,
    LANDING_LINES,
    TRANSACTIONS,
    Feeds,
)
from tellerlake.sources.folders import Folder, materialize
from tellerlake.sources.warehouse import BRONZE, GOLD, QUARANTINE, SILVER, Warehouse
from tellerlake.streaming import aggregates, daily, ledger
from tellerlake.streaming.extracts import ExtractBuffer
from tellerlake.streaming.ingest import ingest_files
from tellerlake.streaming.sinks import KeyedTable


def ingest_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Land the archive's new transaction files and append each to bronze once: backlog first, then the latest file."""
    lines_df = (
        Feeds(spark, data_dir).read(LANDING_LINES).filter(col("feed") == TRANSACTIONS)
    )
    warehouse = Warehouse(spark, settings.warehouse_dir)
    landing_dir = warehouse.path("landing", TRANSACTIONS)
    Folder(spark, landing_dir).make()
    bronze, quarantine = (
        warehouse.table(layer, TRANSACTIONS) for layer in (BRONZE, QUARANTINE)
    )
    new_files_df = materialize(
        lines_df.select("file_name").subtract(landed_files(spark, landing_dir))
    )
    is_latest_file = col("file_name") == new_files_df.agg(F.max("file_name")).first()[0]
    for file_filter in (~is_latest_file, is_latest_file):
        write_landing_files(
            lines_df.join(new_files_df.filter(file_filter), "file_name", "left_semi"),
            landing_dir,
        )
        ingest_files(landing_dir, TRANSACTIONS, bronze, quarantine).awaitTermination()
    return bronze.read()


def stream_fact_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Stream transactions into the fact table, deduplicating redelivered records."""
    fact_table = Warehouse(spark, settings.warehouse_dir).table(
        SILVER, "live_fact_transactions"
    )
    ledger.append_deliveries(
        Feeds(spark, data_dir).stream(TRANSACTIONS), fact_table
    ).awaitTermination()
    return fact_table.read().drop(ledger.DELIVERED_TS, ledger.PERIOD)


def stream_hourly_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain hourly volumes and failure counts by event time, updating them as late data arrives."""
    totals = KeyedTable(
        Warehouse(spark, settings.warehouse_dir).table(GOLD, "live_hourly_totals"),
        ["hour_start"],
    )
    totals.follow(
        aggregates.hourly_totals(Feeds(spark, data_dir).stream(TRANSACTIONS))
    ).awaitTermination()
    return totals.read()


def stream_customer_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the mart's activity and value columns from the transaction and interaction streams.

    The business date and window length can change between runs without reprocessing any input.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, settings.warehouse_dir)
    daily_table = warehouse.table(SILVER, "daily_customer_activity")
    customer_table = KeyedTable(
        warehouse.table(GOLD, "live_customer_activity"), ["customer_id"]
    )
    streams = feeds.stream(TRANSACTIONS), feeds.stream(INTERACTIONS)
    daily.follow_customer_activity(
        *streams, settings.window, daily_table, customer_table
    ).awaitTermination()
    return daily.as_mart_columns(customer_table.read())


def stream_account_balances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain each account's balance, handling late, duplicate and future-dated records.

    Raises:
        StaleRunError: The business date is earlier than the last one processed. Earlier balances are not retained.
    """
    table = Warehouse(spark, settings.warehouse_dir).table(
        GOLD, "live_account_balances"
    )
    as_of = settings.business_date
    if (
        last_business_date := table.latest().tags.get("business_date", "")
    ) > as_of.isoformat():
        raise StaleRunError(
            f"the balances are already as of {last_business_date}, after {as_of}"
        )
    entries_table = KeyedTable(table, ["product_id", "held_until"])
    latest_df = aggregates.latest_entries(
        Feeds(spark, data_dir).stream(TRANSACTIONS), as_of
    )
    entries_table.follow(latest_df, business_date=as_of.isoformat()).awaitTermination()
    return get_current_balances(entries_table.read(), as_of)


def stream_contact_after_failure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match failed transactions to follow-up contacts to find customers still awaiting support."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, settings.warehouse_dir)
    daily_table = warehouse.table(SILVER, "daily_failures_and_contacts")
    matches = KeyedTable(
        warehouse.table(GOLD, "live_contacts_after_failures"),
        ["customer_id", "failure_date"],
    )
    streams = feeds.stream(TRANSACTIONS), feeds.stream(INTERACTIONS)
    daily.stream_contacts_after_failures(
        *streams, daily_table, matches
    ).awaitTermination()
    return matches.read()


def stream_over_limit_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Emit an alert for each debit that leaves a card over the credit limit in effect at transaction time."""
    star = StarSchema(spark, data_dir, settings)
    limits = star.warehouse.table(SILVER, "card_limits")
    alerts = star.warehouse.table(GOLD, "over_limit_alerts")
    limits.replace(ledger.card_limits(star.enrollment_history))
    ledger.raise_alerts(
        star.feeds.stream(TRANSACTIONS), limits, alerts
    ).awaitTermination()
    return alerts.read()


def stream_enrollment_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge each complete extract into the enrollment history.

    See ``Feeds.control_totals`` for how a producer marks an extract as complete.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, settings.warehouse_dir)
    buffer = ExtractBuffer(
        StoredHistory(warehouse, SNP_PRODUCT_ENROLLMENTS),
        waiting=warehouse.table(BRONZE, ENROLLMENT_EXTRACTS),
        too_late=warehouse.table(QUARANTINE, ENROLLMENT_EXTRACTS),
        control_totals=lambda: feeds.control_totals(ENROLLMENT_EXTRACTS),
    )
    buffer.follow(feeds.stream(ENROLLMENT_EXTRACTS)).awaitTermination()
    # A control total arriving after an extract's last file does not trigger a micro-batch, so merge explicitly.
    buffer.merge_sealed()
    return buffer.history.read()
