"""Incremental table maintenance jobs. Jobs that start from an empty table process loads in successive batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from tellerlake.functions.dates import DayRange, day_of
from tellerlake.functions.money import whole_units
from tellerlake.incremental.backfill import build_month_end_profiles, overwrite_profiles
from tellerlake.incremental.changes import merge_state
from tellerlake.incremental.erasure import (
    PiiStore,
    erase_departed_pii,
    build_history_store,
    record_superseded_copies,
    get_retained_customers,
    with_erased_flag,
)
from tellerlake.incremental.high_water import update_lifetime_values, append_new_rows
from tellerlake.incremental.inherited import merge_legacy_history
from tellerlake.incremental.placeholders import build_inferred_members
from tellerlake.incremental.restatement import restate_daily_totals
from tellerlake.incremental.upsert import PERIOD_COLUMN, upsert_transactions
from tellerlake.models import mart
from tellerlake.models.events import activity_events, aggregate_window_activity
from tellerlake.models.snapshots import (
    CUSTOMER_ATTRIBUTES,
    MERGE_NO,
    SNP_CUSTOMER,
    STATE,
    StoredHistory,
    with_extract_ts,
)
from tellerlake.models.star import StarSchema
from tellerlake.operators.repair import repair_history
from tellerlake.operators.rows import union_with_labels
from tellerlake.session import run_concurrently
from tellerlake.settings import DEFAULTS, Settings
from tellerlake.sources.feeds import CUSTOMER_EXTRACTS, LEGACY_HISTORY, Feeds
from tellerlake.sources.warehouse import (
    AUDIT,
    BRONZE,
    GOLD,
    QUARANTINE,
    SILVER,
    SNAPSHOT,
    Warehouse,
)


def high_water_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load interactions by high-water mark in three passes: prior quarters, the remainder, and a no-op replay."""
    interactions = Feeds(spark, data_dir).interactions
    target = Warehouse(spark, settings.warehouse_dir).table(SILVER, "interaction_log")
    for source in (
        interactions.filter(_landed_before(_quarter_start(settings))),
        interactions,
        interactions,
    ):
        append_new_rows(target, source, "landed_at")
    return target.read()


def fact_transactions_upsert(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert loads from prior quarters, then the current quarter, keeping one row per transaction."""
    warehouse = Warehouse(spark, settings.warehouse_dir)
    target, quarantine = (
        warehouse.table(layer, "current_transactions") for layer in (SILVER, QUARANTINE)
    )
    for batch in _split_load_groups(Feeds(spark, data_dir).transactions, settings):
        upsert_transactions(target, quarantine, batch)
    return target.read().drop(PERIOD_COLUMN)


def late_arrival_restatement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write daily totals from prior quarters' loads, then restate the dates affected by this quarter's loads."""
    warehouse = Warehouse(spark, settings.warehouse_dir)
    daily_totals = warehouse.table(GOLD, "daily_transaction_totals")
    for batch in _split_load_groups(Feeds(spark, data_dir).transactions, settings):
        restate_daily_totals(
            daily_totals, warehouse.table(SILVER, "daily_totals_by_load"), batch
        )
    return daily_totals.read()


def customer_activity_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the activity mart to the business date and return each customer's change.

    If the mart doesn't exist, it is first built as of the last month end from the rows landed by then.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, settings.warehouse_dir)
    table = warehouse.table(GOLD, "customer_activity")
    if not table.exists():
        month_end = settings.closed_months.last
        has_landed = day_of("landed_at") <= month_end
        initial_events = activity_events(
            feeds.transactions.filter(has_landed), feeds.interactions.filter(has_landed)
        )
        table.replace(
            aggregate_window_activity(
                initial_events, DayRange.trailing(month_end, settings.window_days)
            )
        )
    current_activity = aggregate_window_activity(
        activity_events(feeds.transactions, feeds.interactions), settings.window
    )
    return merge_state(
        table,
        warehouse.table(GOLD, "customer_activity_changes"),
        current_activity,
        "customer_id",
    )


def scd2_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge today's customer extract into the legacy SCD2 history without modifying closed versions."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, settings.warehouse_dir)
    table, quarantine = (
        warehouse.table(layer, "inherited_customers")
        for layer in (SNAPSHOT, QUARANTINE)
    )
    extract = SNP_CUSTOMER.stage(with_extract_ts(feeds.customers, settings.run_ts))
    legacy_history = feeds.read(LEGACY_HISTORY)
    return merge_legacy_history(
        table,
        quarantine,
        legacy_history,
        extract,
        SNP_CUSTOMER.tracking,
        settings.run_ts,
    )


def erase_departed_customers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    retention_days: int = 365,
) -> DataFrame:
    """Erase PII from the archive and both history tables for customers not seen in the retention period.

    This job never deletes folders written by earlier runs. Folders that may still contain erased values
    are listed in the audit table ``folders_to_purge``.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, settings.warehouse_dir)
    history = StoredHistory(warehouse, SNP_CUSTOMER)
    archives = CUSTOMER_EXTRACTS, LEGACY_HISTORY
    stores = {
        name: PiiStore(warehouse.table(BRONZE, name), feeds.read(name))
        for name in archives
    }
    stores[SNP_CUSTOMER.name] = build_history_store(history, feeds, settings.run_ts)
    all_stores = list(stores.values())
    if history.quarantine.exists():
        all_stores.append(PiiStore(history.quarantine, partition_by=MERGE_NO))

    audit = warehouse.table(AUDIT, "erased_customers")
    retention_window = DayRange.trailing(settings.business_date, retention_days)
    erase_departed_pii(
        all_stores,
        get_retained_customers(feeds, retention_window.first),
        audit,
        settings.business_date,
    )
    record_superseded_copies(all_stores, warehouse.table(AUDIT, "folders_to_purge"))
    store_dfs = {
        name: store.rows().withColumnRenamed("extract_ts", "valid_from")
        for name, store in stores.items()
    }
    return with_erased_flag(
        union_with_labels("store", store_dfs).drop(STATE), audit.read()
    )


def repair_scd2_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Repair the legacy SCD2 history and write versions that are safe for point-in-time lookups."""
    warehouse = Warehouse(spark, settings.warehouse_dir)
    table, quarantine = (
        warehouse.table(layer, "repaired_customers") for layer in (SNAPSHOT, QUARANTINE)
    )
    result = repair_history(
        Feeds(spark, data_dir).read(LEGACY_HISTORY), "customer_id", CUSTOMER_ATTRIBUTES
    )
    run_concurrently(
        spark,
        [
            lambda: quarantine.replace(result.dropped),
            lambda: table.replace(result.versions),
        ],
    )
    return table.read()


def late_arriving_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write inferred members for customers with no dimension version or with events before their first one."""
    star = StarSchema(spark, data_dir, settings)
    members = build_inferred_members(
        star.feeds.transactions, star.feeds.interactions, star.dim_customer
    )
    return star.warehouse.write_table(SILVER, "dim_customer_placeholders", members)


def customer_360_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    months: DayRange | None = None,
) -> DataFrame:
    """Backfill point-in-time profiles for the given month ends, defaulting to all closed reporting months."""
    star = StarSchema(spark, data_dir, settings)
    months = months or settings.closed_months
    events = activity_events(star.feeds.transactions, star.feeds.interactions)
    profiles = build_month_end_profiles(
        events,
        star.customer_history,
        star.enrollment_history,
        months,
        settings.window_days,
    )
    table = star.warehouse.table(GOLD, "customer_360_history")
    overwrite_profiles(table, profiles, months)
    return table.read()


def customer_360_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the mart from running lifetime totals and the activity window, without re-aggregating all history."""
    star = StarSchema(spark, data_dir, settings)
    totals = star.warehouse.table(SILVER, "customer_values")
    update_lifetime_values(totals, star.feeds.transactions)
    lifetime_value = (
        whole_units("value").cast("double").alias("total_txn_value_lifetime")
    )
    profiles = star.profiles(
        star.transaction_activity, totals.read().select("customer_id", lifetime_value)
    )
    return star.warehouse.write_table(
        GOLD, "customer_360", mart.filter_active_profiles(profiles)
    )


def _quarter_start(settings: Settings) -> date:
    business_date = settings.business_date
    return date(
        business_date.year, business_date.month - (business_date.month - 1) % 3, 1
    )


def _landed_before(cutoff_date: date) -> Column:
    return day_of("landed_at") < cutoff_date


def _split_load_groups(feed: DataFrame, settings: Settings) -> list[DataFrame]:
    is_prior_quarter = _landed_before(_quarter_start(settings))
    return [feed.filter(is_prior_quarter), feed.filter(~is_prior_quarter)]
