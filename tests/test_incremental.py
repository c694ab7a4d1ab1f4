"""Incremental loads produce the same table regardless of batching, ordering, replays or interruptions."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tellerlake import Settings
from tellerlake.functions.dates import DayRange
from tellerlake.incremental import jobs
from tellerlake.incremental.high_water import update_lifetime_values, append_new_rows
from tellerlake.incremental.restatement import restate_daily_totals
from tellerlake.incremental.upsert import PERIOD_COLUMN, upsert_transactions
from tellerlake.models.jobs import snp_customer
from tellerlake.models.snapshots import StaleRunError
from tellerlake.sources.feeds import Feeds
from tellerlake.sources.warehouse import AUDIT, GOLD, QUARANTINE, SILVER
from tests.small_bank import CUSTOMERS, FEEDS, FIRST_RUN, LOAD_TS
from tests.support import (
    assert_matches_specification,
    row_multiset,
    stopping_at,
    write_feeds,
)


@pytest.fixture
def settings(warehouse):
    return Settings(warehouse_dir=warehouse.root.path)


@pytest.fixture
def transactions(spark, awkward_dir):
    return Feeds(spark, awkward_dir).transactions


@pytest.fixture
def jumbled_loads(transactions):
    """Return overlapping, out-of-order batches of complete loads, starting with the latest."""
    month = F.month("landed_at")
    return [
        transactions.filter(month >= 8),
        transactions.filter(month <= 6),
        transactions.filter(month.between(6, 8)),
    ]


def test_upsert_handles_out_of_order_batches(
    warehouse, awkward_dir, transactions, jumbled_loads
):
    target = warehouse.table(SILVER, "current")
    quarantine = warehouse.table(QUARANTINE, "current")
    with stopping_at("silver/current"):
        upsert_transactions(target, quarantine, jumbled_loads[0])
    for batch_df in jumbled_loads:
        upsert_transactions(target, quarantine, batch_df)
    assert_matches_specification(
        target.read().drop(PERIOD_COLUMN), "fact_transactions_upsert", awkward_dir
    )
    assert row_multiset(quarantine.read()) == row_multiset(
        transactions.filter("transaction_id IS NULL OR transaction_date IS NULL")
    )


def test_upsert_rewrites_only_partitions_with_updates(warehouse, transactions):
    target = warehouse.table(SILVER, "current")
    quarantine = warehouse.table(QUARANTINE, "current")
    upsert_transactions(target, quarantine, transactions)
    files_before = set(target.read().inputFiles())

    updates_df = transactions.filter(
        "to_date(transaction_date) = '2025-06-25'"
    ).withColumn("status", lit("written off"))
    inserts_df = transactions.filter(
        "to_date(transaction_date) = '2024-02-29'"
    ).withColumn("transaction_id", lit(10**12))
    upsert_transactions(target, quarantine, updates_df.unionByName(inserts_df))
    files_after = set(target.read().inputFiles())
    assert {Path(file).parent.name for file in files_after - files_before} == {
        "period=2024-02-26",
        "period=2025-06-23",
    }
    assert {Path(file).parent.name for file in files_before - files_after} == {
        "period=2025-06-23"
    }


def test_restatement_handles_out_of_order_batches(
    warehouse, awkward_dir, jumbled_loads
):
    daily = warehouse.table(GOLD, "daily")
    contributions = warehouse.table(SILVER, "by_load")
    with stopping_at("gold/daily"):
        restate_daily_totals(daily, contributions, jumbled_loads[0])
    for batch_df in jumbled_loads:
        restate_daily_totals(daily, contributions, batch_df)
    assert_matches_specification(daily.read(), "late_arrival_restatement", awkward_dir)


def test_interrupted_append_writes_rows_exactly_once(warehouse, transactions):
    target = warehouse.table(SILVER, "log")
    append_new_rows(
        target, transactions.filter("landed_at < '2025-07-01'"), "landed_at"
    )
    (initial_folder,) = target.latest().contents.folders
    for after_publishing in (False, True):
        with stopping_at("silver/log", after_publishing):
            append_new_rows(target, transactions, "landed_at")
    append_new_rows(target, transactions, "landed_at")
    assert row_multiset(target.read().drop("load_no")) == row_multiset(transactions)
    assert initial_folder in target.latest().contents.folders


def test_incremental_mart_matches_full_refresh(
    spark, warehouse, awkward_dir, settings, transactions
):
    for cutoff in ("2025-07-01", "2025-09-01", "2025-09-01"):
        update_lifetime_values(
            warehouse.table(SILVER, "customer_values"),
            transactions.filter(col("landed_at") < cutoff),
        )
    assert_matches_specification(
        jobs.customer_360_incremental(spark, awkward_dir, settings),
        "customer_360",
        awkward_dir,
    )


def test_lifetime_value_includes_all_files_of_a_load(spark, tmp_path, settings):
    feeds_dir = write_feeds(tmp_path / "feeds", **FEEDS)

    def compute_lifetime_value():
        mart_df = jobs.customer_360_incremental(spark, feeds_dir, settings)
        return mart_df.filter("customer_id = 1").first().total_txn_value_lifetime

    assert compute_lifetime_value() == 91
    for file_number, load_ts in enumerate(
        [LOAD_TS, "2025-09-22 22:30:00", LOAD_TS], start=1
    ):
        payment = (
            200 + file_number,
            1,
            10,
            1000.0,
            0.0,
            "2025-09-20 10:00:00",
            "settled",
            load_ts,
        )
        write_feeds(feeds_dir, transaction_history=[payment])
        assert compute_lifetime_value() == 91 + 1000 * file_number


def test_activity_merge_is_idempotent(spark, warehouse, awkward_dir, settings):
    table = warehouse.table(GOLD, "customer_activity")
    change_feed = warehouse.table(GOLD, "customer_activity_changes")
    with stopping_at("customer_activity_changes", after_publishing=True):
        jobs.customer_activity_merge(spark, awkward_dir, settings)
    changes_df = jobs.customer_activity_merge(spark, awkward_dir, settings)
    assert row_multiset(change_feed.read().drop("table_version")) == row_multiset(
        changes_df.filter("change <> 'unchanged'")
    )
    assert row_multiset(table.read()) == row_multiset(
        changes_df.filter("change <> 'delete'").drop("change")
    )

    versions_before = table.latest(), change_feed.latest()
    assert set(
        row_multiset(
            jobs.customer_activity_merge(spark, awkward_dir, settings).select("change")
        )
    ) == {("unchanged",)}
    assert (table.latest(), change_feed.latest()) == versions_before


def test_scd2_merge_is_idempotent(spark, awkward_dir, settings):
    merged_df, rerun_df = (
        jobs.scd2_merge(spark, awkward_dir, settings) for _ in range(2)
    )
    assert row_multiset(rerun_df) == row_multiset(
        merged_df.withColumn("action", lit("kept"))
    )


def test_scd2_merge_rejects_stale_runs_and_does_not_rewrite_closed_rows(
    spark, tmp_path, awkward_dir, settings
):
    closed_row_files = {
        file
        for file in jobs.scd2_merge(spark, awkward_dir, settings).inputFiles()
        if "is_final=true" in file
    }
    updated_feeds_dir = write_feeds(
        tmp_path / "feeds", customer_raw=[(1, "Anita", *CUSTOMERS[0][2:])]
    )
    for run_ts in (datetime(2025, 9, 1), settings.run_ts):
        with pytest.raises(StaleRunError):
            jobs.scd2_merge(spark, updated_feeds_dir, replace(settings, run_ts=run_ts))
    next_run_df = jobs.scd2_merge(
        spark, updated_feeds_dir, replace(settings, run_ts=datetime(2025, 9, 23))
    )
    assert closed_row_files and closed_row_files <= set(next_run_df.inputFiles())
    assert set(
        row_multiset(next_run_df.filter("action <> 'kept'").select("customer_id"))
    ) == {(1,)}


def test_interrupted_erasure_resumes_and_removes_all_pii_copies(
    spark, tmp_path, warehouse, settings
):
    # The departed customer is synthetic test data.
    departed_customer = (
        9,
        "Zeferino",
        "Quux",
        "zq@example.com",
        "09170000009",
        "male",
        "1950-05-05",
        "2019-01-01",
    )
    archives = {
        "customer_extracts": [(*departed_customer, FIRST_RUN)],
        "legacy_customer_history": [(*departed_customer, FIRST_RUN, None)] * 2,
    }
    feeds_dir = write_feeds(write_feeds(tmp_path / "feeds", **FEEDS), **archives)
    with stopping_at("snapshot/snp_customer"):
        jobs.erase_departed_customers(spark, feeds_dir, settings)
    result_df = jobs.erase_departed_customers(spark, feeds_dir, settings)
    assert row_multiset(
        result_df.filter("erased").select(
            "store", "customer_id", "email", "signup_date"
        )
    ) == {
        (store, 9, None, date(2019, 1, 1)): count
        for store, count in [
            ("customer_extracts", 1),
            ("legacy_customer_history", 2),
            ("snp_customer", 1),
        ]
    }
    assert row_multiset(warehouse.table(AUDIT, "erased_customers").read()) == {
        (9, settings.business_date, 1): 1
    }
    all_files_df = spark.read.schema("first_name string").parquet(
        warehouse.root.path, recursiveFileLookup=True
    )
    assert {"Ana", "Zeferino"} & {name for (name,) in all_files_df.collect()} == {"Ana"}
    assert set(
        jobs.erase_departed_customers(spark, feeds_dir, settings).inputFiles()
    ) >= {file for file in result_df.inputFiles() if "interim" not in file}


def test_erasure_after_snapshot_records_folders_to_purge(
    spark, tmp_path, warehouse, settings
):
    feeds_dir = write_feeds(
        tmp_path / "feeds", **{**FEEDS, "customer_raw": CUSTOMERS[:3]}
    )
    snp_customer(spark, feeds_dir, settings)
    result_df = jobs.erase_departed_customers(
        spark, feeds_dir, settings, retention_days=90
    )
    assert set(row_multiset(result_df.filter("erased").select("customer_id"))) == {(4,)}
    assert row_multiset(
        snp_customer(spark, feeds_dir, settings)
        .filter("last_name IS NULL")
        .select("customer_id")
    ) == {(4,): 1}
    (folder,), *_ = (
        warehouse.table(AUDIT, "folders_to_purge")
        .read()
        .filter("contains(folder, 'snapshot')")
        .collect()
    )
    assert Path(folder).is_dir()


def test_backfill_overwrites_only_the_requested_month_end(
    spark, tmp_path, awkward_dir, settings
):
    march = DayRange(date(2025, 3, 1), date(2025, 3, 31))
    full_df = jobs.customer_360_backfill(spark, awkward_dir, settings)
    assert row_multiset(
        jobs.customer_360_backfill(spark, awkward_dir, settings, march)
    ) == row_multiset(full_df)
    next_run_settings = replace(settings, run_ts=datetime(2025, 9, 23))
    without_march_df = jobs.customer_360_backfill(
        spark, write_feeds(tmp_path / "empty"), next_run_settings, march
    )
    assert (
        row_multiset(without_march_df)
        == row_multiset(full_df.filter("as_of <> '2025-03-31'"))
        != row_multiset(full_df)
    )


def test_shorter_window_preserves_lifetime_values(spark, awkward_dir):
    quarter_rows, week_rows = (
        row_multiset(
            jobs.customer_360_backfill(
                spark, awkward_dir, replace(Settings(), window_days=days)
            ).select("as_of", "customer_id", "lifetime_value")
        )
        for days in (90, 7)
    )
    assert week_rows and week_rows < quarter_rows
