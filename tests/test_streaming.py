"""Tests that streaming jobs converge to the batch result regardless of arrival order or restarts."""

import random
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tellerlake import Settings
from tellerlake.catalog import run_job
from tellerlake.models.snapshots import StaleRunError
from tellerlake.sources.feeds import (
    ENROLLMENT_EXTRACTS,
    INTERACTIONS,
    TRANSACTIONS,
    Feeds,
)
from tellerlake.sources.warehouse import BRONZE, GOLD, QUARANTINE
from tellerlake.streaming.ingest import ingest_files
from tellerlake.streaming.sinks import STATE_STORE_DEFAULTS, KeyedTable
from tests.awkward import RUNS, generate_edge_case_feeds
from tests.small_bank import ENROLLMENTS, FIRST_RUN
from tests.support import (
    assert_matches_specification,
    row_multiset,
    counting_scans,
    executed_steps,
    stopping_at,
    write_feeds,
)

TABLE_BY_JOB = {
    "stream_fact_transactions": "live_fact_transactions",
    "stream_hourly_totals": "live_hourly_totals",
    "stream_customer_activity": "live_customer_activity",
    "stream_account_balances": "live_account_balances",
    "stream_contact_after_failure": "live_contacts_after_failures",
    "stream_over_limit_alerts": "over_limit_alerts",
}


def deliver_event_batches(feeds_dir, num_batches):
    """Write the event feeds in batches with randomized row order, yielding the feeds directory after each batch."""
    feeds = generate_edge_case_feeds(seed=2)
    events = {
        name: random.Random(3).sample(rows := feeds.pop(name), len(rows))
        for name in (TRANSACTIONS, INTERACTIONS)
    }
    write_feeds(feeds_dir, **feeds)
    for batch_index in range(num_batches):
        yield write_feeds(
            feeds_dir,
            **{name: rows[batch_index::num_batches] for name, rows in events.items()},
        )


@pytest.mark.parametrize("job", TABLE_BY_JOB)
def test_writes_exactly_once_despite_failures_before_and_after_commit(
    spark, tmp_path, warehouse, job
):
    settings = Settings(warehouse_dir=warehouse.root.path)
    batches = deliver_event_batches(tmp_path / "feeds", 3)
    run_job(job, spark, next(batches), settings)
    feeds_dir = next(batches)
    for after_publishing in (False, True):
        with stopping_at(TABLE_BY_JOB[job], after_publishing):
            run_job(job, spark, feeds_dir, settings)
    assert_matches_specification(
        run_job(job, spark, next(batches), settings), job, feeds_dir
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_future_dated_balances_apply_on_their_effective_date(
    spark, tmp_path, warehouse
):
    settings = Settings(warehouse_dir=warehouse.root.path)
    business_dates = [date(2024, 6, 1), date(2025, 3, 1), settings.business_date]
    for business_date, feeds_dir in zip(
        business_dates, deliver_event_batches(tmp_path / "feeds", 3)
    ):
        balances_df = run_job(
            "stream_account_balances",
            spark,
            feeds_dir,
            replace(settings, business_date=business_date),
        )
    assert_matches_specification(balances_df, "stream_account_balances", feeds_dir)
    with pytest.raises(StaleRunError):
        run_job(
            "stream_account_balances",
            spark,
            feeds_dir,
            replace(settings, business_date=business_dates[1]),
        )


def test_changing_activity_window_does_not_rescan_processed_files(
    spark, tmp_path, warehouse
):
    job = "stream_customer_activity"
    batches = deliver_event_batches(tmp_path / "feeds", 2)
    settings = Settings(warehouse_dir=warehouse.root.path)
    run_job(
        job, spark, next(batches), replace(settings, business_date=date(2024, 6, 1))
    )
    feeds_dir = next(batches)
    with stopping_at(TABLE_BY_JOB[job]):
        run_job(
            job, spark, feeds_dir, replace(settings, business_date=date(2025, 3, 1))
        )
    assert_matches_specification(
        run_job(job, spark, feeds_dir, settings), job, feeds_dir
    )

    last_batch_id = warehouse.table(GOLD, TABLE_BY_JOB[job]).latest().tags["batch_id"]
    with counting_scans(spark, feeds_dir) as scans:
        run_job(job, spark, feeds_dir, replace(settings, window_days=7))
        result_df = run_job(job, spark, feeds_dir, settings)
    assert (
        not scans
        and warehouse.table(GOLD, TABLE_BY_JOB[job]).latest().tags["batch_id"]
        == last_batch_id
    )
    assert_matches_specification(result_df, job, feeds_dir)


def test_contact_after_failure_uses_no_state_store(spark, awkward_dir, warehouse):
    run_job(
        "stream_contact_after_failure",
        spark,
        awkward_dir,
        Settings(warehouse_dir=warehouse.root.path),
    )
    checkpoint_entries = {
        path.name for path in Path(warehouse.root.path).glob("*/*/_stream/*")
    }
    assert "commits" in checkpoint_entries and "state" not in checkpoint_entries


def test_micro_batch_upserts_only_affected_matches_without_broadcast(
    spark, tmp_path, warehouse
):
    job = "stream_contact_after_failure"
    settings = Settings(warehouse_dir=warehouse.root.path)
    failed_transactions = [
        (i, i, 10, -5.0, 0.0, "2025-03-31 10:00:00", "failed", FIRST_RUN)
        for i in (1, 2)
    ]
    feeds_dir = write_feeds(tmp_path / "feeds", transaction_history=failed_transactions)
    with executed_steps(spark) as plan_nodes:
        run_job(job, spark, feeds_dir, settings)
        write_feeds(
            feeds_dir, crm_interactions=[(1, 1, "call", "2025-04-02", FIRST_RUN)]
        )
        matches = row_multiset(run_job(job, spark, feeds_dir, settings))
    assert matches == {
        (1, date(2025, 3, 31), 1, 1, date(2025, 4, 2)): 1,
        (2, date(2025, 3, 31), 1, 0, None): 1,
    }
    written_df = (
        warehouse.table(GOLD, TABLE_BY_JOB[job])
        .read()
        .select("batch_id", "customer_id")
    )
    assert row_multiset(written_df) == {(0, 1): 1, (0, 2): 1, (1, 1): 1}
    assert plan_nodes and not [
        node for node in plan_nodes if node.startswith("Broadcast")
    ]


def test_running_stream_compacts_deltas(spark, tmp_path, warehouse):
    feeds_dir = write_feeds(tmp_path / "feeds")
    sink = KeyedTable(warehouse.table(GOLD, "counts"), ["customer_id"], max_deltas=2)
    query = sink.follow(
        Feeds(spark, feeds_dir).stream(INTERACTIONS).groupBy("customer_id").count(),
        every="100 milliseconds",
    )
    try:
        for _ in deliver_event_batches(feeds_dir, 4):
            query.processAllAvailable()
            assert len(sink.table.latest().contents.folders) <= 2
            expected = row_multiset(
                Feeds(spark, feeds_dir).interactions.groupBy("customer_id").count()
            )
            assert (
                row_multiset(sink.read())
                == row_multiset(spark.table("bank_gold.counts").drop("batch_id"))
                == expected
            )
    finally:
        query.stop()


def test_stream_rejects_table_written_by_batch_job(spark, tmp_path, warehouse):
    bronze = warehouse.table(BRONZE, INTERACTIONS)
    bronze.replace(spark.range(1))
    with pytest.raises(ValueError, match="batch job"):
        ingest_files(
            str(tmp_path),
            INTERACTIONS,
            bronze,
            warehouse.table(QUARANTINE, INTERACTIONS),
        )


def test_landing_files_are_ingested_exactly_once(tmp_path, warehouse):
    bronze = warehouse.table(BRONZE, INTERACTIONS)
    quarantine = warehouse.table(QUARANTINE, INTERACTIONS)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest():
        ingest_files(
            str(landing_dir), INTERACTIONS, bronze, quarantine
        ).awaitTermination()

    ingest()
    assert bronze.read().isEmpty()
    for file_name in ("b.csv", "a.csv"):
        # The malformed record is synthetic test data.
        (landing_dir / file_name).write_text(
            "header\n1|2|call|2025-01-01\n1|2|call|2025-01-01\nbroken\n"
        )
        with stopping_at(
            f"bronze/{INTERACTIONS}", after_publishing=file_name == "a.csv"
        ):
            ingest()
        ingest()
    ingest()
    assert row_multiset(bronze.read().select("file_name")) == {
        ("a.csv",): 2,
        ("b.csv",): 2,
    }
    assert row_multiset(quarantine.read()) == {
        ("a.csv", "broken"): 1,
        ("b.csv", "broken"): 1,
    }


def test_reingesting_archive_loads_only_new_files(spark, tmp_path, warehouse):
    def make_lines(name):
        return [
            (name, TRANSACTIONS, 1, "header"),
            (name, TRANSACTIONS, 2, "1|2|3|4|5|2025-01-01 00:00:00|settled"),
        ]

    settings = Settings(warehouse_dir=warehouse.root.path)
    feeds_dir = tmp_path / "feeds"
    for lines, expected_files in [
        (make_lines("b 1%.csv"), ["b 1%.csv"]),
        ([], ["b 1%.csv"]),
        (make_lines("a"), ["a", "b 1%.csv"]),
    ]:
        loaded_df = run_job(
            "ingest_incremental",
            spark,
            write_feeds(feeds_dir, landing_lines=lines),
            settings,
        )
        assert sorted(row.file_name for row in loaded_df.collect()) == expected_files
    assert spark.table(f"bank_bronze.{TRANSACTIONS}").count() == 2


def test_partial_extract_expires_no_records_until_marked_complete(
    spark, tmp_path, warehouse
):
    def ingest_extract(rows, extract_ts, is_complete):
        feeds_dir = write_feeds(
            tmp_path / "feeds",
            is_complete,
            enrollment_extracts=[(*row, extract_ts) for row in rows],
        )
        history_df = run_job(
            "stream_enrollment_history",
            spark,
            feeds_dir,
            Settings(warehouse_dir=warehouse.root.path),
        )
        return sorted(
            row.product_id for row in history_df.filter("valid_to IS NULL").collect()
        )

    second_run = "2025-04-01 00:00:00"
    assert ingest_extract(ENROLLMENTS, FIRST_RUN, is_complete=True) == [10, 11, 12, 20]
    assert ingest_extract(ENROLLMENTS[:2], second_run, is_complete=False) == [
        10,
        11,
        12,
        20,
    ]
    assert ingest_extract(ENROLLMENTS[2:3], second_run, is_complete=True) == [
        10,
        11,
        12,
    ]
    with pytest.raises(StreamingQueryException, match="has passed"):
        ingest_extract(ENROLLMENTS[3:], second_run, is_complete=True)
    assert warehouse.table(QUARANTINE, ENROLLMENT_EXTRACTS).read().count() == 1
    assert ingest_extract(ENROLLMENTS[1:], "2025-07-01 00:00:00", is_complete=True) == [
        11,
        12,
        20,
    ]


def test_extract_below_control_total_blocks_later_extracts(spark, tmp_path, warehouse):
    rows = generate_edge_case_feeds(seed=2)[ENROLLMENT_EXTRACTS]
    first, second, third, *rest = extracts = [
        [row for row in rows if row[-1] == extract_ts] for extract_ts in RUNS
    ]
    feeds_dir = write_feeds(tmp_path / "feeds")
    settings = Settings(warehouse_dir=warehouse.root.path)

    def write_control_totals(num_extracts):
        timestamps = map(datetime.fromisoformat, RUNS[:num_extracts])
        row_counts = map(len, extracts[:num_extracts])
        totals = {"extract_ts": list(timestamps), "row_count": list(row_counts)}
        pq.write_table(
            pa.table(totals), f"{feeds_dir}/{ENROLLMENT_EXTRACTS}_totals.parquet"
        )

    def ingest_extracts(new_rows):
        return run_job(
            "stream_enrollment_history",
            spark,
            write_feeds(feeds_dir, enrollment_extracts=new_rows),
            settings,
        )

    write_control_totals(3)
    versions_df = ingest_extracts(first + second[:20] + third).select(
        "valid_from", "valid_to"
    )
    assert set(row_multiset(versions_df)) == {(datetime.fromisoformat(RUNS[0]), None)}
    with stopping_at("snapshot/snp_product_enrollments", after_publishing=True):
        ingest_extracts(second[20:])
    ingest_extracts([row for extract in rest for row in extract])
    assert warehouse.table(BRONZE, ENROLLMENT_EXTRACTS).read().count() == sum(
        map(len, rest)
    )

    write_control_totals(len(RUNS))
    history_df = run_job("stream_enrollment_history", spark, feeds_dir, settings)
    assert warehouse.table(BRONZE, ENROLLMENT_EXTRACTS).read().isEmpty()
    assert_matches_specification(history_df, "stream_enrollment_history", feeds_dir)
