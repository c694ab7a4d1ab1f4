"""End-to-end refresh tests on a hand-computed dataset: results, resuming, model selection and strict mode."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tellerlake import Settings
from tellerlake.models.facts import fact_transactions, with_month
from tellerlake.models.jobs import dim_customer
from tellerlake.models.snapshots import StaleRunError
from tellerlake.models.staging import STAGING_MODELS, stg_transaction_history
from tellerlake.plans import jobs
from tellerlake.plans.refresh import FailedTestsError, Refresh, SelectionError
from tellerlake.plans.schedule import run_once
from tellerlake.quality.rules import (
    NOT_NULL,
    UNIQUE,
    TableRule,
    accepted_values,
    declare_checks,
    foreign_key,
    run_checks,
)
from tellerlake.quality.suites import STRICT_SUITE, WAREHOUSE_SUITE
from tellerlake.sources.feeds import Feeds
from tellerlake.sources.warehouse import AUDIT, GOLD, SILVER, SNAPSHOT
from tests.small_bank import (
    CLEAN_FEEDS,
    CUSTOMERS,
    ENROLLMENTS,
    FEEDS,
    FIRST_RUN,
    LOAD_TS,
    TRANSACTIONS,
)
from tests.support import (
    row_multiset,
    counting_scans,
    executed_steps,
    make_df,
    get_physical_plan,
    stopping_at,
    write_feeds,
)


@pytest.fixture
def today(warehouse):
    return Settings(warehouse_dir=warehouse.root.path)


@pytest.fixture
def tomorrow(today):
    return replace(
        today, run_ts=datetime(2025, 9, 23, 23), business_date=date(2025, 9, 23)
    )


def versions(warehouse):
    tables = (
        (layer, name)
        for layer in (SNAPSHOT, SILVER, GOLD, AUDIT)
        for name in (warehouse.root / layer).names()
    )
    return {
        name: warehouse.table(layer, name).latest().number for layer, name in tables
    }


def changed_since(warehouse, baseline):
    return {
        name
        for name, version in versions(warehouse).items()
        if version != baseline.get(name, 0)
    }


def test_refresh_builds_expected_mart_and_reports_failed_checks(
    spark, tmp_path, warehouse, today
):
    jobs.warehouse_refresh(spark, write_feeds(tmp_path / "feeds", **FEEDS), today)
    mart_rows = (
        warehouse.table(GOLD, "customer_360").read().orderBy("customer_id").collect()
    )
    assert [(row.customer_id, row.mobile, *row[9:]) for row in mart_rows] == [
        (
            1,
            "09170000001",
            date(2025, 9, 22),
            None,
            2,
            80.25,
            91.0,
            3,
            "credit card, savings",
            50000,
        ),
        (2, "09170000002", None, date(2025, 7, 1), 0, 0.0, 45.0, 1, "savings", 0),
        (5, None, None, date(2025, 9, 22), 0, 0.0, 0.0, 0, None, 0),
    ]
    report_rows = warehouse.table(AUDIT, "test_report").read().collect()
    assert len(report_rows) == len(WAREHOUSE_SUITE)
    assert {
        f"{row.model}.{row.column_name} {row.test}"
        for row in report_rows
        if not row.passed
    } == {
        "stg_customer.gender accepted_values",
        "stg_customer.mobile mobile_format",
        "stg_crm_interactions.interaction_type accepted_values",
        "dim_interactions.interaction_type accepted_values",
        "fact_interactions.interaction_type accepted_values",
        "fact_transactions.transaction_date_pk not_null",
        "fact_transactions.customer_id relationships",
    }
    assert spark.table("stg_customer").count() == len(CUSTOMERS)


def test_row_counts_do_not_rescan_tested_models(spark, awkward_dir, warehouse, today):
    refresh = Refresh(warehouse, Feeds(spark, awkward_dir).with_archives(), today)
    result_df = refresh.run()
    with executed_steps(spark) as steps:
        row_counts = {row.model: row.row_count for row in result_df.collect()}
    assert row_counts == {name: refresh.relation(name).count() for name in row_counts}
    # One scan for the test results, plus one for each of the two snapshot tables, which have no tests.
    assert sum(step.startswith("FileScan") for step in steps) == 3
    assert spark.table("bank_audit.test_report").columns == [
        "model",
        "column_name",
        "test",
        "failures",
        "passed",
    ]


@pytest.mark.parametrize(
    ("rule", "ids", "failures"),
    [
        (UNIQUE, [], 0),
        (UNIQUE, [1, 1, 2, None, None], 1),
        (NOT_NULL, [1, 1, 2, None, None], 2),
        (accepted_values(1), [1, 1, 2, None, None], 1),
        (
            foreign_key("stg_product_enrollments", "customer_id"),
            [1, 1, 2, None, None],
            3,
        ),
        (TableRule("any_row", lambda df, _column, _tables: df), [1, 1, None], 3),
    ],
)
def test_row_count_includes_null_and_duplicate_ids_for_any_rule(
    spark, tmp_path, warehouse, today, rule, ids, failures
):
    feeds = Feeds(
        spark,
        write_feeds(
            tmp_path / "feeds", customer_raw=[(id_, *CUSTOMERS[0][1:]) for id_ in ids]
        ),
    )
    refresh = Refresh(
        warehouse,
        feeds.current(),
        today,
        suite=declare_checks("stg_customer", customer_id=[rule]),
    )
    assert row_multiset(refresh.run(["stg_customer"])) == {
        ("stg_customer", "staging", len(ids)): 1
    }
    assert row_multiset(refresh.report.table.read().select("failures")) == {
        (failures,): 1
    }


def test_refresh_resumes_after_interruption_and_is_idempotent(
    spark, tmp_path, warehouse, today
):
    feeds_dir = write_feeds(tmp_path / "feeds", **FEEDS)
    with stopping_at("silver/dim_product"):
        jobs.warehouse_refresh(spark, feeds_dir, today)
    assert not warehouse.table(SILVER, "dim_product").exists()

    interrupted_versions = versions(warehouse)
    row_counts = row_multiset(jobs.warehouse_refresh(spark, feeds_dir, today))
    assert changed_since(warehouse, interrupted_versions) == {
        "dim_product",
        "fact_product_enrollments",
        "customer_360",
        "test_report",
    }
    assert warehouse.table(AUDIT, "test_report").read().count() == len(WAREHOUSE_SUITE)

    completed_versions = versions(warehouse)
    assert row_multiset(jobs.warehouse_refresh(spark, feeds_dir, today)) == row_counts
    assert changed_since(warehouse, completed_versions) == set()


def test_next_day_refresh_preserves_scd2_history(
    spark, tmp_path, warehouse, today, tomorrow
):
    feeds_dir = write_feeds(tmp_path / "today", **CLEAN_FEEDS)
    jobs.warehouse_refresh(spark, feeds_dir, today)
    updated_dir = write_feeds(
        tmp_path / "tomorrow",
        **{**CLEAN_FEEDS, "customer_raw": [(1, "Anita", *CUSTOMERS[0][2:])]},
    )

    baseline = versions(warehouse)
    assert [
        row.model
        for row in jobs.warehouse_refresh(
            spark, updated_dir, tomorrow, select=["customer_360"]
        ).collect()
    ] == ["customer_360"]
    assert changed_since(warehouse, baseline) == {"customer_360", "test_report"}

    jobs.warehouse_refresh(spark, updated_dir, tomorrow)
    assert {
        row.first_name for row in warehouse.table(GOLD, "customer_360").read().collect()
    } == {"Anita", "Ben"}
    history_df = dim_customer(spark, updated_dir, tomorrow).select(
        "first_name", "is_current"
    )
    assert set(row_multiset(history_df)) == {
        ("Ana", False),
        ("Anita", True),
        ("Ben", True),
    }

    baseline = versions(warehouse)
    with pytest.raises(StaleRunError):
        jobs.warehouse_refresh(spark, feeds_dir, today)
    assert changed_since(warehouse, baseline) == set()


def test_strict_mode_keeps_last_valid_tables_until_feed_is_fixed(
    spark, tmp_path, warehouse, today, tomorrow
):
    jobs.warehouse_refresh(
        spark, write_feeds(tmp_path / "clean", **CLEAN_FEEDS), today, strict=True
    )
    baseline = versions(warehouse)

    raised_limit_feeds = {
        **CLEAN_FEEDS,
        "product_enrollments": [(*ENROLLMENTS[0][:4], 60000.0), *ENROLLMENTS[1:]],
    }
    orphans_dir = write_feeds(
        tmp_path / "orphans",
        **{**raised_limit_feeds, "transaction_history": TRANSACTIONS},
    )
    with pytest.raises(FailedTestsError) as exc_info:
        jobs.warehouse_refresh(spark, orphans_dir, tomorrow, strict=True)
    assert (exc_info.value.failed, exc_info.value.blocked) == (
        {"fact_transactions"},
        {"customer_360"},
    )
    assert baseline.keys() - changed_since(warehouse, baseline) == {
        "dim_date",
        "dim_time",
        "fact_transactions",
        "customer_360",
    }

    jobs.warehouse_refresh(
        spark,
        write_feeds(tmp_path / "mended", **raised_limit_feeds),
        tomorrow,
        strict=True,
    )
    assert (
        warehouse.table(GOLD, "customer_360")
        .read()
        .filter("customer_id = 1")
        .first()
        .total_credit_limit_current
        == 60000
    )


def test_failed_staging_check_blocks_snapshot(spark, tmp_path, warehouse, today):
    duplicates_dir = write_feeds(
        tmp_path / "feeds", **{**CLEAN_FEEDS, "customer_raw": CUSTOMERS[:2] * 2}
    )
    with pytest.raises(FailedTestsError) as exc_info:
        jobs.warehouse_refresh(
            spark,
            duplicates_dir,
            today,
            select=["stg_customer", "snp_customer", "dim_customer"],
            strict=True,
        )
    assert (exc_info.value.failed, exc_info.value.blocked) == (
        {"stg_customer"},
        {"snp_customer", "dim_customer"},
    )
    assert not warehouse.table(SNAPSHOT, "snp_customer").exists()


@pytest.mark.parametrize("tested_before", [False, True])
def test_strict_selection_is_blocked_by_failed_upstream_model(
    spark, tmp_path, warehouse, today, tested_before
):
    duplicates_dir = write_feeds(
        tmp_path / "feeds", **{**CLEAN_FEEDS, "customer_raw": CUSTOMERS[:2] * 2}
    )
    if tested_before:
        jobs.warehouse_refresh(spark, duplicates_dir, today, select=["stg_customer"])
    downstream = {"snp_customer", "dim_customer"}
    with pytest.raises(FailedTestsError) as exc_info:
        jobs.warehouse_refresh(
            spark, duplicates_dir, today, select=downstream, strict=True
        )
    assert (exc_info.value.failed, exc_info.value.blocked) == (
        {"stg_customer"},
        downstream,
    )
    assert not warehouse.table(SNAPSHOT, "snp_customer").exists()

    jobs.warehouse_refresh(
        spark,
        write_feeds(tmp_path / "mended", **CLEAN_FEEDS),
        today,
        downstream,
        strict=True,
    )
    assert spark.table("bank_silver.dim_customer").count() == 2


def test_strict_product_uniqueness_blocks_only_on_duplicate_versions(spark):
    rows = [
        ("a", "2024-01-01T00:00:00"),
        ("a", "2025-01-01T00:00:00"),
        *[("b", "2024-01-01T00:00:00")] * 2,
    ]
    checks = [
        check
        for check in STRICT_SUITE
        if check.model == "dim_product" and "unique" in check.rule.name
    ]
    dim_product_df = make_df(
        spark, "enrollment_pk string, valid_from timestamp_ntz", rows
    )
    report_df = run_checks({"dim_product": dim_product_df}, checks)
    assert row_multiset(report_df.select("test", "failures")) == {
        ("unique", 2): 1,
        ("unique_with_valid_from", 1): 1,
    }
    assert [check.rule.blocking for check in checks] == [False, True]


def test_feed_change_within_run_is_rebuilt_or_rejected(
    spark, tmp_path, warehouse, today
):
    feeds_dir = write_feeds(tmp_path / "feeds", **CLEAN_FEEDS)
    jobs.warehouse_refresh(spark, feeds_dir, today)
    baseline = versions(warehouse)
    jobs.warehouse_refresh(
        spark,
        write_feeds(
            feeds_dir, crm_interactions=[(9, 2, "call", "2025-09-01", FIRST_RUN)]
        ),
        today,
    )
    assert changed_since(warehouse, baseline) == {
        "dim_interactions",
        "fact_interactions",
        "customer_360",
        "test_report",
    }
    assert spark.table("bank_silver.dim_interactions").count() == 3

    september_df = spark.table("bank_silver.fact_transactions").filter(
        "transaction_month = '2025-09-01'"
    )
    assert (
        september_df.count() == 2
        and "PartitionFilters: [isnotnull(transaction_month"
        in get_physical_plan(september_df)
    )

    with pytest.raises(StaleRunError, match="different file"):
        jobs.warehouse_refresh(
            spark, write_feeds(feeds_dir, customer_raw=CUSTOMERS[2:3]), today
        )


def test_catalog_staging_views_match_staging_models(spark, awkward_dir, today):
    jobs.warehouse_refresh(
        spark,
        awkward_dir,
        today,
        select=[model.__name__ for model in STAGING_MODELS.values()],
    )
    session = spark.newSession()
    for feed, model in STAGING_MODELS.items():
        view_df = session.table(f"bank_staging.{model.__name__}")
        model_df = model(Feeds(spark, awkward_dir).read(feed))
        assert view_df.dtypes == model_df.dtypes and row_multiset(
            view_df
        ) == row_multiset(model_df)


def test_scheduled_runs_persist_state_between_runs(spark, tmp_path, warehouse, today):
    second_run_ts = "2025-07-01 00:00:00"
    early_payment = (
        99,
        2,
        20,
        3.5,
        3.5,
        "2025-06-30 10:00:00",
        "settled",
        second_run_ts,
    )
    tables = {
        **FEEDS,
        "customer_raw": CUSTOMERS[:1],
        "customer_extracts": [
            (*row, FIRST_RUN) for row in [(1, "Anita", *CUSTOMERS[0][2:]), CUSTOMERS[1]]
        ],
        "enrollment_extracts": [
            (*row, second_run_ts)
            for row in [*ENROLLMENTS[:2], (21, 2, "Credit Card", None, 7.0)]
        ],
        "transaction_history": [*TRANSACTIONS, early_payment],
    }
    feeds_dir = write_feeds(tmp_path / "feeds", **tables)
    expected = [
        (datetime(2025, 1, 1), 2, 2, 2, 0, 0, 0, 0, 0, 0, 0),
        (datetime(2025, 7, 1), 2, 2, 2, 3, 3, 1, 1, 3.5, 4, 7),
        (today.run_ts, 1, 3, 2, 5, 4, 9, 2, 83.75, 140, 50000),
    ]
    assert (
        sorted(
            map(tuple, jobs.scheduled_warehouse_runs(spark, feeds_dir, today).collect())
        )
        == expected
    )

    baseline = versions(warehouse)
    assert (
        sorted(
            map(tuple, jobs.scheduled_warehouse_runs(spark, feeds_dir, today).collect())
        )
        == expected
    )
    with pytest.raises(StaleRunError):
        jobs.scheduled_warehouse_runs(
            spark, feeds_dir, replace(today, run_ts=datetime(2025, 8, 1))
        )
    with pytest.raises(StaleRunError):
        jobs.scheduled_warehouse_runs(
            spark,
            write_feeds(feeds_dir, customer_extracts=[(*CUSTOMERS[0], LOAD_TS)]),
            today,
        )
    assert changed_since(warehouse, baseline) == {"published_totals"}


def test_scheduled_run_loads_transactions_incrementally(
    spark, tmp_path, warehouse, today
):
    early_payment = (99, 2, 20, 3.5, 3.5, "2024-12-31 10:00:00", "settled", FIRST_RUN)
    feeds = Feeds(
        spark, write_feeds(tmp_path / "feeds", transaction_history=[early_payment])
    )
    run_once(warehouse, datetime.fromisoformat(FIRST_RUN), {}, feeds, suite=[])
    write_feeds(
        feeds.data_dir,
        transaction_history=[*TRANSACTIONS, (*early_payment[:-1], LOAD_TS)],
    )
    run_once(warehouse, today.run_ts, {}, feeds, suite=[])

    expected = row_multiset(
        with_month(fact_transactions(stg_transaction_history(feeds.transactions)))
    )
    assert (
        row_multiset(spark.newSession().table("bank_silver.fact_transactions"))
        == expected
    )
    all_written_df = spark.read.parquet(
        warehouse.table(SILVER, "fact_transactions").folder.path
    )
    assert all_written_df.count() == expected.total() == len(TRANSACTIONS) + 2


def test_scheduled_runs_compute_checksums_in_one_scan(spark, tmp_path, today):
    early_payment = (99, 2, 20, 3.5, 3.5, "2024-12-31 10:00:00", "settled", FIRST_RUN)
    txns = [
        *TRANSACTIONS,
        early_payment,
        early_payment,
        (*[None] * 7, LOAD_TS),
        (*early_payment[:-1], None),
    ]
    feeds_dir = write_feeds(
        tmp_path / "feeds", **{**FEEDS, "transaction_history": txns}
    )
    with counting_scans(spark, "transaction_history.parquet") as scans:
        totals = (
            jobs.scheduled_warehouse_runs(spark, feeds_dir, today)
            .orderBy("run_ts")
            .collect()
        )
    assert [row.transactions for row in totals] == [2, len(TRANSACTIONS) + 3]
    assert sum("status" in columns for columns in scans) == 1


@pytest.mark.parametrize(
    ("model", "complaint"),
    [("dim_typo", "unknown"), ("fact_interactions", "dim_customer")],
)
def test_invalid_selection_fails_before_any_writes(
    spark, tmp_path, warehouse, today, model, complaint
):
    with pytest.raises(SelectionError, match=complaint):
        jobs.warehouse_refresh(
            spark, write_feeds(tmp_path / "feeds"), today, select=[model]
        )
    assert versions(warehouse) == {}


def test_interrupted_publish_keeps_last_valid_customer_file(
    spark, tmp_path, warehouse, today
):
    feeds_dir = write_feeds(
        tmp_path / "feeds",
        customer_extracts=FEEDS["customer_extracts"],
        customer_raw=CUSTOMERS[:1] * 2,
    )
    with stopping_at("customer_file_verdicts"):
        jobs.publish_checked(spark, feeds_dir, today)
    first_run_ts = datetime.fromisoformat(FIRST_RUN)
    for _ in range(2):
        validation_df = jobs.publish_checked(spark, feeds_dir, today)
        assert sorted(map(tuple, validation_df.collect())) == [
            (first_run_ts, 5, 0, 0, True, first_run_ts, 5),
            (today.run_ts, 2, 0, 1, False, first_run_ts, 5),
        ]
    published_table = warehouse.table(SILVER, "published_customers")
    assert (published_table.latest().number, published_table.read().count()) == (1, 5)
