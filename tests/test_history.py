"""Tests for SCD Type 2 operators against a row-by-row reference implementation, and for stored history invariants."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import explode, lit

from tellerlake import Settings
from tellerlake.catalog import run_job
from tellerlake.models.snapshots import (
    CUSTOMER_ATTRIBUTES,
    SNP_CUSTOMER,
    SNP_PRODUCT_ENROLLMENTS,
    StaleRunError,
    StoredHistory,
)
from tellerlake.operators.repair import overlapping_versions, repair_history
from tellerlake.operators.scd2 import Scd2Config, scd2_apply_runs, scd2_merge
from tellerlake.sources.feeds import (
    CUSTOMERS,
    ENROLLMENTS,
    FEED_LAYOUTS,
    LEGACY_HISTORY,
    Feeds,
    as_ddl,
)
from tellerlake.sources.folders import materialize
from tests import small_bank
from tests.support import row_multiset, make_df, stopping_at, write_feeds

RUNS = [datetime(2024, month, 1) for month in range(1, 8)]
EXTRACT_SCHEMA = "key int, checked string, unchecked int, extract_ts timestamp_ntz"


def random_extracts():
    """Generate seeded random extract rows for each run, leaving the fifth run's extract empty."""
    rng = random.Random(5)
    return [
        (key, rng.choice(["a", "a", "b", None]), rng.choice([1, 1, 2]), run_ts)
        for run_ts in RUNS[:4] + RUNS[5:]
        for key in [None, *range(80)]
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]


def reference_scd2_merge(rows, close_deleted):
    closed_versions, open_versions = [], {}
    for run_ts in RUNS:
        values_by_key = {}
        for key, checked, unchecked, extract_ts in rows:
            if extract_ts == run_ts and key is not None:
                values_by_key.setdefault(key, set()).add((checked, unchecked))
        if close_deleted:
            closed_versions += [
                (*open_versions.pop(key), run_ts)
                for key in list(open_versions)
                if key not in values_by_key
            ]
        for key, (checked, unchecked) in (
            (key, *values) for key, values in values_by_key.items() if len(values) == 1
        ):
            if key in open_versions and open_versions[key][1] != checked:
                closed_versions.append((*open_versions.pop(key), run_ts))
            open_versions.setdefault(key, (key, checked, unchecked, run_ts))
    return Counter(
        [*closed_versions, *((*version, None) for version in open_versions.values())]
    )


def make_extract_df(spark, rows):
    return make_df(
        spark, EXTRACT_SCHEMA, [(*row[:3], row[3].isoformat()) for row in rows]
    )


def advanced(spark, open_versions_df, rows, config, runs):
    runs_df = make_df(
        spark, "extract_ts timestamp_ntz", [(run_ts.isoformat(),) for run_ts in runs]
    )
    return scd2_apply_runs(
        open_versions_df,
        make_extract_df(spark, [row for row in rows if row[3] in runs]),
        config,
        runs_df,
    )


@pytest.fixture(params=[False, True], ids=["keep_absent", "close_absent"])
def tracking(request):
    return Scd2Config(
        "key",
        ("key", "checked", "unchecked"),
        ("checked",),
        close_deleted=request.param,
    )


def test_multiple_runs_in_one_pass_match_reference(spark, tracking):
    rows = random_extracts()
    assert row_multiset(
        advanced(spark, None, rows, tracking, RUNS)
    ) == reference_scd2_merge(rows, tracking.close_deleted)


def test_incremental_runs_on_open_versions_match_reference(spark, tracking):
    rows = random_extracts()
    initial_df = advanced(spark, None, rows, tracking, RUNS[:2])
    incremental_df = advanced(
        spark, initial_df.filter("valid_to IS NULL"), rows, tracking, RUNS[2:]
    )
    assert row_multiset(initial_df.filter("valid_to IS NOT NULL")) + row_multiset(
        incremental_df
    ) == reference_scd2_merge(rows, tracking.close_deleted)


def test_sequential_merges_match_reference(spark, tracking):
    rows = random_extracts()
    history_df = spark.createDataFrame(
        [], tracking.history_schema(make_extract_df(spark, rows).schema)
    )
    for run_ts in RUNS:
        extract_df = make_extract_df(spark, [row for row in rows if row[3] == run_ts])
        history_df = materialize(
            scd2_merge(history_df, extract_df, tracking, run_ts).drop("action")
        )
    assert row_multiset(history_df) == reference_scd2_merge(
        rows, tracking.close_deleted
    )
    assert set(
        row_multiset(
            scd2_merge(history_df, extract_df, tracking, RUNS[-1]).select("action")
        )
    ) == {("kept",)}


def make_card_extract(spark, **limits):
    rows = [
        (int(name.removeprefix("card")), 1, "Credit Card", "2023-01-01", limit)
        for name, limit in limits.items()
    ]
    return make_df(spark, as_ddl(FEED_LAYOUTS[ENROLLMENTS]), rows)


@pytest.fixture
def cards(spark, warehouse):
    history = StoredHistory(warehouse, SNP_PRODUCT_ENROLLMENTS)
    history.catch_up(None, make_card_extract(spark, card1=100, card2=200), RUNS[1])
    return history


def test_rejects_stale_run(spark, cards):
    with pytest.raises(StaleRunError, match="already at"):
        cards.catch_up(None, make_card_extract(spark, card1=100), RUNS[0])


def test_replay_is_idempotent_and_requires_same_extract(spark, cards):
    before = cards.table.latest()
    cards.catch_up(None, make_card_extract(spark, card1=100, card2=200), RUNS[1])
    with pytest.raises(StaleRunError, match="different file"):
        cards.catch_up(None, make_card_extract(spark, card1=100), RUNS[1])
    assert cards.table.latest() == before


def test_crashed_run_leaves_history_readable_and_can_be_retried(spark, cards):
    before = row_multiset(cards.read())
    with stopping_at("snapshot/snp_product_enrollments"):
        cards.catch_up(None, make_card_extract(spark, card1=150), RUNS[2])
    assert row_multiset(cards.read()) == before
    cards.catch_up(None, make_card_extract(spark, card1=150), RUNS[2])
    assert row_multiset(cards.read().select("credit_limit", "valid_to")) == Counter(
        [(100, RUNS[2]), (200, RUNS[2]), (150, None)]
    )


def test_closed_versions_are_never_rewritten(spark, cards):
    cards.catch_up(None, make_card_extract(spark), RUNS[2])
    (closed_folder,) = cards.table.latest().contents.folders
    cards.catch_up(None, make_card_extract(spark, card1=100), RUNS[3])
    assert [
        name
        for name in cards.table.latest().contents.folders
        if name.endswith("closed")
    ] == [closed_folder]
    assert cards.read().count() == 3


def test_handles_large_number_of_runs(spark, tmp_path):
    hourly_runs = [
        datetime(2024, 1, 1) + timedelta(hours=hour) for hour in range(10_001)
    ]
    stable_row, intermittent_row = small_bank.ENROLLMENTS[:2]
    enrollment_extracts = [(*stable_row, str(run_ts)) for run_ts in hourly_runs] + [
        (*intermittent_row, str(run_ts)) for run_ts in hourly_runs[::2]
    ]
    customer_extracts = [
        (*small_bank.CUSTOMERS[0], str(run_ts)) for run_ts in hourly_runs
    ]
    tables = {
        "enrollment_extracts": enrollment_extracts,
        "product_enrollments": [stable_row],
        "customer_extracts": customer_extracts,
    }
    feeds_dir = write_feeds(tmp_path, **tables)
    end_timestamps = [*hourly_runs[1::2], Settings().run_ts]
    enrollments_df = run_job("snp_product_enrollments", spark, feeds_dir)
    assert row_multiset(
        enrollments_df.select("product_id", "valid_from", "valid_to")
    ) == Counter(
        [
            (10, hourly_runs[0], None),
            *((11, start, end) for start, end in zip(hourly_runs[::2], end_timestamps)),
        ]
    )
    assert row_multiset(
        run_job("snp_customer", spark, feeds_dir).select("valid_from", "valid_to")
    ) == {(hourly_runs[0], None): 1}
    assert (
        run_job("publish_checked", spark, feeds_dir).filter("published").count()
        == 10_002
    )


def test_rejects_late_arriving_archived_extract(spark, cards):
    def make_archive_df(*runs):
        timestamps = lit([run_ts.isoformat() for run_ts in runs]).cast(
            "array<timestamp_ntz>"
        )
        return make_card_extract(spark, card1=100, card2=200).withColumn(
            "extract_ts", explode(timestamps)
        )

    cards.catch_up(
        make_archive_df(RUNS[1], RUNS[3]), make_card_extract(spark, card1=100), RUNS[4]
    )
    before = cards.table.latest()
    with pytest.raises(StaleRunError, match=str(RUNS[2])):
        cards.catch_up(
            make_archive_df(*RUNS[1:5]), make_card_extract(spark, card1=100), RUNS[5]
        )
    assert cards.table.latest() == before


def test_dimensions_and_marts_use_stored_history(spark, tmp_path, warehouse):
    day1_settings = Settings(warehouse_dir=warehouse.root.path)
    day2_settings = Settings(
        datetime(2025, 9, 23, 23), date(2025, 9, 23), warehouse_dir=warehouse.root.path
    )
    day1_dir = write_feeds(tmp_path / "first", **small_bank.CLEAN_FEEDS)
    renamed_customer = (1, "Anita", *small_bank.CUSTOMERS[0][2:])
    changes = {
        "customer_raw": [renamed_customer],
        "product_enrollments": small_bank.ENROLLMENTS[1:],
    }
    day2_dir = write_feeds(tmp_path / "second", **{**small_bank.CLEAN_FEEDS, **changes})

    run_job("customer_360", spark, day1_dir, day1_settings)
    customers_df = run_job("dim_customer", spark, day2_dir, day2_settings).select(
        "first_name", "is_current"
    )
    assert row_multiset(customers_df) == Counter(
        [("Ana", False), ("Anita", True), ("Ben", True)]
    )
    products_df = run_job("dim_product", spark, day2_dir, day2_settings).select(
        "product_id", "is_current"
    )
    assert row_multiset(products_df) == Counter(
        [(10, False), (11, True), (12, True), (20, True)]
    )
    assert row_multiset(
        run_job("customer_360", spark, day2_dir, day2_settings).select("first_name")
    ) == {("Anita",): 1, ("Ben",): 1}
    with pytest.raises(StaleRunError):
        run_job("dim_customer", spark, day1_dir, day1_settings)


def test_null_and_conflicting_ids_are_quarantined(spark, warehouse):
    # The customers are synthetic.
    customers = [(1, "Ana"), (1, " Ana "), (2, "Ben"), (2, "Benny"), (None, "Cy")]
    extract_df = make_df(
        spark,
        as_ddl(FEED_LAYOUTS[CUSTOMERS]),
        [(*row, *[None] * 5, "2020-01-01") for row in customers],
    )
    history = StoredHistory(warehouse, SNP_CUSTOMER)
    history.catch_up(None, extract_df, RUNS[0])
    assert row_multiset(
        history.read().select("customer_id", "first_name", "signup_date")
    ) == {(1, "Ana", date(2020, 1, 1)): 1}
    assert row_multiset(history.quarantine.read().select("customer_id", "reason")) == {
        (2, "conflicting_rows"): 2,
        (None, "null_key"): 1,
    }


def test_repair_reconciles_row_counts_and_is_idempotent(spark, awkward_dir):
    legacy_df = Feeds(spark, awkward_dir).read(LEGACY_HISTORY)
    repaired_df, dropped_df = map(
        materialize, repair_history(legacy_df, "customer_id", CUSTOMER_ATTRIBUTES)
    )
    assert (
        sum(row.source_versions for row in repaired_df.collect())
        + sum(row.copies for row in dropped_df.collect())
        == legacy_df.count()
    )
    assert {row.reason for row in dropped_df.collect()} == {
        "same_start",
        "empty_interval",
    }
    assert overlapping_versions(repaired_df, "customer_id").isEmpty()
    rerun_df = repair_history(repaired_df, "customer_id", CUSTOMER_ATTRIBUTES).versions
    assert row_multiset(rerun_df.drop("source_versions")) == row_multiset(
        repaired_df.drop("source_versions")
    )
