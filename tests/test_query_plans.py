"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from tellerlake import Settings
from tellerlake.analytics.timeline import build_timeline_documents
from tellerlake.catalog import run_job
from tellerlake.models.star import StarSchema
from tests.support import counting_scans, get_physical_plan, session_settings


@pytest.fixture
def star(spark, sample_dir):
    return StarSchema(spark, sample_dir, Settings())


def count_shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", get_physical_plan(df), re.MULTILINE))


def test_transaction_fact_requires_no_shuffle(star):
    assert count_shuffles(star.fact_transactions) == 0


def test_eight_run_history_requires_one_shuffle(star):
    assert (
        count_shuffles(star.customer_history)
        == count_shuffles(star.enrollment_history)
        == 1
    )


def test_mart_scans_transactions_once_with_column_pruning(star):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*transaction_amount.*)>",
        get_physical_plan(star.profiles()),
    )
    assert (
        read_schema
        == "customer_id:bigint,transaction_amount:double,transaction_date:timestamp_ntz"
    )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("activity_windows", "GreaterThanOrEqual(transaction_date,2024-09-23T00:00)"),
        (
            "transaction_activity",
            "GreaterThanOrEqual(transaction_date,2025-06-25T00:00)",
        ),
        (
            "check_no_future_dates",
            "GreaterThanOrEqual(transaction_date,2025-09-23T00:00)",
        ),
        ("rows_after_high_water", "GreaterThan(landed_at,2025-08-31T22:00)"),
    ],
)
def test_date_filters_are_pushed_down(spark, sample_dir, job, pushed):
    assert pushed in get_physical_plan(run_job(job, spark, sample_dir))


def test_timeline_limit_is_applied_before_shuffle(star):
    feeds = star.feeds
    documents_df = build_timeline_documents(
        feeds.transactions,
        feeds.interactions,
        feeds.enrollments,
        star.settings.business_date,
    )
    assert "row_number(), 20, Partial" in get_physical_plan(documents_df)
    assert count_shuffles(documents_df) == 1


def test_profile_scans_each_column_once_and_aggregates_it_separately(
    spark, awkward_dir
):
    plan = get_physical_plan(run_job("feed_column_profile", spark, awkward_dir))
    assert set(re.findall(r"Keys \[(\d+)\]", plan)) == {"1"}
    assert [
        read_schema.count(":")
        for read_schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == [1] * 26


def test_landing_lines_are_read_without_a_shuffle(spark, sample_dir):
    assert count_shuffles(run_job("read_delimited", spark, sample_dir)) == 0


@pytest.mark.parametrize(
    ("job", "path_part", "most"),
    [
        ("warehouse_refresh", "transaction", 4),
        ("warehouse_refresh", "crm_interactions.parquet", 2),
        ("snp_customer", "customer_extracts", 3),
        ("snp_product_enrollments", "enrollment_extracts", 3),
        ("transactions_with_versions", "transaction_history", 2),
        ("transaction_anomaly_scores", "transaction_history", 3),
        ("load_bronze", "landing_lines", 3),
    ],
)
def test_large_input_scan_count_is_within_limit(
    spark, sample_dir, job, path_part, most
):
    with counting_scans(spark, path_part) as scans:
        run_job(job, spark, sample_dir).write.format("noop").mode("append").save()
    assert 0 < len(scans) <= most, scans


@pytest.mark.parametrize("job", ["check_relationships", "late_arriving_customers"])
def test_integrity_checks_against_large_dimension_do_not_shuffle_events(
    spark, sample_dir, job
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        plan = get_physical_plan(run_job(job, spark, sample_dir))
    assert not re.search(r"Exchange\nInput \[\d+\]: \[[^\]]*(record_id|moment)", plan)
