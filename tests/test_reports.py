"""Test reports and data quality checks on small synthetic inputs against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tellerlake.catalog import run_job
from tests.small_bank import CUSTOMERS, FEEDS, LOAD_TS
from tests.support import write_feeds


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job, *columns, **tables):
        result_df = run_job(job, spark, write_feeds(tmp_path / job, **tables))
        return sorted(
            map(tuple, result_df.select(*columns or ["*"]).collect()), key=str
        )

    return run_report


def make_transaction(
    customer_id,
    product_id,
    day,
    amount=1.0,
    balance=None,
    status="settled",
    number=1,
    landed=LOAD_TS,
):
    return (
        number,
        customer_id,
        product_id,
        amount,
        balance,
        f"{day} 12:00:00",
        status,
        landed,
    )


def make_interaction(customer_id, day, channel="call"):
    return 1, customer_id, channel, day, LOAD_TS


def test_rfm_scores_count_strictly_lower_ranked_customers(report):
    txns = [
        *(
            make_transaction(1, 10, "2025-09-22", 5.0),
            make_transaction(1, 10, "2025-06-25", -5.0),
            make_transaction(1, 10, "2025-06-24", 900.0),
        ),
        *(
            make_transaction(2, 20, "2025-09-12", 10.0),
            make_transaction(2, 20, "2025-09-21", 0.0),
            make_transaction(3, 30, "2025-09-12", -70.0),
        ),
        *(
            make_transaction(4, 40, "2025-07-14", 1.0),
            make_transaction(5, 50, "2025-09-23", 1.0),
        ),
    ]
    assert report("rfm_scores", transaction_history=txns) == [
        (1, 0, 2, 10, 4, 4, 2),
        (2, 10, 1, 10, 2, 1, 2),
        (3, 10, 1, 70, 2, 1, 4),
        (4, 70, 1, 1, 1, 1, 1),
    ]


def test_activity_spells_split_only_on_gaps_over_90_days(report):
    txns = [
        make_transaction(1, 10, day)
        for day in ("2025-01-01", "2025-01-01", "2025-07-01", "2025-09-23")
    ]
    assert report(
        "activity_spells",
        transaction_history=txns,
        crm_interactions=[make_interaction(1, "2025-04-01")],
    ) == [
        (1, 1, date(2025, 1, 1), date(2025, 4, 1), 2, date(2025, 6, 30)),
        (1, 2, date(2025, 7, 1), date(2025, 7, 1), 1, None),
    ]


def test_balances_are_forward_filled_over_inactive_days_and_months(report):
    txns = [
        make_transaction(1, 10, "2025-06-21", balance=100.0),
        make_transaction(1, 10, "2025-06-27", balance=-999.0, number=2),
        make_transaction(1, 10, "2025-06-27", balance=50.0, number=3),
        make_transaction(1, 10, "2025-08-31", balance=81.0),
        make_transaction(1, 10, "2025-09-01", balance=0.0),
    ]
    assert report("monthly_account_balances", transaction_history=txns) == [
        (10, date(2025, 6, 1), 10, 50, 50, 80.0),
        (10, date(2025, 7, 1), 31, 50, 50, 50.0),
        (10, date(2025, 8, 1), 31, 81, 50, 51.0),
    ]


def test_enrollment_is_attributed_to_last_interaction_within_30_days(report):
    openings = [(10, 1, "2025-03-30"), (10, 1, "2025-08-01"), (20, 2, "2025-03-30")]
    enrollments = [
        (product_id, customer_id, "Savings", day, None)
        for product_id, customer_id, day in openings
    ]
    events = [
        ("02-28", "call"),
        ("03-01", "call"),
        ("03-20", "email"),
        ("03-20", " CHAT "),
    ]
    events += [("03-29", "letter"), ("03-31", "call")]
    interactions = [
        make_interaction(1, f"2025-{day}", channel) for day, channel in events
    ]
    assert report(
        "enrollment_attribution",
        product_enrollments=enrollments,
        crm_interactions=interactions,
    ) == [
        (10, 1, date(2025, 3, 30), 3, date(2025, 3, 20), "chat"),
        (20, 2, date(2025, 3, 30), 0, None, "none"),
    ]


def test_account_becomes_dormant_at_365_inactive_days(report):
    enrollments = [
        (product_id, product_id // 10, "Savings", "2023-09-23", None)
        for product_id in (10, 11, 20)
    ]
    enrollments.append((30, 3, "Savings", None, None))
    txns = [
        make_transaction(9, 10, "2024-09-22"),
        make_transaction(1, 10, "2025-01-01", 0.0),
    ]
    txns += [
        make_transaction(1, 11, "2024-09-23"),
        make_transaction(2, 20, "2025-09-23"),
    ]
    interactions = [make_interaction(1, "2025-06-25")]
    tables = {
        "product_enrollments": enrollments,
        "transaction_history": txns,
        "crm_interactions": interactions,
    }
    assert report("dormant_accounts", **tables) == [
        (10, 1, date(2024, 9, 22), 365, False, True),
        (20, 2, date(2023, 9, 23), 730, True, False),
    ]


def test_credit_utilization_requires_debt_and_positive_limit(report):
    limits = [(10, 100.0), (10, 200.0), (11, 100.0), (12, 0.0), (13, 50.0)]
    enrollments = [
        (product_id, 1, " credit CARD", None, limit) for product_id, limit in limits
    ] + [(14, 1, "Savings", None, 9.0)]
    balances = [
        (10, "2025-09-22", -250.0),
        (10, "2025-09-23", 0.0),
        (11, "2025-01-01", 30.0),
        (12, "2025-01-01", -5.0),
    ]
    txns = [
        make_transaction(1, product_id, day, balance=balance)
        for product_id, day, balance in balances
    ]
    columns = "product_id", "credit_limit", "owed", "utilization", "over_limit"
    assert report(
        "credit_utilization",
        *columns,
        product_enrollments=enrollments,
        transaction_history=txns,
    ) == [
        (10, 200, 250, 1.25, True),
        (11, 100, 0, 0.0, False),
        (12, 0, 5, None, None),
        (13, 50, 0, 0.0, False),
    ]


def test_joint_account_balance_is_split_without_rounding_loss(report):
    holders = [
        (10, 1),
        (10, 2),
        (10, 2),
        (10, 3),
        (11, 2),
        (11, 3),
        (12, 3),
        (12, None),
    ]
    enrollments = [(*pair, "Savings", None, None) for pair in holders]
    txns = [
        make_transaction(9, 10, "2025-01-01", balance=1.0),
        make_transaction(9, 11, "2025-01-01", balance=-0.05),
    ]
    assert report(
        "customer_net_position",
        product_enrollments=enrollments,
        transaction_history=txns,
    ) == [
        (1, 1, 1, 0, Decimal("0.34"), 0, Decimal("0.34")),
        (2, 2, 2, 0, Decimal("0.33"), Decimal("0.03"), Decimal("0.30")),
        (3, 3, 2, 1, Decimal("0.33"), Decimal("0.02"), Decimal("0.31")),
    ]


def test_settlement_lag_uses_first_load_of_each_status(report):
    records = [
        (1, "09-01", "Pending ", 5.0, "09-02"),
        (1, "09-01", "pending", 7.0, "09-02"),
        (1, "09-01", "settled", 6.0, "09-05"),
        (1, "09-01", "settled", 9.0, "09-09"),
        (2, "09-01", "pending", None, "09-20"),
        (2, "09-02", "settled", 1.0, "09-21"),
        (3, "09-01", "pending", 1.0, "09-10"),
        (3, "09-01", "settled", 1.0, "09-03"),
    ]
    txns = [
        make_transaction(
            1,
            10,
            f"2025-{day}",
            amount,
            None,
            status,
            txn_id,
            f"2025-{load_day} 22:00:00",
        )
        for txn_id, day, status, amount, load_day in records
    ]
    columns = (
        "transaction_id",
        "pending_amount",
        "settled_amount",
        "is_settled",
        "lag_days",
    )
    assert report("pending_settlement_lag", *columns, transaction_history=txns) == [
        (1, 7, 6, True, 3),
        (2, None, None, False, 2),
        (3, 1, 1, True, 0),
    ]


def test_each_funnel_stage_requires_previous_stage(report):
    signups = [
        (customer_id, *CUSTOMERS[0][1:7], "2025-03-10") for customer_id in (1, 2, 3, 4)
    ] + [(5, *CUSTOMERS[0][1:])]
    openings = [
        (10, 1, "03-10"),
        (11, 1, "03-15"),
        (20, 2, "03-13"),
        (30, 3, "03-09"),
        (30, 3, "03-20"),
    ]
    enrollments = [
        (product_id, customer_id, "Savings", f"2025-{day}", None)
        for product_id, customer_id, day in openings
    ]
    txns = [
        make_transaction(1, 10, "2025-03-15"),
        make_transaction(3, 30, "2025-04-01"),
    ]
    txns += [
        make_transaction(2, 20, "2025-03-12"),
        make_transaction(2, 20, "2025-03-14", 0.0),
    ]
    tables = {
        "customer_raw": signups,
        "product_enrollments": enrollments,
        "transaction_history": txns,
    }
    assert report("onboarding_funnel", **tables) == [
        (date(2025, 3, 1), "enrolled", 2, 0.5, 1.5),
        (date(2025, 3, 1), "expanded", 0, 0.0, None),
        (date(2025, 3, 1), "signed_up", 4, 1.0, 0.0),
        (date(2025, 3, 1), "transacted", 1, 0.25, 5.0),
    ]


def test_each_lookback_window_includes_its_first_day(report):
    amounts = {
        "2025-09-20": 0.0,
        "2025-09-16": 5.0,
        "2025-09-15": -2.0,
        "2024-09-23": 100.0,
        "2024-09-22": 1000.0,
    }
    txns = [make_transaction(1, 10, day, amount) for day, amount in amounts.items()]
    tables = {
        "transaction_history": txns,
        "crm_interactions": [make_interaction(2, "2025-06-25", None)],
    }
    columns = (
        "customer_id",
        "window_days",
        "txn_count",
        "txn_amount",
        "interaction_count",
    )
    assert set(report("activity_windows", *columns, **tables)) == {
        *((1, 7, 1, 5, 0), (1, 30, 2, 3, 0), (1, 90, 2, 3, 0), (1, 365, 3, 103, 0)),
        *((2, 90, 0, 0, 1), (2, 365, 0, 0, 1)),
    }


def test_customer_lapses_90_days_after_last_activity(report):
    tables = {
        "transaction_history": [make_transaction(1, 10, "2024-01-10")] * 2,
        "crm_interactions": [make_interaction(2, "2023-12-31")],
    }
    counts_by_day = {
        str(day): counts for day, *counts in report("daily_active_customers", **tables)
    }
    assert len(counts_by_day) == 366 + 265
    assert [
        counts_by_day[f"2024-{day}"]
        for day in ("01-01", "01-10", "01-30", "03-29", "03-30", "04-09")
    ] == [
        [0, 1, 1, 0, 0],
        [1, 2, 2, 1, 0],
        [0, 1, 2, 0, 0],
        [0, 0, 2, 0, 0],
        [0, 0, 1, 0, 1],
        [0, 0, 0, 0, 1],
    ]


def test_cohort_retention_starts_at_signup_month(report):
    signup_dates = [(1, "2025-08-05"), (1, "2025-09-01"), (2, "2025-08-31"), (3, None)]
    signups = [
        (customer_id, *CUSTOMERS[0][1:7], day) for customer_id, day in signup_dates
    ]
    txns = [
        make_transaction(1, 10, "2025-09-02"),
        make_transaction(2, 20, "2025-08-31", 0.0),
        make_transaction(3, 30, "2025-09-02"),
    ]
    tables = {
        "customer_raw": signups,
        "transaction_history": txns,
        "crm_interactions": [make_interaction(2, "2025-09-23")],
    }
    assert report("signup_cohort_retention", **tables) == [
        (date(2025, 8, 1), date(2025, 8, 1), 0, 2, 0, 0.0),
        (date(2025, 8, 1), date(2025, 9, 1), 1, 2, 1, 0.5),
    ]


def test_repeat_contact_requires_follow_up_within_7_days(report):
    events = [
        ("03-31", "call"),
        ("03-31", " CALL"),
        ("04-07", None),
        ("04-15", "chat"),
        ("04-15", "call"),
    ]
    assert report(
        "repeat_contact_rate",
        crm_interactions=[
            make_interaction(1, f"2025-{day}", channel) for day, channel in events
        ],
    ) == [
        (date(2025, 3, 1), "call", 1, 1, 1.0),
        *(
            (date(2025, 4, 1), channel, 1, 0, 0.0)
            for channel in ("call", "chat", "other")
        ),
    ]


def test_tied_values_have_same_rank_and_cumulative_share(report):
    amounts = {1: 59.5, 2: 20.0, 3: 19.5, 4: -0.5, 5: None, None: 900.0}
    txns = [
        make_transaction(customer_id, 10, "2025-01-01", amount)
        for customer_id, amount in amounts.items()
    ]
    assert report("customer_value_ranking", transaction_history=txns) == [
        (1, 60, 1, 0.6),
        (2, 20, 2, 1.0),
        (3, 20, 2, 1.0),
        (4, -1, 5, 1.0),
        (5, 0, 4, 1.0),
    ]


def test_segment_cube_includes_all_subtotals(report):
    cells = {row[:3]: row[3:] for row in report("customer_segment_cube", **FEEDS)}
    assert cells["all", "all", "all"] == (5, 3, 80.25, 136, 50000)
    assert cells["female", "all", "all"] == (2, 1, 80.25, 91, 50000)
    assert cells["other", "under_30", "0"] == (2, 1, 0, 0, 0)
    assert sum(customer_count for customer_count, *_ in cells.values()) == 5 * 2**3


def test_credit_exposure_starts_at_first_available_month_end(report):
    rows = report("credit_exposure_history", **FEEDS)
    assert sorted((as_of.year, as_of.month, *totals) for as_of, *totals in rows) == [
        (2025, month, *totals)
        for month in range(1, 9)
        for totals in (("CREDIT CARD", 2, 1, 50000, 50000), ("SAVINGS", 2, 2, 999, 999))
    ]


def test_rollup_sums_amounts_and_counts_distinct_customers(report):
    cells = {row[:2]: row[2:] for row in report("transaction_rollup", **FEEDS)}
    assert cells["2025-Q2", "all"] == cells["2025-06", "all"] == (2, 1, 10.25, 20)
    assert cells["all", "CREDIT CARD"] == (2, 1, 100.25, 20)
    assert cells["all", "SAVINGS"] == (3, 3, 57.25, 0)
    assert cells["all", "all"] == cells["2025", "all"] == (5, 3, 157.5, 20)


def test_hourly_profile_breaks_peak_ties_by_earliest_date(report):
    sunday_records = [
        (1, 7, -3.0),
        (None, 7, 1.0),
        (1, 14, 1.0),
        (2, 14, 1.0),
        (2, 21, None),
        (3, 28, 1.0),
    ]
    txns = [
        make_transaction(customer_id, 10, f"2025-09-{day:02}", amount)
        for customer_id, day, amount in sunday_records
    ]
    buckets = {
        row[:2]: row[2:]
        for row in report("hourly_transaction_profile", transaction_history=txns)
    }
    assert buckets.pop((1, 12)) == (True, 5, 2, 6, 2, date(2025, 9, 7))
    assert [totals for _, *totals in buckets.values()] == [[0, 0, 0, 0, None]] * 167


def test_attribute_changes_include_nulled_values_but_ignore_formatting(report):
    ana, ben, *_ = CUSTOMERS
    updated_customers = [
        (1, "Ana", "Lim", None, *ana[4:]),
        (*ben[:3], " BEN@example.com", "0917 000 0002", *ben[5:]),
    ]
    assert report(
        "customer_attribute_changes", **{**FEEDS, "customer_raw": updated_customers}
    ) == [
        (1, datetime(2025, 9, 22, 23), "email", "ana@example.com", None),
        (1, datetime(2025, 9, 22, 23), "last_name", "Cruz", "Lim"),
    ]


def test_lifecycle_events_track_open_change_close_and_reopen(report):
    snapshots = [(10, 100.0, 1), (10, 200.0, 2), (20, 0.0, 3)]
    extracts = [
        (product_id, 1, "Loan", None, limit, f"2025-0{month}-01 00:00:00")
        for product_id, limit, month in snapshots
    ]
    tables = {
        "enrollment_extracts": extracts,
        "product_enrollments": [(10, 1, "Loan", None, 300.0)],
    }
    rows = report(
        "enrollment_lifecycle_events",
        "product_id",
        "event_ts",
        "event",
        "old_limit",
        "new_limit",
        **tables,
    )
    assert [
        (event_ts.month, *change)
        for product_id, event_ts, *change in rows
        if product_id == 10
    ] == [
        (1, "opened", None, 100),
        (2, "limit_changed", 100, 200),
        (3, "closed", 200, None),
        (9, "reopened", None, 300),
    ]


def test_timeline_keeps_latest_20_events(report):
    tables = {
        "transaction_history": [
            make_transaction(1, 10, f"2025-09-{day:02}", number=day)
            for day in range(1, 24)
        ],
        "crm_interactions": [make_interaction(1, "2025-09-22", " CALL")],
        "product_enrollments": [(70, 1, "Savings", "2025-09-22", None)],
    }
    timeline = sorted(
        report("customer_timeline_export", "position", "record_id", "detail", **tables)
    )
    assert timeline[:3] == [(1, 22, "settled"), (2, 70, "savings"), (3, 1, "call")]
    assert timeline[3:] == [
        (position, 25 - position, "settled") for position in range(4, 21)
    ]


def test_not_null_check_reports_one_row_per_null_value(report):
    tables = {
        "transaction_history": [make_transaction(None, None, "2025-01-02")],
        "crm_interactions": [make_interaction(4, None)] * 2,
    }
    assert report("check_not_null", **tables) == [
        *[("crm_interactions", "interaction_date", 1, 4, None)] * 2,
        ("transaction_history", "customer_id", 1, None, date(2025, 1, 2)),
        ("transaction_history", "product_id", 1, None, date(2025, 1, 2)),
    ]


def test_scd2_overlap_checks_all_earlier_versions_and_allows_adjacent_ranges(report):
    month_ranges = [(1, 6), (2, 3), (4, 5), (5, 5), (6, 7), (7, None), (8, 9)]
    history = [
        (*CUSTOMERS[0], *(month and f"2022-0{month}-01 00:00:00" for month in span))
        for span in month_ranges
    ]
    rows = report(
        "check_scd2_overlap",
        "valid_from",
        "earlier_valid_to",
        legacy_customer_history=history,
    )
    assert [(start.month, end and end.month) for start, end in rows] == [
        (2, 6),
        (4, 6),
        (8, None),
    ]


def test_freshness_check_allows_12_hours_and_ignores_future_rows(report):
    tables = {
        "transaction_history": [
            make_transaction(1, 10, "2025-01-01", landed="2025-09-22 11:00:00")
        ],
        "crm_interactions": [
            (1, 1, "call", None, f"2025-09-22 {time}")
            for time in ("10:59:59", "23:00:01")
        ],
        "product_enrollments": [(10, 1, "Savings", "2025-09-20", None)],
    }
    assert report("check_freshness", "feed", "age_seconds", "grade", **tables) == [
        ("crm_interactions", 43201, "warn"),
        ("customer_raw", None, "error"),
        ("product_enrollments", 71 * 3600, "error"),
        ("transaction_history", 43200, "pass"),
    ]


def test_control_totals_reconcile_row_counts_and_amounts(report):
    assert report("mart_control_totals", **FEEDS) == [
        ("after_window", 1, 40),
        ("before_window", 2, 15.25),
        ("counted", 2, 80.25),
        ("no_customer_id", 0, 0),
        ("no_date", 0, 0),
        ("unknown_customer", 1, 7),
        ("zero_amount", 2, 0),
    ]


def test_column_profile_compares_raw_values(report):
    interactions = [
        make_interaction(1, None, channel)
        for channel in ("call", "call", "Call ", " ", "", None)
    ]
    profiles = {
        row[:2]: row[2:]
        for row in report("feed_column_profile", crm_interactions=interactions)
    }
    assert len(profiles) == 26
    assert profiles["crm_interactions", "interaction_type"] == (6, 1, 4, 2, 2, 5)
    assert profiles["crm_interactions", "interaction_date"] == (6, 6, 0, 0, None, None)
    assert profiles["customer_raw", "email"] == (0, 0, 0, 0, 0, None)


def test_column_profile_handles_duplicates_nulls_nan_and_signed_zero(report):
    txns = [
        make_transaction(1, None, "2025-01-01", amount)
        for amount in (0.0, -0.0, 0.0, float("nan"), float("nan"))
    ]
    profiles = {
        row[:2]: row[2:]
        for row in report(
            "feed_column_profile", transaction_history=[*txns, [None] * 8]
        )
    }
    assert profiles["transaction_history", "transaction_id"] == (6, 1, 1, 5, None, None)
    assert profiles["transaction_history", "transaction_amount"] == (
        6,
        1,
        2,
        3,
        None,
        None,
    )
    assert profiles["transaction_history", "product_id"] == (6, 6, 0, 0, None, None)
    assert profiles["transaction_history", "status"] == (6, 1, 1, 5, 0, 7)


def test_balance_reconciles_against_last_non_failed_transaction(report):
    entries = [
        (10.0, 10.0, "settled"),
        (5.0, 10.0, " FAILED"),
        (0.1, 10.1, None),
        (0.2, 10.31, None),
        (1.0, 11.31, None),
    ]
    txns = [
        make_transaction(1, 10, f"2025-01-0{day}", *entry, number=day)
        for day, entry in enumerate(entries, start=1)
    ]
    txns.append(
        make_transaction(
            1, 10, "2025-01-03", 99.0, 99.0, number=3, landed="2025-01-03 22:00:00"
        )
    )
    columns = "transaction_id", "expected_balance", "difference"
    rows = report("balance_reconciliation", *columns, transaction_history=txns)
    assert rows == [(4, Decimal("10.30"), Decimal("0.01"))]


@pytest.mark.parametrize(
    ("job", "columns", "wanted"),
    [
        (
            "check_relationships",
            ("column_name", "record_id", "missing_id"),
            [("customer_id", 106, 99)],
        ),
        ("check_mobile_format", ("customer_id", "mobile"), [(4, "9170000004")]),
        ("check_payable_amounts", ("transaction_id",), [(102,), (107,)]),
        (
            "check_accepted_values",
            ("bad_value", "row_count"),
            [(" call", 1), ("unknown", 1)],
        ),
        (
            "check_unique",
            ("column_name", "key_value", "row_count"),
            [("interaction_id", "7", 2)],
        ),
        ("check_no_future_dates", ("feed", "days_ahead"), [("transaction_history", 1)]),
        ("check_account_ownership", ("customer_id", "product_id"), [(3, 20), (99, 20)]),
        (
            "late_arriving_customers",
            ("customer_id", "kind"),
            [(2, "early"), (99, "unknown")],
        ),
        (
            "product_affinity",
            ("type_a", "confidence", "lift"),
            [("credit card", 1.0, 1.0), ("savings", 0.5, 1.0)],
        ),
    ],
)
def test_job_returns_expected_rows_for_small_bank(report, job, columns, wanted):
    assert report(job, *columns, **FEEDS) == wanted
