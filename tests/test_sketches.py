"""Test that approximate aggregations stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from tellerlake.analytics import jobs
from tellerlake.sources.feeds import INTERACTIONS, TRANSACTIONS
from tests.specifications import specification
from tests.support import connect, write_feeds


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, tmp_path):
    return {
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": write_feeds(tmp_path),
    }[request.param]


def test_active_customers_within_five_percent(spark, data_dir):
    query = f"SELECT day, list(DISTINCT customer_id) FROM ({specification('activity_events')}) GROUP BY day"
    active_by_day = dict(connect(data_dir).sql(query).fetchall())
    estimates = jobs.approx_active_customers(spark, data_dir).collect()
    assert len({row[:2] for row in estimates}) == len(estimates) == 631 * 4
    for as_of, window_days, estimate in estimates:
        exact = len(
            set().union(
                *(
                    active_by_day.get(as_of - timedelta(days=lag), ())
                    for lag in range(window_days)
                )
            )
        )
        assert abs(estimate - exact) <= 0.05 * exact


def test_quantiles_within_rank_error_bound(spark, data_dir):
    query = """
        SELECT (date_trunc('month', transaction_date)::DATE, if(transaction_amount > 0, 'credit', 'debit')),
            list_sort(list(abs(transaction_amount)))
        FROM transaction_history WHERE transaction_amount <> 0 AND transaction_date IS NOT NULL GROUP BY 1
    """
    amounts_by_group = dict(connect(data_dir).sql(query).fetchall())
    estimates = jobs.approx_amount_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(amounts_by_group)
    for month, direction, percentile, count, amount in estimates:
        amounts = amounts_by_group[month, direction]
        tolerance = 0.002 * count + 1
        assert count == len(amounts) and amount in amounts
        assert (
            bisect_left(amounts, amount) + 1 - tolerance
            <= count * percentile / 100
            <= bisect_right(amounts, amount) + tolerance
        )


@pytest.mark.parametrize("feed", [TRANSACTIONS, INTERACTIONS])
def test_heavy_hitters_include_frequent_and_exclude_infrequent_customers(
    spark, data_dir, feed
):
    exact_counts = dict(
        connect(data_dir)
        .sql(
            f"SELECT customer_id, count(*) FROM {feed} WHERE customer_id IS NOT NULL GROUP BY 1"
        )
        .fetchall()
    )
    total_rows = sum(exact_counts.values())
    heavy_hitters = [
        row
        for row in jobs.approx_busiest_customers(spark, data_dir).collect()
        if row.feed == feed
    ]
    assert {row.customer_id for row in heavy_hitters} >= {
        customer_id
        for customer_id, row_count in exact_counts.items()
        if row_count >= 0.002 * total_rows
    }
    for row in heavy_hitters:
        assert (
            row.feed_rows == total_rows
            and exact_counts[row.customer_id] >= 0.001 * total_rows
        )
        assert abs(row.rows_estimate - exact_counts[row.customer_id]) <= math.ceil(
            0.001 * total_rows
        )
