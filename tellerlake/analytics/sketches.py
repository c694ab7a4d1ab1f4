"""Approximate aggregations using mergeable, bounded-size sketches. None of them shuffles raw rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    unix_date,
    when,
)

from tellerlake.functions import explode_rows
from tellerlake.functions.dates import DayRange, month_start
from tellerlake.operators.rows import date_spine, drop_missing, drop_zero_amounts

# HyperLogLog with 2^14 registers: at most 16 KiB, and a standard error of 0.8%.
_HLL_LOG_SIZE = 14
# KLL: about 100 KiB, with a rank error within 0.07% at 99% confidence.
_KLL_SIZE = 4_096
# Frequent items: the count error is under 0.03% of the total row count.
_MAX_TRACKED_ITEMS = 10_000
_MERGE_GROUPS = 256


def daily_customer_sketches(events: DataFrame) -> DataFrame:
    """Return the row count (``rows``) and a HyperLogLog ``sketch`` of customer ids for each ``day``."""
    customer_sketch = hll_sketch_agg("customer_id", _HLL_LOG_SIZE)
    return _aggregate_sketches(
        drop_missing(events, "day"), ["day"], customer_sketch, hll_union_agg
    )


def estimate_active_customers(
    sketches: DataFrame, date_range: DayRange, window_lengths: Sequence[int]
) -> DataFrame:
    """Estimate the distinct customer count for each day and trailing window length.

    Dates are partitioned into blocks of the window length. Every window is then a suffix of one block
    plus a prefix of the next, so two cumulative unions cover all windows, regardless of length.
    """
    input_range = DayRange(
        date_range.first - timedelta(days=max(window_lengths) - 1), date_range.last
    )
    block_window = Window.partitionBy(
        "window_days", floor(unix_date("day") / col("window_days"))
    )
    cumulative_sketches = (
        date_spine(sketches.sparkSession, input_range, "day")
        .join(sketches, "day", "left")
        .withColumn("window_days", explode(lit(list(window_lengths))))
        .filter(date_add("day", "window_days") > date_range.first)
        .withColumn("head", hll_union_agg("sketch").over(block_window.orderBy("day")))
        .withColumn(
            "tail", hll_union_agg("sketch").over(block_window.orderBy(desc("day")))
        )
    )
    window_parts = explode_rows(
        {"as_of": "day", "half": "head"},
        {"as_of": date_add("day", col("window_days") - 1), "half": "tail"},
    )
    # A union over no sketches has the default lgConfigK. It is empty, so merging it doesn't reduce precision.
    estimate = hll_sketch_estimate(hll_union_agg("half", allowDifferentLgConfigK=True))
    return (
        cumulative_sketches.select("window_days", window_parts)
        .filter(date_range.contains("as_of"))
        .groupBy("as_of", "window_days")
        .agg(estimate.alias("active_estimate"))
    )


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of absolute transaction amounts, separately for credits and debits."""
    abs_amounts = drop_zero_amounts(
        drop_missing(transactions, "transaction_date"), "transaction_amount"
    ).select(
        month_start("transaction_date").alias("month_start"),
        when(col("transaction_amount") > 0, "credit")
        .otherwise("debit")
        .alias("direction"),
        F.abs("transaction_amount").alias("size"),
    )
    group_keys = ["month_start", "direction"]
    sketches = _aggregate_sketches(
        abs_amounts,
        group_keys,
        kll_sketch_agg_double("size", _KLL_SIZE),
        lambda sketch: kll_merge_agg_double(sketch, _KLL_SIZE),
    )
    estimates = (
        {
            "percentile": lit(percentile),
            "txn_count": "rows",
            "amount": kll_sketch_get_quantile_double("sketch", lit(percentile / 100)),
        }
        for percentile in percentiles
    )
    return sketches.select(*group_keys, explode_rows(*estimates))


def find_heavy_hitters(events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find customers with at least ``min_share`` of a feed's rows by approximate count, ignoring null ids."""
    sketches = _aggregate_sketches(
        drop_missing(events, "customer_id"),
        ["feed"],
        call_function(
            "approx_top_k_accumulate", "customer_id", lit(_MAX_TRACKED_ITEMS)
        ),
        lambda sketch: call_function(
            "approx_top_k_combine", sketch, lit(_MAX_TRACKED_ITEMS)
        ),
    )
    top_k = call_function(
        "approx_top_k_estimate", "sketch", lit(math.ceil(2 / min_share))
    )
    return (
        sketches.select("feed", "rows", inline(top_k))
        .filter(col("count") >= col("rows") * min_share)
        .select("feed", "item", "rows", "count")
        .toDF("feed", "customer_id", "feed_rows", "rows_estimate")
    )


def _aggregate_sketches(
    df: DataFrame,
    keys: Sequence[str],
    sketch_agg: Column,
    merge_fn: Callable[[str], Column],
) -> DataFrame:
    """Return the exact row count (``rows``) and a merged ``sketch`` per key.

    Each input task builds its own sketch. That is too many for one task to merge, so they are merged in two stages.
    """
    partial_sketches = df.groupBy(*keys, spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("rows"), sketch_agg.alias("sketch")
    )
    return partial_sketches.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), merge_fn("sketch").alias("sketch")
    )
