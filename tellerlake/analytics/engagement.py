"""Customer engagement and retention metrics computed from ``activity_events``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    lit,
    when,
)

from tellerlake.functions import explode_rows
from tellerlake.functions.aggregates import conditional_sum, zero_if_null
from tellerlake.functions.dates import (
    DayRange,
    month_start,
    months_apart,
    month_sequence,
)
from tellerlake.functions.money import money_sum, total_or_zero
from tellerlake.models.events import is_contact
from tellerlake.operators.rows import (
    date_spine,
    drop_missing,
    trailing_window,
    union_all,
)


def activity_windows(
    events: DataFrame, as_of: date, window_lengths: Sequence[int]
) -> DataFrame:
    """Aggregate each customer's activity over trailing windows, omitting windows with no activity.

    Each event is counted once, in the shortest window containing it, then rolled up into the longer windows.
    """
    age_days = datediff(lit(as_of), "day")
    shortest_window = coalesce(
        *(when(age_days < length, length) for length in sorted(window_lengths))
    )
    partial_aggregates = (
        trailing_window(events, "day", as_of, max(window_lengths))
        .groupBy("customer_id", shortest_window.alias("shortest"))
        .agg(
            count("amount").alias("movements"),
            money_sum("amount").alias("amount"),
            F.max(when(~is_contact(), col("day"))).alias("last_movement"),
            count_if(is_contact()).alias("contacts"),
            F.max(when(is_contact(), col("day"))).alias("last_contact"),
        )
    )
    return (
        partial_aggregates.withColumn("window_days", explode(lit(list(window_lengths))))
        .filter(col("window_days") >= col("shortest"))
        .groupBy("customer_id", "window_days")
        .agg(
            F.sum("movements").alias("txn_count"),
            total_or_zero(F.sum("amount")).alias("txn_amount"),
            F.max("last_movement").alias("last_transaction_date"),
            F.sum("contacts").alias("interaction_count"),
            F.max("last_contact").alias("last_interaction_date"),
        )
    )


def daily_active_customers(
    events: DataFrame, date_range: DayRange, window_days: int
) -> DataFrame:
    """Compute exact daily counts of customers active within 1, 30 and ``window_days`` days, plus gained and lapsed.

    To avoid exploding windows into days, counts are running totals of deltas. A customer adds +1 on an
    active day after a gap longer than the window, and -1 one window length after the last day before such a gap.
    """
    lengths = {"active_1d": 1, "active_30d": 30, "active_90d": window_days}
    scan_range = DayRange(
        date_range.first - timedelta(days=max(lengths.values())), date_range.last
    )
    by_customer = Window.partitionBy("customer_id").orderBy("day")
    length_col = explode(lit(sorted(set(lengths.values())))).alias("length")
    gaps = _get_active_days(events.filter(scan_range.contains("day"))).select(
        "day",
        datediff("day", lag("day").over(by_customer)).alias("before"),
        datediff(lead("day").over(by_customer), "day").alias("after"),
    )

    def exceeds_window(gap_col: str) -> Column:
        return col(gap_col).isNull() | (col(gap_col) > col("length"))

    entries = {"as_of": when(exceeds_window("before"), col("day")), "step": lit(1)}
    exits = {
        "as_of": when(exceeds_window("after"), date_add("day", "length")),
        "step": lit(-1),
    }
    deltas = drop_missing(
        gaps.select("*", length_col).select("length", explode_rows(entries, exits)),
        "as_of",
    )
    spine = date_spine(events.sparkSession, date_range, "as_of").select(
        "as_of", length_col
    )
    by_length = Window.partitionBy("length").orderBy("as_of")
    daily_counts = (
        union_all([deltas, spine])
        .groupBy("length", "as_of")
        .agg(
            count_if(col("step") > 0).alias("entered"),
            count_if(col("step") < 0).alias("left"),
        )
        .withColumn("active", F.sum(col("entered") - col("left")).over(by_length))
    )
    return (
        daily_counts.filter(date_range.contains("as_of"))
        .groupBy("as_of")
        .agg(
            *(
                conditional_sum("active", col("length") == length).alias(name)
                for name, length in lengths.items()
            ),
            conditional_sum("entered", col("length") == window_days).alias("gained"),
            conditional_sum("left", col("length") == window_days).alias("lapsed"),
        )
    )


def activity_spells(events: DataFrame, as_of: date, window_days: int) -> DataFrame:
    """Sessionize each customer's active days into spells, splitting on gaps longer than ``window_days``."""
    by_customer = Window.partitionBy("customer_id").orderBy("day")
    is_same_spell = datediff("day", lag("day").over(by_customer)) <= window_days
    sessionized = (
        _get_active_days(events.filter(col("day") <= as_of))
        .withColumn("starts", when(is_same_spell, 0).otherwise(1))
        .withColumn("spell_no", F.sum("starts").over(by_customer).cast("int"))
    )
    lapse_date = date_add(F.max("day"), window_days)
    return sessionized.groupBy("customer_id", "spell_no").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("activity_days"),
        when(lapse_date <= as_of, lapse_date).alias("lapse_date"),
    )


def compute_cohort_retention(
    customers: DataFrame, events: DataFrame, date_range: DayRange
) -> DataFrame:
    """Compute the share of each signup cohort active in each reporting month, from its signup month onward."""
    customer_cohorts = (
        drop_missing(customers, "customer_id", "signup_date")
        .groupBy("customer_id")
        .agg(month_start(F.min("signup_date")).alias("cohort_month"))
    )
    active_months = (
        events.filter(date_range.contains("day"))
        .select("customer_id", month_start("day").alias("activity_month"))
        .distinct()
    )
    active_counts = (
        active_months.join(customer_cohorts, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(count("*").alias("active"))
    )
    cohort_spine = (
        customer_cohorts.groupBy("cohort_month")
        .agg(count("*").alias("cohort_size"))
        .withColumn(
            "activity_month",
            explode(
                month_sequence(
                    greatest("cohort_month", lit(date_range.first)),
                    lit(date_range.last),
                )
            ),
        )
    )
    return cohort_spine.join(
        active_counts, ["cohort_month", "activity_month"], "left"
    ).select(
        "cohort_month",
        "activity_month",
        months_apart("cohort_month", "activity_month").alias("months_since"),
        "cohort_size",
        zero_if_null("active").alias("active_customers"),
        (zero_if_null("active") / col("cohort_size")).alias("retention"),
    )


def _get_active_days(events: DataFrame) -> DataFrame:
    return events.select("customer_id", "day").distinct()
