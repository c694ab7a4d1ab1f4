"""Customer value ranking and segmentation.

A global rank would sort all customers in a single partition. These functions rank the distinct
values instead, using a ``SlicedWindow`` to distribute the global window across the cluster.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    datediff,
    floor,
    greatest,
    lit,
    try_divide,
    when,
)

from tellerlake.functions import explode_rows
from tellerlake.functions.dates import DayRange, day_number
from tellerlake.functions.money import TOTAL_TYPE, money_sum, total_or_zero, whole_units
from tellerlake.models.vocabulary import GENDERS, UNKNOWN_BIRTH_DATE
from tellerlake.operators.ordered import SlicedWindow, preceding_sum
from tellerlake.operators.rows import drop_missing
from tellerlake.operators.skew import salted_join
from tellerlake.sources.folders import materialize


def rfm_scores(
    transactions: DataFrame, window: DayRange, num_levels: int = 5
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from the share of customers ranked strictly lower."""
    customers = materialize(
        transactions.filter(window.contains("day"))
        .groupBy("customer_id")
        .agg(
            datediff(lit(window.last), F.max("day")).alias("recency_days"),
            count("*").alias("frequency"),
            money_sum(F.abs("amount")).alias("monetary"),
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    unpivoted = customers.select(
        explode_rows(
            *({"score": lit(name), "merit": metric} for name, metric in metrics.items())
        )
    )
    value_counts = unpivoted.groupBy("score", "merit").count()
    ranked = SlicedWindow(unpivoted, ["score"], ["merit"]).add(
        value_counts, worse=preceding_sum("count")
    )

    # Scores are monotonic in the metric, so each level's minimum works as a threshold and avoids a join back.
    level = 1 + floor(col("worse") * num_levels / max(customers.count(), 1))
    thresholds = (
        ranked.groupBy("score", level.alias("level"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        levels_reached = (
            when(metrics[name] >= row.least, row.level)
            for row in thresholds
            if row.score == name
        )
        return array_max(array(lit(1), *levels_reached))

    return customers.withColumns({name: build_score_column(name) for name in metrics})


def rank_by_lifetime_value(transactions: DataFrame) -> DataFrame:
    """Rank customers by lifetime value and compute the cumulative share of positive value at each rank."""
    customers = materialize(
        drop_missing(transactions, "customer_id")
        .groupBy("customer_id")
        .agg(whole_units(money_sum("transaction_amount")).alias("lifetime_value"))
    )
    positive_value = greatest("lifetime_value", lit(0))
    with_sort_key = customers.withColumn("shortfall", -col("lifetime_value"))
    totals_by_value = with_sort_key.groupBy("shortfall", "lifetime_value").agg(
        count("*").alias("customers"), F.sum(positive_value).alias("gain")
    )
    rank_window = SlicedWindow(with_sort_key, [], ["shortfall"])
    running_totals = rank_window.add(
        totals_by_value,
        ahead=preceding_sum("customers"),
        gain_ahead=preceding_sum("gain"),
    )

    positive_total = customers.agg(F.sum(positive_value).cast("double")).scalar()
    ranks = running_totals.select(
        "lifetime_value",
        (col("ahead") + 1).alias("value_rank"),
        try_divide(
            (col("gain_ahead") + col("gain")).cast("double"), positive_total
        ).alias("cumulative_share"),
    )
    return salted_join(customers, ranks, ["lifetime_value"])


def build_segment_cube(profiles: DataFrame, as_of: date) -> DataFrame:
    """Cube customer profiles by gender, age band and product count, labeling subtotals as ``all``."""
    birth_date = col("date_of_birth")
    product_count = col("products_held_count")
    age = floor((day_number(lit(as_of)) - day_number(birth_date)) / 10_000)
    dimensions = {
        "gender": when(col("gender").isin(*GENDERS), col("gender")).otherwise("other"),
        "age_band": when(
            birth_date.isNull()
            | (birth_date == UNKNOWN_BIRTH_DATE)
            | (birth_date > as_of),
            "unknown",
        )
        .when(age < 30, "under_30")
        .when(age < 45, "30_44")
        .when(age < 60, "45_59")
        .otherwise("60_plus"),
        "holdings": when(product_count >= 3, "3_plus").otherwise(
            product_count.cast("string")
        ),
    }
    measures = {
        "txn_amount_90d": "txn_amount_90d",
        "lifetime_value": "total_txn_value_lifetime",
        "credit_limit": "total_credit_limit_current",
    }
    return (
        profiles.withColumns(dimensions)
        .cube(*dimensions)
        .agg(
            count("*").alias("customers"),
            count_if("is_active90").alias("active_customers"),
            *(
                total_or_zero(F.sum(col(source).cast(TOTAL_TYPE))).alias(name)
                for name, source in measures.items()
            ),
        )
        .fillna("all", list(dimensions))
    )
