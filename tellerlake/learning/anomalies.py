"""Score transactions for anomalies against per-customer baselines.

Amount, hour and velocity are each scored as a surprisal in nats: roughly, the negative log-likelihood
ratio of the transaction to a typical one. Baselines for customers with little history are shrunk
towards the global baseline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    nullif,
    struct,
    when,
)

from tellerlake.functions.aggregates import zero_if_null
from tellerlake.functions.dates import day_of
from tellerlake.functions.money import is_nonzero_amount
from tellerlake.models.staging import transaction_key
from tellerlake.operators.rows import drop_missing
from tellerlake.operators.skew import HotKeys, salted_join, with_group_totals

# Weight of the global prior, as an equivalent number of customer observations.
_PRIOR_WEIGHT = 5.0
# Variance floor for the log amount, needed for customers who always pay the same amount.
_MIN_VARIANCE = 0.05
# Bucket the time of day into multi-hour slots, since hourly counts are too sparse for most customers.
_SLOT_HOURS = 3
_SLOTS = range(24 // _SLOT_HOURS)


def fit_baselines(transactions: DataFrame) -> DataFrame:
    """Compute per-customer moments of log amount (``size``) and daily count (``pace``), plus counts by time slot."""
    features = _extract_features(drop_missing(transactions, "customer_id"))
    daily_stats = features.groupBy("customer_id", "day").agg(
        _moments("log_size").alias("size"),
        array(*(count_if(col("slot") == slot) for slot in _SLOTS)).alias("slots"),
        when(col("day").isNotNull(), F.count("*").cast("double")).alias("rows"),
    )
    slot_counts = array(*(F.sum(col("slots")[slot]) for slot in _SLOTS))
    return daily_stats.groupBy("customer_id").agg(
        _sum_moments("size"), slot_counts.alias("slots"), _moments("rows").alias("pace")
    )


def score_transactions(transactions: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return each transaction with three component scores, their sum as ``anomaly_score``, and the ``main_reason``.

    A component score is 0 if a required input, such as the timestamp or amount, is missing.
    """
    global_baseline = _compute_global_baseline(baselines)
    features = _extract_features(transactions).withColumn(
        "customer_day", struct("customer_id", "day")
    )
    hot_days, hot_customers = HotKeys.find_each(
        features, [["customer_day"], ["customer_id"]]
    )
    with_daily_counts = with_group_totals(
        features, ["customer_day"], {"same_day": F.count("*")}, hot_days
    )
    with_baselines = salted_join(
        with_daily_counts, baselines, ["customer_id"], "left", hot=hot_customers
    )

    raw_scores = {
        "amount": _amount_anomaly_score(global_baseline.size),
        "hour": _hour_anomaly_score(global_baseline.slots),
        "pace": _velocity_anomaly_score(global_baseline.pace),
    }
    scored = with_baselines.withColumns(
        {
            f"{name}_score": greatest(raw_score, lit(0.0))
            for name, raw_score in raw_scores.items()
        }
    )
    scores = {name: col(f"{name}_score") for name in raw_scores}
    max_score = nullif(greatest(*scores.values()), lit(0.0))
    return scored.select(
        transaction_key("transaction_ts"),
        "transaction_id",
        "customer_id",
        "product_id",
        "transaction_ts",
        "transaction_amount",
        *scores.values(),
        sum(scores.values()).alias("anomaly_score"),
        coalesce(
            *(when(score == max_score, name) for name, score in scores.items())
        ).alias("main_reason"),
    )


def _extract_features(transactions: DataFrame) -> DataFrame:
    return transactions.select(
        "transaction_id",
        "customer_id",
        "product_id",
        "transaction_amount",
        col("transaction_date").alias("transaction_ts"),
        day_of("transaction_date").alias("day"),
        (hour("transaction_date") / _SLOT_HOURS).cast("int").alias("slot"),
        when(
            is_nonzero_amount("transaction_amount"), log1p(F.abs("transaction_amount"))
        ).alias("log_size"),
    )


def _moments(column: str) -> Column:
    value = col(column)
    return struct(
        F.count(value).alias("n"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    )


def _sum_moments(column: str) -> Column:
    field_sums = (
        zero_if_null(F.sum(col(column)[field])).alias(field)
        for field in ("n", "total", "squares")
    )
    return struct(*field_sums).alias(column)


def _compute_global_baseline(baselines: DataFrame) -> Row:
    """Aggregate all customer baselines, with add-one smoothing so that no time slot has zero probability."""
    slot_counts = array(
        *(zero_if_null(F.sum(col("slots")[slot])) + 1 for slot in _SLOTS)
    )
    return baselines.agg(
        _sum_moments("size"), _sum_moments("pace"), slot_counts.alias("slots")
    ).first()


def _smoothed_mean(total: Column, count: Column, prior_mean: Column | float) -> Column:
    return (zero_if_null(total) + _PRIOR_WEIGHT * prior_mean) / (
        zero_if_null(count) + _PRIOR_WEIGHT
    )


def _mean_and_variance(moments: Column, global_moments: Row) -> tuple[Column, Column]:
    mean, mean_square = (
        _smoothed_mean(
            moments[field],
            moments["n"],
            global_moments[field] / max(global_moments.n, 1),
        )
        for field in ("total", "squares")
    )
    return mean, mean_square - mean * mean


def _amount_anomaly_score(global_moments: Row) -> Column:
    mean, variance = _mean_and_variance(col("size"), global_moments)
    deviation = col("log_size") - mean
    return deviation * deviation / (2 * greatest(variance, lit(_MIN_VARIANCE)))


def _hour_anomaly_score(global_slot_counts: list[int]) -> Column:
    global_share = get(
        lit([count / sum(global_slot_counts) for count in global_slot_counts]), "slot"
    )
    return -log(
        _smoothed_mean(get("slots", "slot"), col("pace.total"), global_share)
        * len(_SLOTS)
    )


def _velocity_anomaly_score(global_moments: Row) -> Column:
    """Score above-average daily counts by Poisson deviance, scaled down for customers with overdispersed counts."""
    mean, variance = _mean_and_variance(col("pace"), global_moments)
    expected = greatest(mean, lit(1.0))
    observed = col("same_day")
    exceeds_expected = (
        col("customer_id").isNotNull() & col("day").isNotNull() & (observed > expected)
    )
    return when(
        exceeds_expected,
        (observed * log(observed / expected) - observed + expected)
        / greatest(variance / expected, lit(1.0)),
    )
