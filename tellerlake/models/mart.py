"""The customer mart: one profile per current customer.

Each fact is aggregated to one row per customer before joining to avoid skew: a merchant with a
third of all transactions contributes a single row to the joins.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tellerlake.functions.aggregates import (
    activity_flag,
    conditional_sum,
    distinct_list,
)
from tellerlake.functions.dates import DayRange, timestamp_literal
from tellerlake.functions.keys import date_key_within, date_of_key
from tellerlake.functions.money import money_sum, is_nonzero_amount, total_or_zero
from tellerlake.functions.text import folded
from tellerlake.models.snapshots import CUSTOMER_ATTRIBUTES
from tellerlake.models.vocabulary import CREDIT_CARD, SETTLED
from tellerlake.operators.joins import attach_metrics, join_current
from tellerlake.operators.rows import drop_missing
from tellerlake.operators.skew import HotKeys
from tellerlake.operators.versions import current_rows

PROFILE_COLUMNS = (
    "customer_id",
    *CUSTOMER_ATTRIBUTES,
    "is_active90",
    "last_transaction_date",
    "last_interaction_date",
    "txn_count_90d",
    "txn_amount_90d",
    "total_txn_value_lifetime",
    "products_held_count",
    "product_types_held",
    "total_credit_limit_current",
)


def transaction_activity(fact: DataFrame, window: DayRange) -> DataFrame:
    """Compute the count, net amount and latest date of each customer's non-zero transactions in the window."""
    return _aggregate_by_customer(
        fact.filter(_counts_as_activity(window)), *_window_metrics(window)
    )


def lifetime_value(fact: DataFrame, scale: int = 0) -> DataFrame:
    """Compute each customer's all-time net transaction amount, rounded to ``scale`` decimal places."""
    return _aggregate_by_customer(fact, _lifetime_value_metric(scale))


def compute_transaction_metrics(fact: DataFrame, window: DayRange) -> DataFrame:
    """Compute ``transaction_activity`` and ``lifetime_value`` in a single scan of the largest table."""
    return _aggregate_by_customer(
        fact, *_window_metrics(window), _lifetime_value_metric()
    )


def compute_lifetime_value_by_status(
    transactions: DataFrame, statuses: Collection[str] = (SETTLED,)
) -> DataFrame:
    """Compute each customer's transaction count and lifetime value for the given ``statuses``."""
    successful = transactions.filter(folded("status").isin(*statuses))
    return _aggregate_by_customer(
        successful, count("*").alias("settled_count"), _lifetime_value_metric()
    )


def compute_interaction_activity(fact: DataFrame, window: DayRange) -> DataFrame:
    """Compute the count and latest date of each customer's interactions in the window."""
    return _aggregate_by_customer(
        fact.filter(date_key_within("interaction_date_pk", window)),
        count("*").alias("interactions_90d"),
        date_of_key(F.max("interaction_date_pk")).alias("last_interaction_date"),
    )


def compute_product_holdings(
    fact: DataFrame,
    dim_product: DataFrame,
    weight_col: str | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute each customer's product count, product types and total credit card limit.

    Each enrollment counts once per current version of its account. Versions are pre-aggregated by
    account and type to avoid join fan-out.

    Args:
        weight_col: Column holding the number of fact rows that each input row represents.
        hot_keys: The fact's hot account keys, if already computed.
    """
    version_counts = dim_product.groupBy("product_id", "product_type", "valid_to").agg(
        count("*").alias("versions")
    )
    pair_count = col("versions") * (col(weight_col) if weight_col else 1)
    card_limits = conditional_sum(
        col("credit_limit") * pair_count, folded("product_type") == CREDIT_CARD
    )
    return _aggregate_by_customer(
        join_current(fact, version_counts, "product_id", hot_keys),
        F.sum(pair_count).alias("products_held_count"),
        distinct_list("product_type").alias("product_types_held"),
        total_or_zero(card_limits).alias("total_credit_limit_current"),
    )


def build_customer_profiles(
    dim_customer: DataFrame, metrics: Iterable[DataFrame]
) -> DataFrame:
    """Build a profile for every current customer. Column names use 90 regardless of the window length.

    Args:
        metrics: DataFrames that together provide the columns of ``compute_transaction_metrics``,
            ``compute_interaction_activity`` and ``compute_product_holdings``.
    """
    zero_fill_cols = [
        "txn_count_90d",
        "txn_amount_90d",
        "total_txn_value_lifetime",
        "products_held_count",
        "total_credit_limit_current",
    ]
    profiles = attach_metrics(
        current_rows(dim_customer), metrics, "customer_id", zero=zero_fill_cols
    )
    is_active = activity_flag("txn_count_90d", "interactions_90d")
    return profiles.withColumn("is_active90", is_active).select(*PROFILE_COLUMNS)


def filter_active_profiles(profiles: DataFrame) -> DataFrame:
    """Return the profiles of active customers."""
    return profiles.filter("is_active90")


def customer_360(
    dim_customer: DataFrame,
    dim_product: DataFrame,
    fact_transactions: DataFrame,
    fact_interactions: DataFrame,
    fact_product_enrollments: DataFrame,
    window: DayRange,
) -> DataFrame:
    """Build the mart of active customers from a complete star schema."""
    metrics = [
        compute_transaction_metrics(fact_transactions, window),
        compute_interaction_activity(fact_interactions, window),
        # Use a sort-merge join: stored enrollments compress so well that Spark would broadcast millions of rows.
        compute_product_holdings(fact_product_enrollments, dim_product.hint("merge")),
    ]
    return filter_active_profiles(build_customer_profiles(dim_customer, metrics))


def customer_360_all(profiles: DataFrame, run_ts: datetime) -> DataFrame:
    """Return all customer profiles with a ``built_at`` timestamp."""
    return profiles.withColumn("built_at", timestamp_literal(run_ts))


def _aggregate_by_customer(df: DataFrame, *measures: Column) -> DataFrame:
    return drop_missing(df, "customer_id").groupBy("customer_id").agg(*measures)


def _counts_as_activity(window: DayRange) -> Column:
    return is_nonzero_amount("transaction_amount") & date_key_within(
        "transaction_date_pk", window
    )


def _window_metrics(window: DayRange) -> list[Column]:
    is_activity = _counts_as_activity(window)
    return [
        count_if(is_activity).alias("txn_count_90d"),
        money_sum(when(is_activity, col("transaction_amount")))
        .cast("double")
        .alias("txn_amount_90d"),
        date_of_key(F.max(when(is_activity, col("transaction_date_pk")))).alias(
            "last_transaction_date"
        ),
    ]


def _lifetime_value_metric(scale: int = 0) -> Column:
    return (
        F.round(money_sum("transaction_amount"), scale)
        .cast("double")
        .alias("total_txn_value_lifetime")
    )
