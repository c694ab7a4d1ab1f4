"""Transaction, interaction and enrollment facts, and their point-in-time joins to the dimensions.

Date and time keys are computed with the dimensions' own key functions instead of being looked
up, so the largest fact table is built from its feed without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct

from tellerlake.functions.dates import (
    DayRange,
    start_of_day,
    month_start,
    second_of_day,
    whole_seconds,
)
from tellerlake.functions.keys import CALENDAR, date_key, key_bytes, key_text, time_key
from tellerlake.functions.money import to_decimal_amount
from tellerlake.models.staging import stg_transaction_history
from tellerlake.operators.joins import point_in_time_join
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.sources.casts import conform
from tellerlake.sources.feeds import TRANSACTIONS

# Partition column of the stored transaction fact.
TRANSACTION_MONTH = "transaction_month"


def fact_transactions(
    staged: DataFrame, calendar: DayRange = CALENDAR, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the transaction fact, with one row per staged transaction and second-precision timestamps.

    Args:
        keep: Additional columns to pass through.
    """
    return staged.select(
        "transaction_pk",
        date_key("transaction_date", calendar).alias("transaction_date_pk"),
        time_key(second_of_day("transaction_ts")).alias("transaction_time_pk"),
        "transaction_id",
        "customer_id",
        "product_id",
        "transaction_amount",
        "closing_balance",
        whole_seconds("transaction_ts").alias("transaction_ts"),
        *keep,
    )


def with_month(fact: DataFrame) -> DataFrame:
    """Add the transaction fact's partition column: the first day of each row's month."""
    return fact.withColumn(TRANSACTION_MONTH, month_start("transaction_ts"))


def transactions_by_month(raw: DataFrame) -> DataFrame:
    """Build the transaction fact from raw rows, partitioned by month and ready to write.

    Rows are shuffled by month before the keys are added, because the keys triple the row size.
    """
    partition_cols = [TRANSACTION_MONTH]
    conformed = conform(raw, TRANSACTIONS).withColumn(
        TRANSACTION_MONTH, month_start("transaction_date")
    )
    rebalanced = conformed.hint("rebalance", *partition_cols).sortWithinPartitions(
        *partition_cols, "customer_id", "product_id"
    )
    return fact_transactions(
        stg_transaction_history(rebalanced, keep=partition_cols), keep=partition_cols
    )


def fact_interactions(staged: DataFrame, calendar: DayRange = CALENDAR) -> DataFrame:
    """Build the interaction fact, with one row per staged interaction, including those without a type."""
    return staged.select(
        "interaction_pk",
        "interaction_id",
        date_key("interaction_date", calendar).alias("interaction_date_pk"),
        "customer_id",
        "interaction_type",
        lit(1).alias("interaction_count"),
    )


def fact_product_enrollments(
    staged: DataFrame, dim_product: DataFrame, calendar: DayRange = CALENDAR
) -> DataFrame:
    """Build the enrollment fact by left joining enrollments to all account versions valid on the enrollment date."""
    hot_enrollment_accounts = HotKeys.find(staged, ["product_id"])
    joined = point_in_time_join(
        staged,
        dim_product.withColumn("enrollment_pk", key_bytes("enrollment_pk")),
        "product_id",
        start_of_day("enrollment_date"),
        {"product_enrollment_pk": "enrollment_pk"},
        hot=hot_enrollment_accounts,
        crowded=_find_hot_accounts(dim_product, hot_enrollment_accounts),
    )
    return joined.select(
        date_key("enrollment_date", calendar).alias("enrollment_date_pk"),
        key_text("product_enrollment_pk").alias("product_enrollment_pk"),
        "product_id",
        "customer_id",
        to_decimal_amount("credit_limit").alias("credit_limit"),
    )


def count_fact_rows_per_enrollment(
    staged: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return one row per enrollment, with its row count in the enrollment fact as ``fact_rows``.

    The fact pairs every holder of an account with every other. Aggregations can use this
    instead, as it grows linearly with the number of holders per account.
    """
    version_counts = dim_product.groupBy("product_id", "valid_from", "valid_to").count()
    joined = point_in_time_join(
        staged,
        version_counts,
        "product_id",
        start_of_day("enrollment_date"),
        {"versions": "count"},
    )
    return joined.select(
        date_key("enrollment_date").alias("enrollment_date_pk"),
        "product_id",
        "customer_id",
        to_decimal_amount("credit_limit").alias("credit_limit"),
        coalesce("versions", lit(1)).alias("fact_rows"),
    )


def count_fact_rows_per_version(staged: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return one row per product version in the enrollment fact, with its row count as ``fact_rows``.

    This is the dimension-side counterpart of ``count_fact_rows_per_enrollment``.
    """
    versions = dim_product.withColumn(
        "span", struct("product_id", "valid_from", "valid_to")
    )
    intervals = versions.select("span", "span.*").distinct()
    matched = point_in_time_join(
        staged,
        intervals,
        "product_id",
        start_of_day("enrollment_date"),
        {"span": "span"},
        "inner",
    )
    row_counts = salted_join(
        versions, matched.groupBy("span").agg(count("*").alias("fact_rows")), ["span"]
    )
    return row_counts.select(
        col("enrollment_pk").alias("product_enrollment_pk"), "fact_rows"
    )


def transactions_with_versions(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    hot_enrollment_accounts: HotKeys | None = None,
) -> DataFrame:
    """Point-in-time join each transaction to its customer version and to every valid version of its account.

    Args:
        hot_enrollment_accounts: Hot account keys in today's enrollment extract.
    """
    events = fact.select(
        "transaction_pk",
        "customer_id",
        "product_id",
        "transaction_amount",
        "transaction_ts",
    )
    hot_customers, hot_accounts = HotKeys.find_each(
        events, [["customer_id"], ["product_id"]]
    )
    with_customer = point_in_time_join(
        events,
        dim_customer,
        "customer_id",
        "transaction_ts",
        {"customer_valid_from": "valid_from"},
        hot=hot_customers,
    )
    return point_in_time_join(
        with_customer,
        dim_product,
        "product_id",
        "transaction_ts",
        {
            "enrollment_pk": "enrollment_pk",
            "product_type": "product_type",
            "product_valid_from": "valid_from",
        },
        hot=hot_accounts,
        crowded=_find_hot_accounts(dim_product, hot_enrollment_accounts),
    )


def join_customer_versions(staged: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Join each interaction to the customer's email and mobile number as of the start of that day."""
    return point_in_time_join(
        staged.select(
            "interaction_pk", "customer_id", "interaction_type", "interaction_date"
        ),
        dim_customer,
        "customer_id",
        start_of_day("interaction_date"),
        {
            "customer_valid_from": "valid_from",
            "email": "email",
            "mobile": "mobile",
            "is_current": "is_current",
        },
    )


def _find_hot_accounts(
    dim_product: DataFrame, hot_enrollment_accounts: HotKeys | None
) -> HotKeys | None:
    """Find accounts with too many versions for one task, but only if the enrollment extract has hot keys.

    Skew in the extract is not conclusive, as an account's rows may be duplicates that produce a single version.
    """
    return (
        HotKeys.find(dim_product, ["product_id"]) if hot_enrollment_accounts else None
    )
