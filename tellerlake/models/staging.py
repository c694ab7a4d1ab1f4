"""Staging models: cast, clean and add keys to each feed, producing one output row per input row.

Raw columns may have the declared types, inferred types or all be strings; see ``sources.casts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tellerlake.functions import ColumnOrName
from tellerlake.functions.dates import second_stamp
from tellerlake.functions.keys import surrogate_key
from tellerlake.functions.text import (
    clean_phone,
    folded,
    localize_phone,
    normalize_text,
)
from tellerlake.operators.ordered import number_duplicates
from tellerlake.operators.rows import split_timestamp
from tellerlake.sources.casts import conform
from tellerlake.sources.feeds import (
    CUSTOMERS,
    ENROLLMENTS,
    FEED_LAYOUTS,
    INTERACTIONS,
    TRANSACTIONS,
)
from tellerlake.sources.folders import materialize


def normalize_mobile(raw_mobile: ColumnOrName) -> Column:
    """Strip punctuation from a mobile number and replace the domestic country code with ``0``."""
    return localize_phone(clean_phone(raw_mobile))


def transaction_key(event_ts: ColumnOrName) -> Column:
    """Build ``transaction_pk``. Source IDs are reused, so the key includes the event time to the second."""
    return surrogate_key("transaction_id", second_stamp(event_ts)).alias(
        "transaction_pk"
    )


def stg_customer(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize names, email and gender, and convert mobile numbers to local format.

    Args:
        keep: Additional columns to pass through.
    """
    return conform(raw, CUSTOMERS).select(
        "customer_id",
        normalize_text("first_name").alias("first_name"),
        normalize_text("last_name").alias("last_name"),
        folded("email").alias("email"),
        normalize_mobile("mobile").alias("mobile"),
        folded("gender").alias("gender"),
        "date_of_birth",
        "signup_date",
        *keep,
    )


def stg_crm_interactions(raw: DataFrame, numbered_once: bool = False) -> DataFrame:
    """Add a unique surrogate key to each interaction. Source IDs repeat, so it includes a row number per ID.

    Args:
        numbered_once: Whether to materialize the numbered rows so that multiple consumers share one shuffle.
            The keys are much larger than the other columns, so each consumer computes them itself.
    """
    interactions = conform(raw, INTERACTIONS).select(*FEED_LAYOUTS[INTERACTIONS])
    staged_type = normalize_text("interaction_type", trim=False, case="lower")
    order_by = [
        "interaction_date",
        "customer_id",
        normalize_text("interaction_type", case="upper"),
        staged_type,
    ]
    numbered = number_duplicates(interactions, "interaction_id", order_by)
    return (materialize(numbered) if numbered_once else numbered).select(
        surrogate_key("interaction_id", "sequence_no").alias("interaction_pk"),
        "interaction_id",
        "customer_id",
        staged_type.alias("interaction_type"),
        "interaction_date",
    )


def stg_product_enrollments(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add a surrogate key to each enrollment from its product ID, customer ID and raw product type.

    Args:
        keep: Additional columns to pass through.
    """
    return conform(raw, ENROLLMENTS).select(
        surrogate_key("product_id", "customer_id", "product_type").alias(
            "enrollment_pk"
        ),
        "product_id",
        "customer_id",
        normalize_text("product_type").alias("product_type"),
        "enrollment_date",
        col("limit_amount").alias("credit_limit"),
        *keep,
    )


def stg_transaction_history(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add a surrogate key to each transaction and split its timestamp into a date and a time of day.

    Args:
        keep: Additional columns to pass through.
    """
    transactions = conform(raw, TRANSACTIONS).select(
        transaction_key("transaction_date"),
        "transaction_id",
        "customer_id",
        "product_id",
        "transaction_amount",
        "closing_balance",
        col("transaction_date").alias("transaction_ts"),
        *keep,
    )
    return split_timestamp(
        transactions, "transaction_ts", "transaction_date", "transaction_time"
    )


# Maps each feed to its staging model. The function name is also the model name.
STAGING_MODELS = {
    CUSTOMERS: stg_customer,
    INTERACTIONS: stg_crm_interactions,
    ENROLLMENTS: stg_product_enrollments,
    TRANSACTIONS: stg_transaction_history,
}
