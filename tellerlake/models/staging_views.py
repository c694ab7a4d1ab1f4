"""The staging models as catalog views for SQL-only consumers.

A persistent view must be defined in SQL and cannot be created from a DataFrame. Tests verify that
these views match the functions in ``staging``. Warehouse builds use those functions because they
also handle key skew.
"""

from __future__ import annotations

from collections.abc import Mapping

from tellerlake.functions.keys import KEY_SEPARATOR, NULL_KEY_PART
from tellerlake.sources.casts import conformed_columns
from tellerlake.sources.feeds import CUSTOMERS, ENROLLMENTS, INTERACTIONS, TRANSACTIONS


def _surrogate_key_sql(*parts: str) -> str:
    parts_sql = ", ".join(
        f"coalesce(CAST({part} AS STRING), '{NULL_KEY_PART}')" for part in parts
    )
    return f"md5(concat_ws('{KEY_SEPARATOR}', {parts_sql}))"


_INTERACTION_ROW_NUMBER = (
    "row_number() OVER (PARTITION BY interaction_id "
    "ORDER BY interaction_date, customer_id, upper(trim(interaction_type)), lower(interaction_type))"
)
_EVENT_SECOND = "left(CAST(transaction_date AS STRING), 19)"
_EVENT_STAMP = f"translate({_EVENT_SECOND}, '-: ', '')"

_SELECT_LISTS = {
    CUSTOMERS: [
        "customer_id",
        "trim(first_name) AS first_name",
        "trim(last_name) AS last_name",
        "lower(trim(email)) AS email",
        "regexp_replace(nullif(regexp_replace(mobile, '[^0-9+]', ''), ''), '^[+]?63', '0') AS mobile",
        "lower(trim(gender)) AS gender",
        "date_of_birth",
        "signup_date",
    ],
    INTERACTIONS: [
        f"{_surrogate_key_sql('interaction_id', _INTERACTION_ROW_NUMBER)} AS interaction_pk",
        "interaction_id",
        "customer_id",
        "lower(interaction_type) AS interaction_type",
        "interaction_date",
    ],
    ENROLLMENTS: [
        f"{_surrogate_key_sql('product_id', 'customer_id', 'product_type')} AS enrollment_pk",
        "product_id",
        "customer_id",
        "trim(product_type) AS product_type",
        "enrollment_date",
        "limit_amount AS credit_limit",
    ],
    TRANSACTIONS: [
        f"{_surrogate_key_sql('transaction_id', _EVENT_STAMP)} AS transaction_pk",
        "transaction_id",
        "customer_id",
        "product_id",
        "transaction_amount",
        "closing_balance",
        "transaction_date AS transaction_ts",
        "CAST(transaction_date AS DATE) AS transaction_date",
        f"right({_EVENT_SECOND}, 8) AS transaction_time",
    ],
}


def staging_query(feed: str, relation: str, stored_types: Mapping[str, str]) -> str:
    """Build the SQL that stages a feed from a ``relation`` with the given column types."""
    cast_query = (
        f"SELECT {', '.join(conformed_columns(stored_types, feed))} FROM {relation}"
    )
    return f"SELECT {', '.join(_SELECT_LISTS[feed])} FROM ({cast_query})"
