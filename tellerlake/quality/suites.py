"""Data quality test suites for the warehouse models."""

from tellerlake.models.vocabulary import CHANNELS, GENDERS
from tellerlake.quality.rules import (
    MOBILE_FORMAT,
    NOT_NULL,
    UNIQUE,
    UNIQUE_DIGEST,
    accepted_values,
    warn_only,
    declare_checks,
    foreign_key,
    unique_with,
)

PRIMARY_KEY = [NOT_NULL, UNIQUE]
HASHED_PRIMARY_KEY = [NOT_NULL, UNIQUE_DIGEST]
REQUIRED = [NOT_NULL]
FLAG = [NOT_NULL, accepted_values(True, False)]

VALID_CHANNEL = accepted_values(*CHANNELS)
DATE_FK = foreign_key("dim_date", "date_pk")
CUSTOMER_FK = foreign_key("dim_customer", "customer_id")

STAGING_SUITE = [
    *declare_checks(
        "stg_customer",
        customer_id=PRIMARY_KEY,
        gender=[accepted_values(*GENDERS)],
        mobile=[MOBILE_FORMAT],
    ),
    *declare_checks(
        "stg_crm_interactions",
        interaction_pk=HASHED_PRIMARY_KEY,
        interaction_id=REQUIRED,
        customer_id=REQUIRED,
        interaction_type=[VALID_CHANNEL],
        interaction_date=REQUIRED,
    ),
    *declare_checks(
        "stg_product_enrollments",
        enrollment_pk=HASHED_PRIMARY_KEY,
        product_id=REQUIRED,
        customer_id=REQUIRED,
        enrollment_date=REQUIRED,
    ),
    *declare_checks(
        "stg_transaction_history",
        transaction_pk=HASHED_PRIMARY_KEY,
        transaction_id=REQUIRED,
        customer_id=REQUIRED,
        product_id=REQUIRED,
        transaction_ts=REQUIRED,
    ),
]

DIMENSION_SUITE = [
    *declare_checks(
        "dim_customer", customer_id=REQUIRED, valid_from=REQUIRED, is_current=FLAG
    ),
    # Each limit change creates a new SCD2 version of the enrollment, so this uniqueness check only warns.
    *declare_checks(
        "dim_product",
        enrollment_pk=[NOT_NULL, warn_only(UNIQUE)],
        product_id=REQUIRED,
        is_current=FLAG,
    ),
    *declare_checks(
        "dim_interactions",
        interaction_pk=HASHED_PRIMARY_KEY,
        interaction_id=REQUIRED,
        interaction_type=[NOT_NULL, VALID_CHANNEL],
    ),
    *declare_checks("dim_date", date_pk=PRIMARY_KEY, date=PRIMARY_KEY),
    *declare_checks("dim_time", time_pk=PRIMARY_KEY, second_of_day=PRIMARY_KEY),
]

FACT_AND_MART_SUITE = [
    *declare_checks(
        "fact_transactions",
        transaction_pk=HASHED_PRIMARY_KEY,
        transaction_id=REQUIRED,
        transaction_date_pk=[NOT_NULL, DATE_FK],
        transaction_time_pk=[NOT_NULL, foreign_key("dim_time", "time_pk")],
        customer_id=[NOT_NULL, CUSTOMER_FK],
        product_id=[NOT_NULL, foreign_key("dim_product", "product_id")],
    ),
    *declare_checks(
        "fact_interactions",
        interaction_pk=HASHED_PRIMARY_KEY,
        interaction_date_pk=[NOT_NULL, DATE_FK],
        customer_id=[NOT_NULL, CUSTOMER_FK],
        interaction_type=[VALID_CHANNEL],
    ),
    *declare_checks(
        "fact_product_enrollments",
        customer_id=[CUSTOMER_FK],
        enrollment_date_pk=[DATE_FK],
        product_enrollment_pk=[foreign_key("dim_product", "enrollment_pk")],
    ),
    *declare_checks(
        "customer_360", customer_id=PRIMARY_KEY, is_active90=[accepted_values(True)]
    ),
]

WAREHOUSE_SUITE = [*STAGING_SUITE, *DIMENSION_SUITE, *FACT_AND_MART_SUITE]

# The enrollment_pk uniqueness check only warns, so a strict refresh adds a blocking check for duplicate versions.
STRICT_SUITE = [
    *WAREHOUSE_SUITE,
    *declare_checks("dim_product", enrollment_pk=[unique_with("valid_from")]),
]
