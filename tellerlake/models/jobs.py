"""Jobs that build one model each. Jobs that write a table return the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.models import dimensions, facts, mart, staging
from tellerlake.models.snapshots import (
    SNP_CUSTOMER,
    SNP_PRODUCT_ENROLLMENTS,
    Snapshot,
    StoredHistory,
)
from tellerlake.models.star import StarSchema
from tellerlake.session import run_concurrently
from tellerlake.settings import DEFAULTS, Settings
from tellerlake.sources.feeds import Feeds
from tellerlake.sources.warehouse import GOLD, SILVER, Warehouse, create_view


def stg_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the customer feed as a view with normalized text and mobile numbers in local format."""
    return create_view(
        staging.stg_customer(Feeds(spark, data_dir).customers), "stg_customer"
    )


def stg_crm_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the interaction feed as a view with a unique key per row."""
    return create_view(
        staging.stg_crm_interactions(Feeds(spark, data_dir).interactions),
        "stg_crm_interactions",
    )


def stg_product_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the enrollment feed as a view with enrollment keys and credit limits."""
    return create_view(
        staging.stg_product_enrollments(Feeds(spark, data_dir).enrollments),
        "stg_product_enrollments",
    )


def stg_transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the transaction feed as a view with keys, dates and times of day."""
    return create_view(
        staging.stg_transaction_history(Feeds(spark, data_dir).transactions),
        "stg_transaction_history",
    )


def snp_customer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the customer SCD2 history through today's extract."""
    return _refresh_history(SNP_CUSTOMER, Feeds(spark, data_dir), settings)


def snp_product_enrollments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the enrollment SCD2 history through today's extract, closing deleted enrollments."""
    return _refresh_history(SNP_PRODUCT_ENROLLMENTS, Feeds(spark, data_dir), settings)


def dim_customer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the customer dimension with all customer versions, flagging the current ones."""
    star = StarSchema(spark, data_dir, settings)
    return star.warehouse.write_table(SILVER, "dim_customer", star.dim_customer)


def dim_product(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the product dimension with all enrollment versions, flagging the current ones."""
    star = StarSchema(spark, data_dir, settings)
    return star.warehouse.write_table(SILVER, "dim_product", star.dim_product)


def dim_interactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the interaction dimension with all interactions that have a type."""
    star = StarSchema(spark, data_dir, settings)
    return star.warehouse.write_table(
        SILVER,
        "dim_interactions",
        dimensions.dim_interactions(star.staged_interactions),
    )


def fact_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the transaction fact, adding date and time keys and partitioning by month."""
    star = StarSchema(spark, data_dir, settings)
    fact = facts.with_month(star.fact_transactions)
    partition_col = facts.TRANSACTION_MONTH
    return star.warehouse.write_table(
        SILVER, "fact_transactions", fact, partition_col
    ).drop(partition_col)


def fact_interactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the interaction fact, adding a date key and a count measure."""
    star = StarSchema(spark, data_dir, settings)
    return star.warehouse.write_table(
        SILVER, "fact_interactions", star.fact_interactions
    )


def fact_product_enrollments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the enrollment fact, joining the product versions valid on each enrollment date."""
    star = StarSchema(spark, data_dir, settings)
    fact = facts.fact_product_enrollments(star.staged_enrollments, star.dim_product)
    return star.warehouse.write_table(SILVER, "fact_product_enrollments", fact)


def transactions_with_versions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each transaction to the customer and product versions valid at its event time."""
    star = StarSchema(spark, data_dir, settings)
    customers, products, hot_enrollment_accounts = run_concurrently(
        spark,
        [
            lambda: star.dim_customer,
            lambda: star.dim_product,
            lambda: star.often_listed_accounts,
        ],
    )
    return facts.transactions_with_versions(
        star.fact_transactions, customers, products, hot_enrollment_accounts
    )


def interactions_with_versions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each interaction to the customer's email and mobile number as of that day."""
    star = StarSchema(spark, data_dir, settings)
    return facts.join_customer_versions(star.staged_interactions, star.dim_customer)


def transaction_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the count and net amount of each customer's non-zero transactions in the activity window."""
    return StarSchema(spark, data_dir, settings).transaction_activity


def interaction_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the count and latest date of each customer's interactions in the activity window."""
    return mart.compute_interaction_activity(
        StarSchema(spark, data_dir, settings).fact_interactions, settings.window
    )


def product_holdings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account holder's current products and total credit card limit."""
    return StarSchema(spark, data_dir, settings).holdings


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each customer's transactions, regardless of date or status."""
    return mart.lifetime_value(Feeds(spark, data_dir).transactions)


def lifetime_value_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each customer's settled transactions."""
    return mart.compute_lifetime_value_by_status(Feeds(spark, data_dir).transactions)


def customer_360(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the mart with the identity, activity, value and holdings of every active customer."""
    star = StarSchema(spark, data_dir, settings)
    return star.warehouse.write_table(
        GOLD, "customer_360", mart.filter_active_profiles(star.profiles())
    )


def customer_360_all(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the mart of all current customers, including inactive ones."""
    star = StarSchema(spark, data_dir, settings)
    return star.warehouse.write_table(
        GOLD,
        "customer_360_all",
        mart.customer_360_all(star.profiles(), settings.run_ts),
    )


def _refresh_history(snapshot: Snapshot, feeds: Feeds, settings: Settings) -> DataFrame:
    history = StoredHistory(Warehouse(feeds.spark, settings.warehouse_dir), snapshot)
    history.catch_up(
        feeds.read(snapshot.archive), feeds.read(snapshot.feed), settings.run_ts
    )
    return history.read()
