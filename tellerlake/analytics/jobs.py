"""Jobs that report on customers, accounts, products and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tellerlake.analytics import (
    accounts,
    audit,
    contacts,
    engagement,
    ledger,
    onboarding,
    products,
    settlement,
    sketches,
    timeline,
    value,
)
from tellerlake.functions.dates import DayRange
from tellerlake.functions.keys import CALENDAR
from tellerlake.models.events import activity_events, movements
from tellerlake.models.snapshots import CUSTOMER_ATTRIBUTES
from tellerlake.models.star import StarSchema
from tellerlake.operators.rows import union_with_labels
from tellerlake.settings import DEFAULTS, Settings
from tellerlake.sources.feeds import EVENT_FEEDS, Feeds
from tellerlake.sources.warehouse import GOLD, SILVER, Warehouse

LOOKBACK_DAYS = (7, 30, 90, 365)


def activity_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate each customer's transactions and contacts over the trailing 7, 30, 90 and 365 days."""
    return engagement.activity_windows(
        _load_activity_events(spark, data_dir), settings.business_date, LOOKBACK_DAYS
    )


def daily_active_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count active, gained and lapsed customers per day."""
    return engagement.daily_active_customers(
        _load_activity_events(spark, data_dir),
        settings.reported_days,
        settings.window_days,
    )


def activity_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each customer's activity into spells to show lapses and reactivations."""
    return engagement.activity_spells(
        _load_activity_events(spark, data_dir),
        settings.business_date,
        settings.window_days,
    )


def signup_cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly retention for each signup cohort."""
    return engagement.compute_cohort_retention(
        Feeds(spark, data_dir).customers,
        _load_activity_events(spark, data_dir),
        settings.reported_days,
    )


def onboarding_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track each signup cohort's conversion to a first account, a first transaction and an additional account."""
    feeds = Feeds(spark, data_dir)
    return onboarding.onboarding_funnel(
        feeds.customers,
        feeds.enrollments,
        movements(feeds.transactions),
        settings.reported_days,
    )


def repeat_contact_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the 7-day repeat contact rate by month and channel."""
    return contacts.repeat_contact_rate(
        Feeds(spark, data_dir).interactions, settings.business_date
    )


def enrollment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each enrollment to the customer's last contact in a 30-day lookback window."""
    feeds = Feeds(spark, data_dir)
    return contacts.enrollment_attribution(feeds.enrollments, feeds.interactions)


def rfm_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value in the activity window."""
    return value.rfm_scores(
        movements(Feeds(spark, data_dir).transactions), settings.window
    )


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime value and measure value concentration."""
    return value.rank_by_lifetime_value(Feeds(spark, data_dir).transactions)


def customer_segment_cube(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize all customers by gender, age and number of products, with all subtotals."""
    return value.build_segment_cube(
        StarSchema(spark, data_dir, settings).profiles(), settings.business_date
    )


def credit_utilization(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each credit card's outstanding balance with its limit."""
    feeds = Feeds(spark, data_dir)
    return accounts.credit_utilization(
        feeds.enrollments, feeds.transactions, settings.business_date
    )


def monthly_account_balances(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write a monthly balance snapshot per account, carrying balances forward over inactive days."""
    snapshot = accounts.compute_monthly_balances(
        Feeds(spark, data_dir).transactions, settings.closed_months
    )
    warehouse = Warehouse(spark, settings.warehouse_dir)
    return warehouse.write_table(
        GOLD, "monthly_account_balances", snapshot, "month_start"
    )


def customer_net_position(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's deposits, debts and net position, splitting joint balances between holders."""
    feeds = Feeds(spark, data_dir)
    return accounts.compute_net_positions(
        feeds.enrollments, feeds.transactions, settings.business_date
    )


def pending_settlement_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure settlement lag for pending transactions and list those that remain unsettled."""
    return settlement.compute_settlement_lags(
        Feeds(spark, data_dir).transactions, settings.business_date
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find accounts unused for a year and flag holders who are still active elsewhere."""
    feeds = Feeds(spark, data_dir)
    return accounts.dormant_accounts(
        feeds.enrollments, feeds.transactions, feeds.interactions, settings.window
    )


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which product types are held together, to guide cross-selling."""
    return products.product_affinity(Feeds(spark, data_dir).enrollments)


def credit_exposure_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track enrollments, holders and total limits by product type at each month end."""
    return products.compute_exposure_history(
        StarSchema(spark, data_dir, settings).enrollment_history, settings.closed_months
    )


def transaction_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up transactions by period and point-in-time product type, with subtotals."""
    star = StarSchema(spark, data_dir, settings)
    return ledger.transaction_rollup(
        star.feeds.transactions, star.dim_product, CALENDAR
    )


def hourly_transaction_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report transaction volume by weekday and hour, with the peak date for each slot."""
    return ledger.compute_hourly_profile(
        Feeds(spark, data_dir).transactions,
        DayRange(CALENDAR.first, settings.business_date),
    )


def customer_attribute_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List customer attribute changes with their timestamps and old and new values."""
    return audit.get_attribute_changes(
        StarSchema(spark, data_dir, settings).customer_history,
        "customer_id",
        CUSTOMER_ATTRIBUTES,
    )


def enrollment_lifecycle_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Derive account opening, limit change, closure and reopening events."""
    return audit.get_lifecycle_events(
        StarSchema(spark, data_dir, settings).enrollment_history
    )


def snapshot_run_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count changes per run and history table to help detect truncated or reformatted source files."""
    star = StarSchema(spark, data_dir, settings)
    summaries = {
        "snp_customer": audit.summarize_runs(star.customer_history, "customer_id"),
        "snp_product_enrollments": audit.summarize_runs(
            star.enrollment_history, "enrollment_pk"
        ),
    }
    return union_with_labels("snapshot", summaries)


def customer_timeline_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export one JSON document per customer with their 20 latest events, and read the events back."""
    feeds = Feeds(spark, data_dir)
    documents = timeline.build_timeline_documents(
        feeds.transactions,
        feeds.interactions,
        feeds.enrollments,
        settings.business_date,
    )
    # Skip the catalog view, which would make every reader scan all the JSON to infer the schema.
    warehouse = Warehouse(spark, settings.warehouse_dir, "json", listed=False)
    stored_documents = warehouse.write_table(GOLD, "customer_timelines", documents)
    return stored_documents.select("customer_id", inline("events"))


def approx_active_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write daily sketches and use them to estimate active customers per day and lookback window."""
    daily_sketches = sketches.daily_customer_sketches(
        _load_activity_events(spark, data_dir)
    )
    stored_sketches = Warehouse(spark, settings.warehouse_dir).write_table(
        SILVER, "daily_customer_sketches", daily_sketches
    )
    return sketches.estimate_active_customers(
        stored_sketches, settings.reported_days, LOOKBACK_DAYS
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly transaction amount quantiles for credits and debits."""
    return sketches.estimate_amount_quantiles(Feeds(spark, data_dir).transactions)


def approx_busiest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter customers in each event feed, with estimated row counts."""
    feeds = Feeds(spark, data_dir)
    return sketches.find_heavy_hitters(
        union_with_labels("feed", {name: feeds.read(name) for name in EVENT_FEEDS})
    )


def _load_activity_events(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    return activity_events(feeds.transactions, feeds.interactions)
