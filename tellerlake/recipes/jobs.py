"""Example jobs for the building blocks that have no dedicated job elsewhere.

Each job applies one building block to a full feed and can serve as a template for a custom model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, year

from tellerlake.functions import aggregates, dates, keys, money, text
from tellerlake.incremental import high_water
from tellerlake.models import dimensions, staging
from tellerlake.models.star import StarSchema
from tellerlake.models.vocabulary import CREDIT_CARD
from tellerlake.operators import joins, ordered, repair, rows, scd2, versions
from tellerlake.quality import rules
from tellerlake.settings import DEFAULTS, Settings
from tellerlake.sources import bronze, delimited, warehouse
from tellerlake.sources.feeds import (
    ENROLLMENTS,
    FEED_LAYOUTS,
    INTERACTIONS,
    LANDING_LINES,
    LEGACY_HISTORY,
    Feeds,
)


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the enrollment files with their declared schema."""
    landing_dir = _restore_feed(spark, data_dir, ENROLLMENTS)
    return delimited.read_delimited(spark, landing_dir, FEED_LAYOUTS[ENROLLMENTS])


def read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the interaction files into a new warehouse and read the bronze table by feed name."""
    target_warehouse = warehouse.Warehouse(spark)
    bronze.load_feed(
        target_warehouse, _restore_feed(spark, data_dir, INTERACTIONS), INTERACTIONS
    )
    return target_warehouse.read_source(INTERACTIONS)


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the interaction feed to an ORC table partitioned by year and read it back from the catalog."""
    target_warehouse = warehouse.Warehouse(spark, file_format="orc", listed=True)
    interactions = Feeds(spark, data_dir).interactions.withColumn(
        "year", year("interaction_date")
    )
    target_warehouse.write_table(warehouse.BRONZE, INTERACTIONS, interactions, "year")
    return spark.table(
        target_warehouse.catalog_name(warehouse.BRONZE, INTERACTIONS)
    ).drop("year")


def create_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staged enrollments as a view and count them by product type in SQL."""
    warehouse.create_view(
        staging.stg_product_enrollments(Feeds(spark, data_dir).enrollments),
        "stg_product_enrollments",
    )
    return spark.sql(
        "SELECT product_type, count(*) AS enrollments FROM stg_product_enrollments GROUP BY product_type"
    )


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast enrollment columns to their warehouse types and rename ``limit_amount`` to ``credit_limit``."""
    types = {
        "product_id": "string",
        "enrollment_date": "timestamp_ntz",
        "limit_amount": money.AMOUNT_TYPE,
    }
    return rows.cast_columns(
        Feeds(spark, data_dir).enrollments, types, {"limit_amount": "credit_limit"}
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct raw spellings and the rows for each normalized transaction status."""
    status = text.normalize_text("status", case="lower").alias("folded_status")
    spelling_count = count_distinct("status").alias("spellings")
    return (
        Feeds(spark, data_dir)
        .transactions.groupBy(status)
        .agg(spelling_count, count("*").alias("row_count"))
    )


def clean_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the punctuation from every mobile number."""
    return Feeds(spark, data_dir).customers.select(
        "customer_id", "mobile", text.clean_phone("mobile").alias("digits")
    )


def localize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the local format of each cleaned mobile number."""
    return clean_phone(spark, data_dir).withColumn(
        "local_form", text.localize_phone("digits")
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build enrollment surrogate keys from product and customer IDs only, so product type spelling has no effect."""
    key = keys.surrogate_key("product_id", "customer_id").alias("holding_pk")
    return Feeds(spark, data_dir).enrollments.select(key, "product_id", "customer_id")


def split_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each transaction timestamp into date and time-of-day columns."""
    transactions = Feeds(spark, data_dir).transactions.select(
        "transaction_id", "transaction_date"
    )
    return rows.split_timestamp(
        transactions, "transaction_date", "event_date", "event_time"
    )


def drop_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop interactions with a blank type."""
    return rows.drop_blank(Feeds(spark, data_dir).interactions, "interaction_type")


def drop_zero_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep transactions with a non-zero amount."""
    return rows.drop_zero_amounts(
        Feeds(spark, data_dir).transactions, "transaction_amount"
    )


def trailing_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep transactions dated within the activity window."""
    return rows.trailing_window(
        Feeds(spark, data_dir).transactions,
        "transaction_date",
        settings.business_date,
        settings.window_days,
    )


def sequence_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the records for each transaction ID in arrival order."""
    transactions = Feeds(spark, data_dir).transactions.select(
        "transaction_id", "landed_at", "status"
    )
    return ordered.number_duplicates(
        transactions, "transaction_id", ["landed_at", "status"], "delivery_no"
    )


def scd2_close_deleted(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Close the legacy SCD2 versions of customers missing from the current snapshot."""
    feeds = Feeds(spark, data_dir)
    return scd2.scd2_close_deleted(
        feeds.read(LEGACY_HISTORY), feeds.customers, "customer_id", settings.run_ts
    )


def with_current_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the current versions in the legacy history."""
    return versions.with_current_flag(Feeds(spark, data_dir).read(LEGACY_HISTORY))


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions in the legacy history."""
    return versions.current_rows(Feeds(spark, data_dir).read(LEGACY_HISTORY))


def rows_after_high_water(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return transactions past the high-water mark of a target loaded through the last month end."""
    transactions = Feeds(spark, data_dir).transactions
    target_df = transactions.filter(
        dates.day_of("landed_at") <= settings.closed_months.last
    )
    return high_water.rows_after_high_water(transactions, target_df, "landed_at")


def lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the date and time dimension keys for each transaction."""
    transactions = split_timestamp(spark, data_dir)
    dim_date = dimensions.dim_date(spark)
    dim_time = dimensions.dim_time(spark)
    with_date_key = joins.lookup_key(
        transactions,
        dim_date,
        {"event_date": "date"},
        "date_pk",
        "event_date_pk",
        fixed_size=True,
    )
    return joins.lookup_key(
        with_date_key,
        dim_time,
        {"event_time": "time_label"},
        "time_pk",
        "event_time_pk",
        fixed_size=True,
    )


def resolve_event_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve the date keys in the interaction fact table to dates."""
    fact = StarSchema(spark, data_dir, settings).fact_interactions
    return joins.resolve_event_date(
        fact, dimensions.dim_date(spark), "interaction_date_pk"
    )


def point_in_time_join(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each enrollment to the customer's email as of the enrollment date."""
    star = StarSchema(spark, data_dir, settings)
    columns = {"customer_valid_from": "valid_from", "email": "email"}
    return joins.point_in_time_join(
        star.feeds.enrollments,
        star.dim_customer,
        "customer_id",
        dates.start_of_day("enrollment_date"),
        columns,
    )


def join_current(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the interactions of known customers to their current mobile numbers."""
    star = StarSchema(spark, data_dir, settings)
    mobile_numbers = star.dim_customer.select("customer_id", "mobile", "valid_to")
    return joins.join_current(
        star.feeds.interactions, mobile_numbers, "customer_id"
    ).drop("valid_to")


def attach_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction and interaction counts for each customer in the current snapshot."""
    feeds = Feeds(spark, data_dir)
    customers = (
        rows.drop_missing(feeds.customers, "customer_id")
        .select("customer_id")
        .distinct()
    )
    events = {"transactions": feeds.transactions, "interactions": feeds.interactions}
    counts = (
        feed.groupBy("customer_id").agg(count("*").alias(name))
        for name, feed in events.items()
    )
    return joins.attach_metrics(customers, counts, "customer_id", zero=events)


def activity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers in the current snapshot who have ever had a transaction or an interaction."""
    flag = aggregates.activity_flag("transactions", "interactions").alias("ever_active")
    return attach_metrics(spark, data_dir).select("customer_id", flag)


def distinct_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct product types per customer in the current enrollment snapshot."""
    return (
        Feeds(spark, data_dir)
        .enrollments.groupBy("customer_id")
        .agg(aggregates.distinct_list("product_type").alias("product_types"))
    )


def conditional_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the credit card limits per customer in the current enrollment snapshot."""
    limits = aggregates.conditional_sum(
        money.to_decimal_amount("limit_amount"),
        text.folded("product_type") == CREDIT_CARD,
    )
    return (
        Feeds(spark, data_dir)
        .enrollments.groupBy("customer_id")
        .agg(limits.alias("card_limits"))
    )


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the legacy history with built-in data quality rules and two custom rules."""
    feeds = Feeds(spark, data_dir)
    ends_after_start = rules.RowRule(
        "ends_after_start", lambda end_col: col(end_col) <= col("valid_from")
    )
    no_overlap = rules.TableRule(
        "no_overlap",
        lambda history, key, _tables: repair.overlapping_versions(history, key),
    )
    suite = rules.declare_checks(
        "history",
        customer_id=[
            rules.NOT_NULL,
            rules.foreign_key("customers", "customer_id"),
            no_overlap,
        ],
        mobile=[rules.MOBILE_FORMAT],
        valid_to=[ends_after_start],
    )
    return rules.run_checks(
        {"history": feeds.read(LEGACY_HISTORY), "customers": feeds.customers}, suite
    )


def _restore_feed(spark: SparkSession, data_dir: str, feed: str) -> str:
    return bronze.restore_landing(Feeds(spark, data_dir).read(LANDING_LINES), [feed])
