"""Jobs that validate the warehouse and report data quality issues for the source teams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tellerlake.models import dimensions, facts, mart, staging
from tellerlake.models.star import StarSchema
from tellerlake.models.vocabulary import CHANNELS, GENDERS, PAYABLE_STATUSES
from tellerlake.operators.repair import overlapping_versions
from tellerlake.operators.rows import union_with_labels, union_all
from tellerlake.quality import checks, reconciliation, suites
from tellerlake.quality.feed_checks import EXPECTATIONS
from tellerlake.quality.profile import column_profile
from tellerlake.quality.rules import Tables, run_checks
from tellerlake.session import run_concurrently
from tellerlake.settings import DEFAULTS, Settings
from tellerlake.sources.feeds import (
    ENROLLMENT_EXTRACTS,
    EVENT_FEEDS,
    LEGACY_HISTORY,
    Feeds,
)
from tellerlake.sources.folders import materialize
from tellerlake.sources.warehouse import AUDIT, Warehouse


def staging_test_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the test suite for the four staging models and write the report."""
    report_df = run_checks(
        _staging_models(Feeds(spark, data_dir)), suites.STAGING_SUITE
    )
    return Warehouse(spark, settings.warehouse_dir).write_table(
        AUDIT, "staging_test_report", report_df
    )


def dimension_test_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the test suite for the five dimensions and write the report."""
    star = StarSchema(spark, data_dir, settings)
    tables = {
        **_dimensions(star),
        "dim_interactions": dimensions.dim_interactions(star.staged_interactions),
    }
    return star.warehouse.write_table(
        AUDIT, "dimension_test_report", run_checks(tables, suites.DIMENSION_SUITE)
    )


def fact_and_mart_test_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the key, accepted-value and relationship checks for the facts and the mart, and write the report."""
    star = StarSchema(spark, data_dir, settings)
    dims = _dimensions(star)
    # The enrollment fact fans out across an account's holders, so check each side of the join as weighted rows.
    enrollments_df = materialize(
        facts.count_fact_rows_per_enrollment(
            star.staged_enrollments, dims["dim_product"]
        )
    )
    versions_df = facts.count_fact_rows_per_version(
        star.staged_enrollments, dims["dim_product"]
    )
    metric_dfs = [
        mart.compute_transaction_metrics(star.fact_transactions, settings.window),
        mart.compute_interaction_activity(star.fact_interactions, settings.window),
        mart.compute_product_holdings(enrollments_df, dims["dim_product"], "fact_rows"),
    ]
    tables = {
        **dims,
        "fact_transactions": star.fact_transactions,
        "fact_interactions": star.fact_interactions,
        "fact_product_enrollments": union_all([enrollments_df, versions_df]),
        "customer_360": mart.filter_active_profiles(
            mart.build_customer_profiles(dims["dim_customer"], metric_dfs)
        ),
    }
    report_df = run_checks(
        tables,
        suites.FACT_AND_MART_SUITE,
        weights={"fact_product_enrollments": "fact_rows"},
    )
    return star.warehouse.write_table(AUDIT, "fact_and_mart_test_report", report_df)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List feed rows with a null in a required column."""
    feeds = Feeds(spark, data_dir).current()
    return union_with_labels(
        "feed",
        {name: EXPECTATIONS[name].missing_values(df) for name, df in feeds.items()},
    )


def check_no_future_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List feed rows dated after the business date."""
    feeds = Feeds(spark, data_dir).current()
    as_of = settings.business_date
    return union_with_labels(
        "feed",
        {
            name: EXPECTATIONS[name].future_dates(df, as_of)
            for name, df in feeds.items()
        },
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the staging models with their row counts."""
    models = _staging_models(Feeds(spark, data_dir))

    def find_duplicates(model: str, column: str) -> DataFrame:
        duplicates_df = checks.check_unique(models[model], [column])
        return duplicates_df.select(
            *_check_label_columns(model, column),
            col(column).cast("string").alias("key_value"),
            "row_count",
        )

    return union_all(
        [
            find_duplicates("stg_customer", "customer_id"),
            find_duplicates("stg_product_enrollments", "enrollment_pk"),
            find_duplicates("stg_product_enrollments", "product_id"),
            find_duplicates("stg_transaction_history", "transaction_pk"),
            find_duplicates("stg_crm_interactions", "interaction_id"),
        ]
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List genders and interaction types that are not among the accepted values."""
    models = _staging_models(Feeds(spark, data_dir))

    def find_invalid_values(
        model: str, column: str, accepted_values: Sequence[str]
    ) -> DataFrame:
        invalid_df = checks.check_accepted_values(
            models[model], column, accepted_values
        )
        return invalid_df.select(
            *_check_label_columns(model, column),
            col(column).alias("bad_value"),
            "row_count",
        )

    invalid_genders_df = find_invalid_values("stg_customer", "gender", GENDERS)
    return invalid_genders_df.unionByName(
        find_invalid_values("stg_crm_interactions", "interaction_type", CHANNELS)
    )


def check_relationships(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List fact rows that reference a customer or account with no version in its dimension."""
    star = StarSchema(spark, data_dir, settings)
    dims = _dimensions(star)
    parents = {"customer_id": dims["dim_customer"], "product_id": dims["dim_product"]}

    def find_orphans(
        fact_df: DataFrame, model: str, id_column: str, column: str
    ) -> DataFrame:
        keys_df = fact_df.select(
            col(id_column).alias("record_id"), col(column).alias("missing_id")
        )
        orphans_df = checks.check_relationships(
            keys_df, "missing_id", parents[column], column
        )
        return orphans_df.select(
            *_check_label_columns(model, column), "record_id", "missing_id"
        )

    # The enrollment fact fans out across an account's holders, so build it only for unmatched customers.
    unmatched_df = checks.check_relationships(
        star.staged_enrollments, "customer_id", dims["dim_customer"], "customer_id"
    )
    enrollments_df = facts.fact_product_enrollments(unmatched_df, dims["dim_product"])
    return union_all(
        [
            find_orphans(
                star.fact_transactions,
                "fact_transactions",
                "transaction_id",
                "customer_id",
            ),
            find_orphans(
                star.fact_transactions,
                "fact_transactions",
                "transaction_id",
                "product_id",
            ),
            find_orphans(
                star.fact_interactions,
                "fact_interactions",
                "interaction_id",
                "customer_id",
            ),
            enrollments_df.select(
                *_check_label_columns("fact_product_enrollments", "customer_id"),
                col("product_id").alias("record_id"),
                col("customer_id").alias("missing_id"),
            ),
        ]
    )


def check_mobile_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose mobile number is not in local format after normalization."""
    mobiles_df = Feeds(spark, data_dir).customers.select(
        "customer_id",
        col("mobile").alias("raw_mobile"),
        staging.normalize_mobile("mobile").alias("mobile"),
    )
    return checks.check_mobile_format(mobiles_df, "mobile")


def check_payable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List settled or pending transactions with a zero or null amount."""
    transactions_df = Feeds(spark, data_dir).transactions
    invalid_df = checks.check_payable_amounts(
        transactions_df, "transaction_amount", "status", PAYABLE_STATUSES
    )
    txn_ts = col("transaction_date").alias("transaction_ts")
    return invalid_df.select(
        "transaction_id",
        "customer_id",
        "product_id",
        txn_ts,
        "status",
        "transaction_amount",
    )


def check_scd2_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """List legacy SCD2 versions that overlap an earlier version of the same customer."""
    return overlapping_versions(
        Feeds(spark, data_dir).read(LEGACY_HISTORY), "customer_id"
    )


def check_freshness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Grade each feed's freshness by the age of its latest row."""
    feeds = Feeds(spark, data_dir).current()
    now = settings.run_ts
    return union_with_labels(
        "feed",
        {name: EXPECTATIONS[name].freshness(df, now) for name, df in feeds.items()},
    )


def check_account_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who transacted on an account without being listed as a holder in any enrollment extract."""
    feeds = Feeds(spark, data_dir)
    all_enrollments_df = union_all([feeds.enrollments, feeds.read(ENROLLMENT_EXTRACTS)])
    return reconciliation.non_holder_account_activity(
        feeds.transactions, all_enrollments_df
    )


def check_closed_account_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find accounts that had transactions while no longer listed in the enrollment extracts."""
    star = StarSchema(spark, data_dir, settings)
    return reconciliation.closed_account_activity(
        star.feeds.transactions, star.dim_product
    )


def check_load_volumes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Grade each nightly event feed load by row count to detect missing, partial and duplicate loads."""
    feeds = Feeds(spark, data_dir)
    days = settings.reported_days
    grades = {
        name: checks.check_load_volumes(feeds.read(name), "landed_at", days)
        for name in EVENT_FEEDS
    }
    return union_with_labels("feed", grades)


def mart_control_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute control totals that reconcile the transaction feed's row counts and amounts to the mart."""
    star = StarSchema(spark, data_dir, settings)
    return reconciliation.control_totals(
        star.feeds.transactions, star.dim_customer, settings.window
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the four feeds for nulls, blanks, cardinality, skew and length."""
    feeds = Feeds(spark, data_dir).current()
    return union_with_labels(
        "feed", {name: column_profile(df) for name, df in feeds.items()}
    )


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger entries whose balance differs from the previous balance plus the transaction amount."""
    return reconciliation.balance_breaks(Feeds(spark, data_dir).transactions)


def _staging_models(feeds: Feeds) -> Tables:
    return {
        "stg_customer": staging.stg_customer(feeds.customers),
        "stg_crm_interactions": staging.stg_crm_interactions(feeds.interactions),
        "stg_product_enrollments": staging.stg_product_enrollments(feeds.enrollments),
        "stg_transaction_history": staging.stg_transaction_history(feeds.transactions),
    }


def _dimensions(star: StarSchema) -> Tables:
    """Return the dimensions the facts reference. SCD2 dimensions are materialized for reuse across checks."""
    spark = star.feeds.spark
    customers_df, products_df = run_concurrently(
        spark,
        [lambda: materialize(star.dim_customer), lambda: materialize(star.dim_product)],
    )
    return {
        "dim_customer": customers_df,
        "dim_product": products_df,
        "dim_date": dimensions.dim_date(spark),
        "dim_time": dimensions.dim_time(spark),
    }


def _check_label_columns(model: str, column: str) -> list[Column]:
    return [lit(model).alias("model"), lit(column).alias("column_name")]
