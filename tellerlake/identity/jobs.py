"""Identity resolution jobs that link customer ids belonging to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.identity import clusters, matching
from tellerlake.models.events import activity_events
from tellerlake.models.staging import stg_customer
from tellerlake.settings import DEFAULTS, Settings
from tellerlake.sources.feeds import Feeds
from tellerlake.sources.warehouse import SILVER, Warehouse


def unified_customer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a stable key from personal details, for use where customer ids are not stable."""
    return matching.derive_unified_customer_key(Feeds(spark, data_dir).customers)


def duplicate_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate customers by exact birth date and fuzzy name match."""
    return matching.find_duplicate_pairs(Feeds(spark, data_dir).customers)


def customer_identity_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster customer ids transitively linked by shared contact details and write the mapping to silver."""
    mapping = clusters.build_identity_clusters(
        stg_customer(Feeds(spark, data_dir).customers)
    )
    return Warehouse(spark, settings.warehouse_dir).write_table(
        SILVER, "customer_identity_clusters", mapping
    )


def unified_customer_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one profile per identity cluster, aggregating activity and accounts across its customer ids."""
    feeds = Feeds(spark, data_dir)
    return clusters.build_cluster_profiles(
        customer_identity_clusters(spark, data_dir, settings),
        stg_customer(feeds.customers),
        feeds.enrollments,
        activity_events(feeds.transactions, feeds.interactions),
        settings.window,
    )
