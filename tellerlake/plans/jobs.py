"""Jobs that span multiple warehouse layers."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from tellerlake.functions.dates import timestamp_literal
from tellerlake.incremental.landed import Backlog
from tellerlake.models.snapshots import SNAPSHOTS, SNP_CUSTOMER
from tellerlake.models.staging import STAGING_MODELS
from tellerlake.models.staging_views import staging_query
from tellerlake.operators.rows import union_with_labels
from tellerlake.plans.cast_audit import cast_report, failed_casts
from tellerlake.plans.publish import publish_runs
from tellerlake.plans.refresh import Refresh
from tellerlake.plans.schedule import published_totals, run_once
from tellerlake.settings import DEFAULTS, Settings
from tellerlake.sources import bronze
from tellerlake.sources.feeds import (
    CUSTOMER_EXTRACTS,
    FEED_LAYOUTS,
    LANDING_LINES,
    Feeds,
)
from tellerlake.sources.tables import COMPACT_PARQUET
from tellerlake.sources.warehouse import (
    AUDIT,
    BRONZE,
    GOLD,
    QUARANTINE,
    SILVER,
    STAGING,
    Warehouse,
)


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    select: Collection[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Refresh and test staging, snapshots, dimensions, facts and the mart in one restartable run."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, settings.warehouse_dir)
    sql_relations = {feed: feeds.in_sql(feed) for feed in FEED_LAYOUTS}
    return Refresh(
        warehouse, feeds.with_archives(), settings, strict, in_sql=sql_relations
    ).run(select)


def scheduled_warehouse_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill pending archived runs, then run today's, logging the totals visible to SQL readers after each.

    The data tests run once, on today's tables, as their report keeps only the latest results.
    """
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(
        spark, settings.warehouse_dir, listed=True, write_options=COMPACT_PARQUET
    )
    run_log = warehouse.table(AUDIT, "published_totals")
    reader_session = spark.newSession()
    archives = {snapshot.feed: feeds.read(snapshot.archive) for snapshot in SNAPSHOTS}

    def log_totals(run_ts: datetime) -> None:
        totals_df = published_totals(reader_session, warehouse).select(
            timestamp_literal(run_ts).alias("run_ts"), "*"
        )
        log_df = run_log.scan(run_log.stage(totals_df))
        if run_log.exists():
            log_df = log_df.unionByName(
                run_log.read().filter(col("run_ts") < timestamp_literal(run_ts))
            )
        run_log.replace(log_df)

    extract_ts = col("extract_ts")
    deliveries = union_with_labels(
        "feed",
        {feed: df.select(extract_ts).distinct() for feed, df in archives.items()},
    )
    pending_df = deliveries.filter(extract_ts < timestamp_literal(settings.run_ts))
    if run_log.exists():
        pending_df = pending_df.join(
            run_log.read(), extract_ts == col("run_ts"), "left_anti"
        )
    runs = (
        pending_df.groupBy(extract_ts)
        .agg(collect_set("feed"))
        .orderBy(extract_ts)
        .collect()
    )
    backlog = Backlog(
        feeds.transactions, [*(run.extract_ts for run in runs), settings.run_ts]
    )
    for run_ts, delivered_feeds in runs:
        run_filter = extract_ts == timestamp_literal(run_ts)
        extracts = {
            feed: archives[feed].filter(run_filter).drop("extract_ts")
            for feed in delivered_feeds
        }
        run_once(
            warehouse,
            run_ts,
            extracts,
            feeds,
            window_days=settings.window_days,
            suite=[],
            backlog=backlog,
        )
        log_totals(run_ts)
    current_extracts = {feed: feeds.read(feed) for feed in archives}
    run_once(
        warehouse,
        settings.run_ts,
        current_extracts,
        feeds,
        settings.business_date,
        settings.window_days,
        backlog=backlog,
    )
    log_totals(settings.run_ts)
    return run_log.read()


def inferred_landing_to_staging(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the landing files with schema inference, stage them with the declared types, and report failed casts."""
    warehouse = Warehouse(spark, settings.warehouse_dir, listed=True)
    landing = bronze.restore_landing(Feeds(spark, data_dir).read(LANDING_LINES))
    bronze_dfs = bronze.load_bronze(warehouse, landing, infer=True)
    for feed, stage in STAGING_MODELS.items():
        query = staging_query(
            feed, warehouse.catalog_name(BRONZE, feed), dict(bronze_dfs[feed].dtypes)
        )
        warehouse.define_view(STAGING, stage.__name__, query)
    failures_df = warehouse.write_table(
        QUARANTINE, "failed_casts", failed_casts(bronze_dfs)
    )
    return cast_report(
        bronze_dfs,
        {feed: stage(bronze_dfs[feed]) for feed, stage in STAGING_MODELS.items()},
        failures_df,
    )


def landing_to_customer_360(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a warehouse from only the archived landing files and return the ``customer_360`` mart."""
    warehouse = Warehouse(spark, settings.warehouse_dir)
    sources = bronze.load_bronze(
        warehouse, bronze.restore_landing(Feeds(spark, data_dir).read(LANDING_LINES))
    )
    Refresh(warehouse, sources, settings).run()
    return warehouse.table(GOLD, "customer_360").read()


def publish_checked(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each customer extract only if its key checks pass, and return the audit results of all runs."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse(spark, settings.warehouse_dir)
    extracts, runs = SNP_CUSTOMER.staged_runs(
        feeds.read(CUSTOMER_EXTRACTS), feeds.customers, settings.run_ts
    )
    audit_table = warehouse.table(AUDIT, "customer_file_verdicts")
    publish_runs(
        extracts,
        "customer_id",
        runs,
        warehouse.table(SILVER, "published_customers"),
        audit_table,
    )
    return audit_table.read()
