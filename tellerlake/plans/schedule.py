"""Scheduled warehouse runs, each using only the stored state and that run's input data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tellerlake.functions.money import money_sum, total_or_zero
from tellerlake.incremental.landed import Backlog
from tellerlake.models.snapshots import SNAPSHOTS, StoredHistory
from tellerlake.operators.rows import union_all
from tellerlake.plans.refresh import Refresh
from tellerlake.quality.rules import Check
from tellerlake.session import run_concurrently
from tellerlake.settings import DEFAULTS, Settings
from tellerlake.sources.feeds import EVENT_FEEDS, Feeds
from tellerlake.sources.warehouse import BRONZE, GOLD, SILVER, STAGING, Warehouse


def run_once(
    warehouse: Warehouse,
    run_ts: datetime,
    full_extracts: Mapping[str, DataFrame],
    feeds: Feeds,
    business_date: date | None = None,
    window_days: int = DEFAULTS.window_days,
    suite: Sequence[Check] | None = None,
    backlog: Backlog | None = None,
) -> None:
    """Refresh all models as of ``run_ts``. Rerunning the latest run with the same input is idempotent.

    Args:
        full_extracts: Full customer and enrollment extracts, keyed by feed name. A missing extract falls
            back to the previous run's, or to an empty one.
        feeds: Source of transactions and interactions. Only rows landed by ``run_ts`` are included.
        business_date: Defaults to the date of ``run_ts``.
        suite: Data quality checks to run. Defaults to the declared checks.
        backlog: Transactions shared by this run and others in its series, so they are checksummed only once.

    Raises:
        StaleRunError: The run predates the stored history, or replays a run with a different extract.
            No data is modified.
    """
    histories = [StoredHistory(warehouse, snapshot) for snapshot in SNAPSHOTS]
    for history in histories:
        history.refuse_older(run_ts)
        if history.last_run() == run_ts and history.snapshot.feed in full_extracts:
            history.confirm_replay(full_extracts[history.snapshot.feed])

    def ingest_extract(history: StoredHistory) -> tuple[str, DataFrame]:
        feed = history.snapshot.feed
        table = warehouse.table(BRONZE, feed)
        if feed in full_extracts and not (
            table.exists() and history.last_run() == run_ts
        ):
            table.replace(full_extracts[feed])
        table.create(feeds.read(feed).schema)
        return feed, table.read()

    sources = dict(
        run_concurrently(
            warehouse.spark, (partial(ingest_extract, history) for history in histories)
        )
    )
    landed_filter = f"landed_at <= TIMESTAMP_NTZ '{run_ts}'"
    sources |= {feed: feeds.read(feed).filter(landed_filter) for feed in EVENT_FEEDS}
    source_sql = {
        feed: f"(SELECT * FROM {feeds.in_sql(feed)} WHERE {landed_filter})"
        for feed in EVENT_FEEDS
    }
    settings = Settings(run_ts, business_date or run_ts.date(), window_days)
    Refresh(
        warehouse,
        sources,
        settings,
        suite=suite,
        in_sql=source_sql,
        by_landing=True,
        backlog=backlog,
    ).build()


def published_totals(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Return one row of counts and sums, reading the published tables by catalog name in the given session."""

    def aggregate_table(layer: str, table_name: str, **measures: Column) -> DataFrame:
        df = spark.table(warehouse.catalog_name(layer, table_name))
        return df.agg(*(measure.alias(alias) for alias, measure in measures.items()))

    row_count = count("*")
    current_count = count_if("is_current")
    totals_df = union_all(
        [
            aggregate_table(STAGING, "stg_customer", staged_customers=row_count),
            aggregate_table(
                SILVER,
                "dim_customer",
                customer_versions=row_count,
                current_customers=current_count,
            ),
            aggregate_table(
                SILVER,
                "dim_product",
                product_versions=row_count,
                current_products=current_count,
            ),
            aggregate_table(SILVER, "fact_transactions", transactions=row_count),
            aggregate_table(
                GOLD,
                "customer_360",
                active_customers=row_count,
                txn_amount_90d=money_sum("txn_amount_90d"),
                lifetime_value=money_sum("total_txn_value_lifetime"),
                credit_limit=total_or_zero(F.sum("total_credit_limit_current")),
            ),
        ]
    )
    return totals_df.agg(*(F.max(name).alias(name) for name in totals_df.columns))
