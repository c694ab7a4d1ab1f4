"""The star schema as of a single run, built lazily for jobs that need only part of it."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tellerlake.models import dimensions, facts, mart, staging
from tellerlake.models.snapshots import (
    SNP_CUSTOMER,
    SNP_PRODUCT_ENROLLMENTS,
    Snapshot,
    StoredHistory,
)
from tellerlake.operators.skew import HotKeys
from tellerlake.session import run_concurrently
from tellerlake.settings import Settings
from tellerlake.sources.feeds import Feeds
from tellerlake.sources.folders import materialize
from tellerlake.sources.warehouse import Warehouse


class StarSchema:
    """SCD2 histories, dimensions and facts built from the feeds in ``data_dir``.

    With a configured warehouse, pending runs are first applied to the stored history, and a run
    older than that history is rejected. A scratch warehouse keeps no state between runs, so the
    files are replayed in one pass and no history is persisted.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        self.settings = settings
        self.feeds = Feeds(spark, data_dir)
        self.warehouse = Warehouse(spark, settings.warehouse_dir)

    @cached_property
    def customer_history(self) -> DataFrame:
        """The rows of ``snp_customer``."""
        return self._history(SNP_CUSTOMER)

    @cached_property
    def enrollment_history(self) -> DataFrame:
        """The rows of ``snp_product_enrollments``."""
        return self._history(SNP_PRODUCT_ENROLLMENTS)

    @cached_property
    def dim_customer(self) -> DataFrame:
        """The customer dimension."""
        return dimensions.dim_customer(self.customer_history)

    @cached_property
    def dim_product(self) -> DataFrame:
        """The product dimension."""
        return dimensions.dim_product(self.enrollment_history)

    @cached_property
    def staged_enrollments(self) -> DataFrame:
        """Staged enrollments from the current extract."""
        return staging.stg_product_enrollments(self.feeds.enrollments)

    @cached_property
    def often_listed_accounts(self) -> HotKeys:
        """Hot ``product_id`` keys: accounts with too many rows in the current extract for one task."""
        return HotKeys.find(self.feeds.enrollments, ["product_id"])

    @cached_property
    def staged_interactions(self) -> DataFrame:
        """Staged CRM interactions with surrogate keys."""
        return staging.stg_crm_interactions(self.feeds.interactions)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        """The transaction fact table."""
        return facts.fact_transactions(
            staging.stg_transaction_history(self.feeds.transactions)
        )

    @cached_property
    def fact_interactions(self) -> DataFrame:
        """The interaction fact table."""
        return facts.fact_interactions(self.staged_interactions)

    @cached_property
    def transaction_activity(self) -> DataFrame:
        """Transaction activity per customer, reading only the feed rows in the activity window."""
        window = self.settings.window
        staged = staging.stg_transaction_history(
            self.feeds.transactions.filter(window.contains("transaction_date"))
        )
        return mart.transaction_activity(facts.fact_transactions(staged), window)

    @cached_property
    def holdings(self) -> DataFrame:
        """Product holdings per customer. The product dimension is materialized because it is used twice."""
        dim_product = materialize(self.dim_product)
        enrollments = facts.count_fact_rows_per_enrollment(
            self.staged_enrollments, dim_product
        )
        return mart.compute_product_holdings(
            enrollments, dim_product, "fact_rows", self.often_listed_accounts
        )

    def profiles(self, *transaction_metrics: DataFrame) -> DataFrame:
        """Build a profile for each current customer. By default, transaction metrics use the full fact table."""
        window = self.settings.window
        customers, transactions, interactions, holdings = run_concurrently(
            self.feeds.spark,
            [
                lambda: self.dim_customer,
                lambda: transaction_metrics
                or [mart.compute_transaction_metrics(self.fact_transactions, window)],
                lambda: mart.compute_interaction_activity(
                    self.fact_interactions, window
                ),
                lambda: self.holdings,
            ],
        )
        return mart.build_customer_profiles(
            customers, [*transactions, interactions, holdings]
        )

    def _history(self, snapshot: Snapshot) -> DataFrame:
        extracts = self.feeds.read(snapshot.archive), self.feeds.read(snapshot.feed)
        if not self.settings.warehouse_dir:
            return snapshot.replay(*extracts, self.settings.run_ts)
        stored_history = StoredHistory(self.warehouse, snapshot)
        stored_history.catch_up(*extracts, self.settings.run_ts)
        return stored_history.read()
