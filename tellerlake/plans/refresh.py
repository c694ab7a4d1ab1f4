"""A restartable refresh of the whole warehouse, from the feeds to the mart.

Every table and test report is published with a fingerprint (``stamp``) of the run, its feed files and
its input versions. A restarted refresh skips any output whose fingerprint already matches.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tellerlake.functions.aggregates import zero_if_null
from tellerlake.incremental.landed import Backlog, publish_incremental
from tellerlake.models import dimensions, facts, mart, staging
from tellerlake.models.snapshots import SNAPSHOTS, StoredHistory
from tellerlake.models.staging_views import staging_query
from tellerlake.operators.rows import constant_rows, union_with_labels, union_all
from tellerlake.plans.publish import publish_checked
from tellerlake.quality.rules import Check, ReportTable, get_parent_models
from tellerlake.quality.suites import STRICT_SUITE, WAREHOUSE_SUITE
from tellerlake.session import background
from tellerlake.settings import Settings
from tellerlake.sources.feeds import CUSTOMERS, ENROLLMENTS, INTERACTIONS, TRANSACTIONS
from tellerlake.sources.tables import Manifest, Table
from tellerlake.sources.warehouse import (
    AUDIT,
    BRONZE,
    GOLD,
    SILVER,
    SNAPSHOT,
    STAGING,
    Warehouse,
    create_view,
)

log = logging.getLogger(__name__)


class SelectionError(ValueError):
    """Raised when the selected models are unknown or have missing dependencies."""


class FailedTestsError(RuntimeError):
    """Raised when tests fail in a strict refresh, after all unaffected models have been refreshed."""

    def __init__(self, failed: Collection[str], blocked: Collection[str]) -> None:
        super().__init__(
            f"tests failed on {sorted(failed)}, which blocked {sorted(blocked)}"
        )
        self.failed = set(failed)
        self.blocked = set(blocked)


@dataclass(frozen=True)
class Model:
    """A warehouse table or view. ``build`` takes its inputs in order. Snapshots are merged rather than built.

    Attributes:
        from_feed: For a row-wise transformation of one staging view, a function that stages and transforms
            any subset of the feed's raw rows and returns them clustered by partition.
    """

    name: str
    layer: str
    inputs: Sequence[str] = ()
    build: Callable[..., DataFrame] | None = None
    partition_by: str | None = None
    from_feed: Callable[[DataFrame], DataFrame] | None = None


def warehouse_models(spark: SparkSession, settings: Settings) -> list[Model]:
    """Return the fifteen models in topological order of their build and test dependencies."""
    mart_inputs = [
        "dim_customer",
        "dim_product",
        "fact_transactions",
        "fact_interactions",
        "fact_product_enrollments",
    ]
    stage_interactions = partial(staging.stg_crm_interactions, numbered_once=True)
    return [
        Model("stg_customer", STAGING, [CUSTOMERS], staging.stg_customer),
        Model("stg_crm_interactions", STAGING, [INTERACTIONS], stage_interactions),
        Model(
            "stg_product_enrollments",
            STAGING,
            [ENROLLMENTS],
            staging.stg_product_enrollments,
        ),
        Model(
            "stg_transaction_history",
            STAGING,
            [TRANSACTIONS],
            staging.stg_transaction_history,
        ),
        Model("snp_customer", SNAPSHOT, ["stg_customer"]),
        Model("snp_product_enrollments", SNAPSHOT, ["stg_product_enrollments"]),
        Model("dim_date", SILVER, build=partial(dimensions.dim_date, spark)),
        Model("dim_time", SILVER, build=partial(dimensions.dim_time, spark)),
        Model("dim_customer", SILVER, ["snp_customer"], dimensions.dim_customer),
        Model(
            "dim_product", SILVER, ["snp_product_enrollments"], dimensions.dim_product
        ),
        Model(
            "dim_interactions",
            SILVER,
            ["stg_crm_interactions"],
            dimensions.dim_interactions,
        ),
        Model(
            "fact_transactions",
            SILVER,
            ["stg_transaction_history"],
            lambda staged_df: facts.with_month(facts.fact_transactions(staged_df)),
            facts.TRANSACTION_MONTH,
            facts.transactions_by_month,
        ),
        Model(
            "fact_interactions",
            SILVER,
            ["stg_crm_interactions"],
            facts.fact_interactions,
        ),
        Model(
            "fact_product_enrollments",
            SILVER,
            ["stg_product_enrollments", "dim_product"],
            facts.fact_product_enrollments,
        ),
        Model(
            "customer_360",
            GOLD,
            mart_inputs,
            partial(mart.customer_360, window=settings.window),
        ),
    ]


class Refresh:
    """A refresh of ``warehouse`` using the run timestamp, business date and window length in ``settings``.

    Args:
        sources: The four feeds by name, and optionally the two archives of earlier extracts.
        strict: If true, a failed test keeps the model and its downstream models at their last good
            version. Otherwise failures are only recorded in the ``test_report`` table.
        suite: Overrides the default tests. A model's tests may refer only to models listed before it.
        in_sql: The SQL relation that each catalog staging view reads, for feeds not sourced from a bronze table.
        by_landing: Whether to include only transactions with ``landed_at`` up to the run timestamp. A non-strict
            refresh then writes only those that landed since the last run; see ``publish_incremental``.
        backlog: The series of incremental runs that this one belongs to, which share one scan for their checksums.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Mapping[str, DataFrame],
        settings: Settings,
        strict: bool = False,
        suite: Sequence[Check] | None = None,
        in_sql: Mapping[str, str] | None = None,
        by_landing: bool = False,
        backlog: Backlog | None = None,
    ) -> None:
        self.warehouse = warehouse
        self.sources = sources
        self.settings = settings
        self.strict = strict
        self.suite = (
            (STRICT_SUITE if strict else WAREHOUSE_SUITE) if suite is None else suite
        )
        self.in_sql = in_sql or {}
        self.by_landing = by_landing
        self.backlog = backlog
        self.report = ReportTable(warehouse.table(AUDIT, "test_report"))
        self._models = {
            model.name: model for model in warehouse_models(warehouse.spark, settings)
        }
        self._histories = {
            snapshot.name: StoredHistory(warehouse, snapshot) for snapshot in SNAPSHOTS
        }
        self._digests = warehouse.origins(sources)
        self._staged: dict[str, DataFrame] = {}
        self._staging_locks = {name: Lock() for name in self._models}

    def run(self, select: Collection[str] | None = None) -> DataFrame:
        """Build the selected models and return the ``model``, ``layer`` and stored ``row_count`` of each."""
        return self._row_counts(self.build(select))

    def build(self, select: Collection[str] | None = None) -> list[Model]:
        """Build and test the selected models (all by default). Unselected inputs are read as stored.

        Each model starts as soon as its own inputs are ready, so the largest fact table doesn't wait
        for the snapshots. In strict mode, unselected inputs must also have passed their tests, and are
        tested now if they haven't been.

        Raises:
            SelectionError: A model is unknown, or depends on one that is neither selected nor stored.
            StaleRunError: The warehouse has already processed a later run, in which case nothing is changed,
                or a snapshot receives a different extract for a run that it has merged or advanced past.
            FailedTestsError: Tests failed in strict mode. Raised after all unaffected models are refreshed.
        """
        models = self._selected(set(select or self._models))
        for history in self._histories.values():
            history.refuse_older(self.settings.run_ts)
        unselected = {name for model in models for name in model.inputs} - {
            model.name for model in models
        }
        inputs_to_validate = [
            model
            for model in self._models.values()
            if self.strict and model.name in unselected
        ]

        # Each future resolves to True if the model is usable, False if its tests failed, or None if it was blocked.
        futures: dict[str, Future] = {}
        audit_futures: list[Future] = []

        def run_after(
            dependencies: Collection[str],
            step: Callable[[Model], bool | None],
            model: Model,
        ) -> bool | None:
            return (
                step(model)
                if all(
                    futures[name].result() for name in dependencies if name in futures
                )
                else None
            )

        with background(self.warehouse.spark, 2 * len(self._models)) as submit:
            futures |= {
                model.name: submit(self._has_passed, model)
                for model in inputs_to_validate
            }
            for model in models:
                parents = get_parent_models(self._tests_of(model))
                if self.strict:
                    futures[model.name] = submit(
                        run_after,
                        {*model.inputs, *parents},
                        self._publish_if_good,
                        model,
                    )
                else:
                    futures[model.name] = submit(
                        run_after, model.inputs, self._publish, model
                    )
                    audit_futures.append(
                        submit(run_after, {model.name, *parents}, self._audit, model)
                    )
        for future in [*futures.values(), *audit_futures]:
            future.result()
        if failed := [
            name for name, outcome in futures.items() if outcome.result() is False
        ]:
            raise FailedTestsError(
                failed,
                [name for name, outcome in futures.items() if outcome.result() is None],
            )
        return models

    def relation(self, name: str) -> DataFrame:
        """Return the feed, staging view or stored table with the given name."""
        if name in self.sources:
            return self.sources[name]
        model = self._models[name]
        if model.layer != STAGING:
            return (
                self._histories[name]
                if model.layer == SNAPSHOT
                else self._table_of(model)
            ).read()
        with self._staging_locks[name]:
            if name not in self._staged:
                self._staged[name] = create_view(self._build(model), name)
            return self._staged[name]

    def _selected(self, names: set[str]) -> list[Model]:
        if unknown := names - self._models.keys():
            raise SelectionError(f"unknown models: {sorted(unknown)}")
        models = [model for model in self._models.values() if model.name in names]
        dependencies = {
            name
            for model in models
            for name in (*model.inputs, *get_parent_models(self._tests_of(model)))
        } - names
        materialized = (
            model
            for model in self._models.values()
            if model.name in dependencies and model.layer != STAGING
        )
        if missing := [
            model.name for model in materialized if not self._table_of(model).exists()
        ]:
            raise SelectionError(
                f"the selection needs {missing}, which have never been built"
            )
        return models

    def _publish(self, model: Model) -> bool:
        if model.layer == STAGING:
            self.relation(model.name)
            self._list_view(model)
        elif self._is_done(model):
            # A run may have stopped between the commit and catalog registration, or the catalog may be new.
            self._table_of(model).announce()
            log.info("%s is up to date", model.name)
        elif model.layer == SNAPSHOT:
            history = self._histories[model.name]
            archive_df = self.sources.get(history.snapshot.archive)
            current_df = self.sources[history.snapshot.feed]
            history.catch_up(
                archive_df, current_df, self.settings.run_ts, stamp=self._stamp(model)
            )
            log.info("advanced %s", model.name)
        elif model.from_feed:
            self._publish_from_feed(model)
            log.info("refreshed %s", model.name)
        else:
            self._table_of(model).replace(
                self._build(model), model.partition_by, stamp=self._stamp(model)
            )
            log.info("replaced %s", model.name)
        return True

    def _publish_from_feed(self, model: Model) -> None:
        (view,) = model.inputs
        table = self._table_of(model)
        feed = self.relation(*self._models[view].inputs)

        def stage(raw_df: DataFrame) -> Manifest:
            return table.stage(
                model.from_feed(raw_df), model.partition_by, rebalance=False
            )

        if self.by_landing:
            publish_incremental(
                table,
                feed,
                self.settings.run_ts,
                stage,
                backlog=self.backlog,
                stamp=self._stamp(model),
            )
        else:
            table.publish(stage(feed), stamp=self._stamp(model))

    def _list_view(self, model: Model) -> None:
        (feed,) = model.inputs
        bronze_table = self.warehouse.table(BRONZE, feed)
        if self.warehouse.listed and (feed in self.in_sql or bronze_table.exists()):
            relation = self.in_sql.get(feed) or self.warehouse.catalog_name(
                BRONZE, feed
            )
            if (
                feed not in self.in_sql
                and not self.warehouse.spark.catalog.tableExists(relation)
            ):
                bronze_table.announce()
            query = staging_query(feed, relation, dict(self.sources[feed].dtypes))
            self.warehouse.define_view(STAGING, model.name, query)

    def _audit(self, model: Model) -> None:
        """Test the published version of a model, unless it has already been tested."""
        tests = self._tests_of(model)
        fingerprint = self._published_stamp(model)
        if tests and not self.report.covers(tests, fingerprint):
            self.report.record(
                self._relations({model.name, *get_parent_models(tests)}),
                tests,
                fingerprint,
            )

    def _has_passed(self, model: Model) -> bool:
        """Return whether tests passed for this run's candidate, or for the published version if there was none."""
        tests = self._tests_of(model)
        if tests and not self.report.covers(tests, self._stamp(model)):
            self._audit(model)
        return not tests or self.report.passed(tests)

    def _publish_if_good(self, model: Model) -> bool:
        tests = self._tests_of(model)
        if tests and model.layer in (SILVER, GOLD) and not self._is_done(model):
            candidate_df = self._build(model)
            parents = self._relations(get_parent_models(tests))
            table = self._table_of(model)
            fingerprint = self._stamp(model)
            return publish_checked(
                candidate_df,
                table,
                tests,
                self.report,
                parents,
                fingerprint,
                model.partition_by,
            )
        # There is no candidate version to validate before publishing.
        return self._publish(model) and self._has_passed(model)

    def _is_done(self, model: Model) -> bool:
        return self._stored_stamp(model) == self._stamp(model)

    def _published_stamp(self, model: Model) -> str:
        return (
            self._stamp(model) if model.layer == STAGING else self._stored_stamp(model)
        )

    def _stored_stamp(self, model: Model) -> str:
        version = self._table_of(model).latest()
        return version.tags.get("stamp") or f"version {version.number}"

    def _stamp(self, model: Model) -> str:
        if not model.inputs:
            return "generated"
        archives = (
            [self._histories[model.name].snapshot.archive]
            if model.layer == SNAPSHOT
            else []
        )
        versions = [self._version_of(name) for name in (*model.inputs, *archives)]
        return f"{self.settings.run_ts} {self.settings.business_date} {self.settings.window_days} {versions}"

    def _version_of(self, name: str) -> int | None:
        """Return a table's version number, or the source file digest of a feed or staging view."""
        if name not in self._models:
            return self._digests.get(name)
        model = self._models[name]
        return (
            self._version_of(*model.inputs)
            if model.layer == STAGING
            else self._table_of(model).latest().number
        )

    def _build(self, model: Model) -> DataFrame:
        return model.build(*map(self.relation, model.inputs))

    def _relations(self, names: Collection[str]) -> dict[str, DataFrame]:
        return {name: self.relation(name) for name in names}

    def _table_of(self, model: Model) -> Table:
        return self.warehouse.table(model.layer, model.name)

    def _tests_of(self, model: Model) -> list[Check]:
        return [check for check in self.suite if check.model == model.name]

    def _row_counts(self, models: Sequence[Model]) -> DataFrame:
        """Return each model's row count, reusing counts from the test report and scanning only the other models."""
        fingerprints = {model.name: self._published_stamp(model) for model in models}
        counted = {
            name: fingerprint
            for name, fingerprint in fingerprints.items()
            if self.report.has_counted(name, fingerprint)
        }
        uncounted = {
            name: self.relation(name).select(lit(1).alias("row_count"))
            for name in fingerprints
            if name not in counted
        }
        count_dfs = [self.report.row_counts(counted)] if counted else []
        if uncounted:
            count_dfs.append(union_with_labels("model", uncounted))
        counts = (
            union_all(count_dfs).groupBy("model").agg(F.sum("row_count").alias("count"))
        )
        model_layers = [{"model": model.name, "layer": model.layer} for model in models]
        models_df = constant_rows(
            self.warehouse.spark, model_layers, "model string, layer string"
        )
        joined_df = models_df.join(counts, "model", "left")
        return joined_df.select(
            "model", "layer", zero_if_null("count").alias("row_count")
        )
