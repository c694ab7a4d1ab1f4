"""SCD2 histories of customers and enrollments, the only state persisted between runs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper, when

from tellerlake.functions.dates import timestamp_literal
from tellerlake.functions.keys import key_bytes, key_text
from tellerlake.models.staging import stg_customer, stg_product_enrollments
from tellerlake.operators.rows import drop_missing, union_all
from tellerlake.operators.scd2 import (
    Scd2Config,
    scd2_apply_runs,
    scd2_apply_runs_with_conflicts,
    rejected_rows,
)
from tellerlake.operators.skew import HotKeys
from tellerlake.operators.versions import is_open
from tellerlake.session import run_concurrently
from tellerlake.sources import feeds
from tellerlake.sources.folders import materialize
from tellerlake.sources.tables import Tag
from tellerlake.sources.warehouse import AUDIT, QUARANTINE, SNAPSHOT, Warehouse

# Partition columns of the history table and its quarantine table, respectively.
STATE = "state"
MERGE_NO = "merge_no"

CUSTOMER_ATTRIBUTES = (
    "first_name",
    "last_name",
    "email",
    "mobile",
    "gender",
    "date_of_birth",
    "signup_date",
)


class StaleRunError(ValueError):
    """Raised when a run would rewrite history that has already been recorded."""


@dataclass(frozen=True)
class Snapshot:
    """Defines how to build an SCD2 history from a feed's full extracts.

    Attributes:
        feed: The table containing today's extract.
        archive: The table containing earlier extracts, identified by ``extract_ts``.
        stage: Cleans raw rows, keeping ``extract_ts``.
        hashed_key: Whether the tracked key is a surrogate key.
    """

    name: str
    feed: str
    archive: str
    stage: Callable[[DataFrame], DataFrame]
    tracking: Scd2Config
    hashed_key: bool = False

    def staged_runs(
        self, archive_df: DataFrame, current_extract: DataFrame, run_ts: datetime
    ) -> tuple[DataFrame, DataFrame]:
        """Return the staged extracts of all runs through ``run_ts``, and their distinct ``extract_ts`` values."""
        archive_df = archive_df.filter(col("extract_ts") < timestamp_literal(run_ts))
        runs = (
            archive_df.select("extract_ts")
            .distinct()
            .union(single_run_df(current_extract.sparkSession, run_ts))
        )
        return (
            self.stage(archive_df).unionByName(
                self.stage(with_extract_ts(current_extract, run_ts))
            ),
            runs,
        )

    def replay(
        self, archive_df: DataFrame, current_extract: DataFrame, run_ts: datetime
    ) -> DataFrame:
        """Rebuild the full history through ``run_ts`` from raw extracts in one pass, without storing it."""
        extracts, runs = self.staged_runs(archive_df, current_extract, run_ts)
        return scd2_apply_runs(
            None,
            extracts,
            self.tracking,
            materialize(runs) if self.tracking.close_deleted else runs,
        )

    def advance(
        self,
        open_versions: DataFrame | None,
        extracts: DataFrame,
        runs: DataFrame,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Run ``scd2_apply_runs_with_conflicts`` on staged extracts. Surrogate keys are shuffled as bytes."""
        key = self.tracking.key

        def convert_key(
            df: DataFrame | None, converter: Callable[[str], Column]
        ) -> DataFrame | None:
            return (
                df.withColumn(key, converter(key))
                if self.hashed_key and df is not None
                else df
            )

        existing = convert_key(open_versions, key_bytes)
        incoming = convert_key(extracts, key_bytes)
        return convert_key(
            scd2_apply_runs_with_conflicts(
                existing, incoming, self.tracking, runs, hot_keys
            ),
            key_text,
        )


def single_run_df(spark: SparkSession, run_ts: datetime) -> DataFrame:
    """Return a single-row DataFrame with ``run_ts`` as its ``extract_ts``."""
    return spark.range(1, numPartitions=1).select(
        timestamp_literal(run_ts).alias("extract_ts")
    )


def with_state_partition(versions: DataFrame) -> DataFrame:
    """Add the partition column that marks each version as open or closed."""
    return versions.withColumn(STATE, when(is_open(), "open").otherwise("closed"))


def with_extract_ts(extract: DataFrame, run_ts: datetime) -> DataFrame:
    """Add the run timestamp to a full extract as ``extract_ts``."""
    return extract.withColumn("extract_ts", timestamp_literal(run_ts))


def _stage_customers(raw: DataFrame) -> DataFrame:
    return stg_customer(raw, keep=["extract_ts"])


def _stage_enrollments(raw: DataFrame) -> DataFrame:
    return stg_product_enrollments(raw, keep=["extract_ts"]).withColumn(
        "product_type", upper("product_type")
    )


# A customer missing from an extract stays current.
SNP_CUSTOMER = Snapshot(
    "snp_customer",
    feeds.CUSTOMERS,
    feeds.CUSTOMER_EXTRACTS,
    _stage_customers,
    Scd2Config(
        "customer_id",
        columns=("customer_id", *CUSTOMER_ATTRIBUTES),
        checked=CUSTOMER_ATTRIBUTES,
    ),
)

# An enrollment missing from an extract is closed. A renewal alone does not create a new version.
SNP_PRODUCT_ENROLLMENTS = Snapshot(
    "snp_product_enrollments",
    feeds.ENROLLMENTS,
    feeds.ENROLLMENT_EXTRACTS,
    _stage_enrollments,
    Scd2Config(
        "enrollment_pk",
        columns=(
            "enrollment_pk",
            "product_id",
            "customer_id",
            "enrollment_date",
            "product_type",
            "credit_limit",
        ),
        checked=("product_type", "credit_limit"),
        close_deleted=True,
    ),
    hashed_key=True,
)

SNAPSHOTS = (SNP_CUSTOMER, SNP_PRODUCT_ENROLLMENTS)


class StoredHistory:
    """A snapshot's table, partitioned into open and closed versions so that a run rewrites only the open ones."""

    def __init__(self, warehouse: Warehouse, snapshot: Snapshot) -> None:
        self.snapshot = snapshot
        self.table = warehouse.table(SNAPSHOT, snapshot.name)
        self.quarantine = warehouse.table(QUARANTINE, snapshot.name)
        self.run_log = warehouse.table(AUDIT, f"{snapshot.name}_runs")

    def last_run(self) -> datetime:
        """Return the timestamp of the latest merged run, or ``datetime.min`` if there is none."""
        return datetime.fromisoformat(
            self.table.latest().tags.get("run_ts", datetime.min.isoformat())
        )

    def lacks_run(self) -> Column:
        """Return whether a row's ``extract_ts`` is after the latest merged run."""
        return col("extract_ts") > timestamp_literal(self.last_run())

    def read(self) -> DataFrame:
        """Read all versions, both open and closed."""
        return self.table.read().drop(STATE)

    def refuse_older(self, run_ts: datetime) -> None:
        """Raise ``StaleRunError`` if ``run_ts`` is before the latest merged run."""
        if run_ts < self.last_run():
            raise StaleRunError(
                f"{self.snapshot.name} is already at {self.last_run()}, after {run_ts}"
            )

    def catch_up(
        self,
        archive_df: DataFrame | None,
        current_extract: DataFrame,
        run_ts: datetime,
        **tags: Tag,
    ) -> None:
        """Backfill unmerged runs from the archive, then merge the current raw extract into the history.

        Repeating the current run is a no-op.

        Raises:
            StaleRunError: The current run predates the latest merged run or is repeated with a different
                extract, or the archive has an unmerged run that predates the latest merged run.
        """
        self.refuse_older(run_ts)
        if archive_df is not None:
            archive_df = archive_df.filter(
                col("extract_ts") < timestamp_literal(run_ts)
            )
            self.merge(archive_df, archive_df.select("extract_ts").distinct())
        if run_ts == self.last_run():
            self.confirm_replay(current_extract)
        else:
            extract = with_extract_ts(current_extract, run_ts)
            key = self.snapshot.tracking.key
            hot_keys = HotKeys.find(
                drop_missing(self.snapshot.stage(extract), key), [key]
            )
            self._apply(
                extract,
                single_run_df(current_extract.sparkSession, run_ts),
                run_ts,
                tags,
                hot_keys,
            )

    def merge(self, raw_extracts: DataFrame, runs: DataFrame) -> None:
        """Merge the raw extracts for ``runs``, skipping runs already merged. Later extracts are ignored.

        Raises:
            StaleRunError: An unmerged run predates the latest merged run.
        """
        if self.run_log.exists():
            runs = runs.join(
                self.run_log.read().filter(~self.lacks_run()), "extract_ts", "left_anti"
            )
        runs = materialize(runs)
        min_run_ts, max_run_ts = runs.agg(
            F.min("extract_ts"), F.max("extract_ts")
        ).first()
        if min_run_ts is None:
            schema = self.snapshot.tracking.history_schema(
                self.snapshot.stage(raw_extracts).schema
            )
            self.table.create(schema.add(STATE, "string"))
            return
        self.refuse_older(min_run_ts)
        is_pending = col("extract_ts").between(
            timestamp_literal(min_run_ts), timestamp_literal(max_run_ts)
        )
        self._apply(raw_extracts.filter(is_pending), runs, max_run_ts, {})

    def confirm_replay(self, extract: DataFrame) -> None:
        """Raise ``StaleRunError`` if replaying the latest run with this raw extract would change the history."""
        replay_ts = self.last_run() + timedelta(microseconds=1)
        staged = self.snapshot.stage(with_extract_ts(extract, replay_ts))
        runs = single_run_df(extract.sparkSession, replay_ts)
        versions = scd2_apply_runs(
            self._open_versions(), staged, self.snapshot.tracking, runs
        )
        if not versions.filter(
            timestamp_literal(replay_ts).isin(col("valid_from"), col("valid_to"))
        ).isEmpty():
            raise StaleRunError(
                f"{self.snapshot.name} already holds a different file for {self.last_run()}"
            )

    def _apply(
        self,
        raw_extracts: DataFrame,
        runs: DataFrame,
        max_run_ts: datetime,
        tags: dict[str, Tag],
        hot_keys: HotKeys | None = None,
    ) -> None:
        """Apply the SCD2 merge, publishing the history last so a failed merge reruns and overwrites partial output."""
        config = self.snapshot.tracking
        extracts = self.snapshot.stage(raw_extracts)
        stored = self.table.latest()
        merged = with_state_partition(
            self.snapshot.advance(self._open_versions(), extracts, runs, hot_keys)
        )
        state = when(col("is_conflict"), "conflict").otherwise(col(STATE))
        logged_runs = (
            [self.run_log.read().filter(~self.lacks_run())]
            if self.run_log.exists()
            else []
        )
        staged, _ = run_concurrently(
            raw_extracts.sparkSession,
            [
                lambda: self.table.stage(
                    merged.withColumn(STATE, state).drop("is_conflict"),
                    STATE,
                    rebalance=False,
                ),
                lambda: self.run_log.replace(union_all([*logged_runs, runs])),
            ],
        )
        conflicts, versions = self.table.split(staged, ["conflict"])
        conflict_keys = self.table.scan(conflicts).select(
            config.key, col("valid_from").alias("extract_ts")
        )
        self._set_aside(
            rejected_rows(extracts, conflict_keys, config.key), stored.number + 1
        )
        _, closed = self.table.split(stored.contents, ["open"])
        self.table.publish(
            closed + versions,
            **{**stored.tags, **tags, "run_ts": max_run_ts.isoformat()},
        )

    def _set_aside(self, rejected_df: DataFrame, merge_no: int) -> None:
        stored = self.quarantine.latest()
        _, other_partitions = self.quarantine.split(stored.contents, [merge_no])
        staged = self.quarantine.stage(
            rejected_df.withColumn(MERGE_NO, lit(merge_no)), MERGE_NO, rebalance=False
        )
        self.quarantine.publish(other_partitions + staged, **stored.tags)

    def _open_versions(self) -> DataFrame | None:
        return (
            self.table.read().filter(col(STATE) == "open")
            if self.table.exists()
            else None
        )
