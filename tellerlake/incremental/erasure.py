"""Erase the PII of departed customers after the retention period, preserving keys, dates and versions."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, greatest, lit, when

from tellerlake.functions.dates import day_of
from tellerlake.models.snapshots import STATE, StoredHistory, with_state_partition
from tellerlake.operators.rows import constant_rows, drop_missing, union_all
from tellerlake.operators.scd2 import scd2_apply_runs
from tellerlake.operators.skew import salted_join
from tellerlake.session import run_concurrently
from tellerlake.sources.feeds import Feeds
from tellerlake.sources.folders import materialize
from tellerlake.sources.tables import Table, Tag

log = logging.getLogger(__name__)

PERSONAL_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "mobile",
    "gender",
    "date_of_birth",
)


@dataclass(frozen=True)
class PiiStore:
    """A table that contains PII.

    Attributes:
        first_rows, first_tags: Initial rows and tags, used if the table doesn't exist yet. Erasure is
            applied before the first write, so the erased values never reach the warehouse.
    """

    table: Table
    first_rows: DataFrame | None = None
    partition_by: str | None = None
    first_tags: Mapping[str, Tag] = field(default_factory=dict)

    def rows(self) -> DataFrame:
        """Return the stored rows, or the initial rows if the table doesn't exist yet."""
        return self.table.read() if self.table.exists() else self.first_rows


def build_history_store(
    history: StoredHistory, feeds: Feeds, run_ts: datetime
) -> PiiStore:
    """Return the SCD2 history store as of ``run_ts``, catching up an existing table or bootstrapping from files."""
    snapshot = history.snapshot
    sources = feeds.read(snapshot.archive), feeds.read(snapshot.feed)
    if history.table.exists():
        history.catch_up(*sources, run_ts)
        return PiiStore(history.table, partition_by=STATE)
    extracts, runs = snapshot.staged_runs(*sources, run_ts)
    history.run_log.replace(runs)
    versions = scd2_apply_runs(
        None, extracts, snapshot.tracking, history.run_log.read()
    )
    return PiiStore(
        history.table,
        with_state_partition(versions),
        STATE,
        {"run_ts": run_ts.isoformat()},
    )


def get_retained_customers(feeds: Feeds, since: date) -> DataFrame:
    """Return the IDs in today's customer or enrollment extract, or with activity on or after ``since``."""
    recent_activity = [
        feeds.transactions.filter(day_of("transaction_date") >= since),
        feeds.interactions.filter(col("interaction_date") >= since),
    ]
    return union_all(
        df.select("customer_id")
        for df in [feeds.customers, feeds.enrollments, *recent_activity]
    ).distinct()


def erase_departed_pii(
    stores: Sequence[PiiStore],
    retained_ids: DataFrame,
    audit: Table,
    erasure_date: date,
) -> None:
    """Set the PII columns to null in every store for customers not in ``retained_ids``.

    The IDs are first appended to ``audit`` under the next ``erasure_no``, and each store then records
    the last erasure applied to it. This lets the next run complete an interrupted one.
    """
    if audit.exists():
        _apply_pending_erasures(stores, audit)
    known_ids = union_all(
        store.rows().select("customer_id", _has_personal_data().alias("has_values"))
        for store in stores
    )
    if audit.exists():
        known_ids = union_all([known_ids, audit.read()])
    is_audited = count("erasure_no") > 0 if audit.exists() else lit(False)
    is_incomplete = (bool_or("has_values") | ~is_audited).alias("unfinished")
    erasure_status = (
        drop_missing(known_ids, "customer_id").groupBy("customer_id").agg(is_incomplete)
    )
    ids_to_erase = materialize(
        erasure_status.filter("unfinished")
        .join(retained_ids, "customer_id", "left_anti")
        .select("customer_id")
    )
    if not (audit.exists() and ids_to_erase.isEmpty()):
        audit.append(
            ids_to_erase.withColumns(
                {
                    "erased_on": lit(erasure_date),
                    "erasure_no": lit(audit.latest().number + 1),
                }
            )
        )
        _apply_pending_erasures(stores, audit)


def with_erased_flag(df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Add an ``erased`` flag that is true when the row's ID is in the audit table and all its PII columns are null."""
    return _flag_audited_ids(df, audit_df).withColumn(
        "erased", col("erased") & ~_has_personal_data()
    )


def record_superseded_copies(stores: Sequence[PiiStore], purge_table: Table) -> None:
    """List each superseded ``folder`` in ``purge_table``. Readers no longer see them, but they may still contain PII."""
    folders = []
    for store in stores:
        active_folders = {
            name.partition("/")[0] for name in store.table.latest().contents.folders
        }
        superseded = sorted(set(store.table.folder.names()) - active_folders)
        folders += [{"folder": (store.table.folder / name).path} for name in superseded]
    purge_table.replace(
        constant_rows(purge_table.folder.spark, folders, "folder string")
    )
    if folders:
        log.warning(
            "%d old folders may hold erased values until purged; see %s",
            len(folders),
            purge_table.folder.path,
        )


def _apply_pending_erasures(stores: Sequence[PiiStore], audit: Table) -> None:
    def erase_pii(store: PiiStore) -> None:
        tags = store.table.latest().tags if store.table.exists() else store.first_tags
        if (last_applied := tags.get("erasure_no", 0)) < audit.latest().number:
            flagged = _flag_audited_ids(
                store.rows(), audit.read().filter(col("erasure_no") > last_applied)
            )
            redacted = flagged.withColumns(
                {name: when(~col("erased"), col(name)) for name in PERSONAL_COLUMNS}
            )
            updated_tags = {**tags, "erasure_no": audit.latest().number}
            store.table.replace(
                redacted.drop("erased"), store.partition_by, **updated_tags
            )

    run_concurrently(
        audit.folder.spark, (partial(erase_pii, store) for store in stores)
    )


def _flag_audited_ids(df: DataFrame, audit_df: DataFrame) -> DataFrame:
    audited_ids = audit_df.select("customer_id", lit(True).alias("erased")).distinct()
    return salted_join(df, audited_ids, ["customer_id"], "left").fillna(
        {"erased": False}
    )


def _has_personal_data() -> Column:
    return greatest(*(col(name).isNotNull() for name in PERSONAL_COLUMNS))
