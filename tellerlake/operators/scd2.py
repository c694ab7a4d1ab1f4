"""Merge full extracts into a type 2 slowly changing dimension (SCD2) history.

Identical rows within an extract are deduplicated. A key with differing rows is a conflict: it counts as present
but causes no change. Rows with a null key are ignored. ``rejected_rows`` lists conflicting and null-key rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, lit, struct, when
from pyspark.sql.types import StructType

from tellerlake.functions import explode_rows
from tellerlake.functions.dates import timestamp_literal
from tellerlake.operators.rows import drop_missing, union_all
from tellerlake.operators.skew import HotKeys, repartition_unless_skewed, salted_join
from tellerlake.operators.versions import current_rows, is_open
from tellerlake.sources.folders import materialize


@dataclass(frozen=True)
class Scd2Config:
    """Change tracking configuration for an SCD2 history.

    Attributes:
        key: The business key column.
        columns: All columns of a version, including the key, in output order.
        checked: The tracked columns, where a change creates a new version. Other columns keep the
            values they had when the version was opened.
        close_deleted: Whether to close the open version of a key that is absent from an extract.
    """

    key: str
    columns: tuple[str, ...]
    checked: tuple[str, ...]
    close_deleted: bool = False

    @property
    def attributes(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.columns if name != self.key]

    def history_schema(self, extract_schema: StructType) -> StructType:
        """Derive the history schema from the extract schema."""
        return (
            StructType([extract_schema[name] for name in self.columns])
            .add("valid_from", "timestamp_ntz")
            .add("valid_to", "timestamp_ntz")
        )


def run_order_window() -> WindowSpec:
    """Return a window ordering runs by time. One partition is safe: run count grows with time, not data volume."""
    return Window.partitionBy(col("extract_ts").isNull()).orderBy("extract_ts")


def conflicting_keys(extracts: DataFrame, config: Scd2Config) -> DataFrame:
    """Return the key and ``extract_ts`` for every key whose rows differ within an extract."""
    deduped = _collapse_duplicates(
        extracts, [config.key, "extract_ts"], config.attributes
    )
    return deduped.filter(col("row").isNull()).drop("row")


def rejected_rows(extracts: DataFrame, conflicts: DataFrame, key: str) -> DataFrame:
    """Return rejected rows with a ``reason``: ``null_key``, or ``conflicting_rows`` for keys in ``conflicts``.

    Materialize ``conflicts`` first so that Spark knows it is small and can join it without a shuffle.
    """
    flagged = extracts.join(
        conflicts.withColumn("reason", lit("conflicting_rows")),
        [key, "extract_ts"],
        "left",
    )
    reason = (
        when(col(key).isNull(), "null_key").otherwise(col("reason")).alias("reason")
    )
    return drop_missing(flagged.select(reason, *extracts.columns), "reason")


def scd2_apply_runs(
    open_versions: DataFrame | None,
    extracts: DataFrame,
    config: Scd2Config,
    runs: DataFrame,
) -> DataFrame:
    """Apply any number of runs in one pass, with the same result as merging them sequentially.

    Requires one shuffle regardless of the number of runs, or two if there are hot keys. The windows
    process at most one row per key and run.

    Args:
        open_versions: The history's open versions, at most one per key; ``None`` for the initial load.
        extracts: The full extract for each run, identified by ``extract_ts``.
        runs: The distinct ``extract_ts`` of the runs, all later than the history. A run may have no rows.
            Materialize it first so that Spark knows it is small and broadcasts it.

    Returns:
        The input versions, closed where needed, plus all new versions.
    """
    rows = repartition_unless_skewed(
        _union_versions_and_extracts(open_versions, extracts, config), [config.key]
    )
    return _versions(_key_states_per_run(rows, config, runs), config)


def scd2_apply_runs_with_conflicts(
    open_versions: DataFrame | None,
    extracts: DataFrame,
    config: Scd2Config,
    runs: DataFrame,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``scd2_apply_runs`` and ``conflicting_keys`` in one scan, distinguished by ``is_conflict``.

    A conflict row contains the key, with the run timestamp as ``valid_from``.

    Args:
        hot: The hot keys of the extracts, if known. If known to be empty, one shuffle is enough.
            Otherwise rows are partially aggregated before shuffling, which requires two shuffles.
    """
    rows = _union_versions_and_extracts(open_versions, extracts, config)
    key_states = _key_states_per_run(
        rows if hot is None or hot else rows.repartition(config.key), config, runs
    )
    conflicts = key_states.filter(col("row").isNull()).select(config.key, "valid_from")
    results_by_flag = {False: _versions(key_states, config), True: conflicts}
    return union_all(
        df.withColumn("is_conflict", lit(flag)) for flag, df in results_by_flag.items()
    )


def scd2_merge(
    history: DataFrame, extract: DataFrame, config: Scd2Config, run_ts: datetime
) -> DataFrame:
    """Merge one extract into a history, tolerating inconsistencies such as multiple open rows per key.

    A key is unchanged if it has open rows and all of them match the extract. Otherwise its open
    rows are closed and a new version is inserted. Existing rows are never dropped or combined, and
    closed rows are not shuffled.

    Returns:
        All existing and new rows, with an ``action`` of ``kept``, ``closed`` or ``inserted``.
    """
    key = config.key
    effective_ts = timestamp_literal(run_ts)
    open_rows = current_rows(history)
    existing = _collapse_duplicates(open_rows, [key], config.checked).withColumnRenamed(
        "row", "on_file"
    )
    is_changed = col("row").isNotNull() & ~_select_struct_fields(
        "row", config.checked
    ).eqNullSafe(col("on_file"))
    compared = (
        _collapse_duplicates(extract, [key], config.attributes)
        .join(existing, key, "left")
        .withColumn("changed", is_changed)
    )

    # A null "changed" flag after the left join means the key is absent from the extract.
    should_close = coalesce("changed", lit(config.close_deleted))
    updated = salted_join(
        open_rows, compared.select(key, "changed"), [key], "left"
    ).withColumns(
        {
            "valid_to": when(should_close, effective_ts),
            "action": when(should_close, "closed").otherwise("kept"),
        }
    )
    inserted = compared.filter("changed").select(
        key, "row.*", effective_ts.alias("valid_from"), lit("inserted").alias("action")
    )
    already_closed = history.filter(~is_open()).withColumn("action", lit("kept"))
    return union_all([already_closed, updated, inserted]).select(
        *config.columns, "valid_from", "valid_to", "action"
    )


def scd2_close_deleted(
    history: DataFrame, extract: DataFrame, key: str, run_ts: datetime
) -> DataFrame:
    """Close open versions whose key is absent from a full extract, leaving all other rows unchanged."""
    extract_keys = extract.select(key, lit(True).alias("_present")).distinct()
    joined = salted_join(current_rows(history), extract_keys, [key], "left")
    updated = joined.withColumn(
        "valid_to", when(col("_present").isNull(), timestamp_literal(run_ts))
    )
    return history.filter(~is_open()).unionByName(updated.drop("_present"))


def _union_versions_and_extracts(
    open_versions: DataFrame | None, extracts: DataFrame, config: Scd2Config
) -> DataFrame:
    """Union all rows with a non-null key, timestamped by ``valid_from``. Existing versions get a null ``extract_ts``."""
    rows = extracts.select(
        *config.columns, col("extract_ts").alias("valid_from"), "extract_ts"
    )
    if open_versions is not None:
        rows = union_all([rows, open_versions.select(*config.columns, "valid_from")])
    return drop_missing(rows, config.key)


def _key_states_per_run(
    rows: DataFrame, config: Scd2Config, runs: DataFrame
) -> DataFrame:
    """Deduplicate to one row per key and run, adding ``next_run`` when ``close_deleted`` is set."""
    group_keys = [config.key, "valid_from"]
    if config.close_deleted:
        # The first run's lag is null, so the null-safe join makes it the next run for existing versions.
        previous_run = lag("extract_ts").over(run_order_window())
        next_runs = runs.coalesce(1).select(
            previous_run.alias("run"), col("extract_ts").alias("next_run")
        )
        rows = rows.join(next_runs, col("extract_ts").eqNullSafe(col("run")), "left")
        group_keys.append("next_run")
    return _collapse_duplicates(rows, group_keys, config.attributes)


def _versions(key_states: DataFrame, config: Scd2Config) -> DataFrame:
    key = config.key
    candidates = (
        _changes_with_tombstones(key_states, key)
        if config.close_deleted
        else drop_missing(key_states, "row")
    )
    window = Window.partitionBy(key).orderBy("valid_from")
    tracked = when(col("row").isNotNull(), _select_struct_fields("row", config.checked))
    changes = candidates.withColumn(
        "same", tracked.eqNullSafe(lag(tracked).over(window))
    ).filter(~col("same"))
    versions = drop_missing(
        changes.withColumn("valid_to", lead("valid_from").over(window)), "row"
    )
    return versions.select(key, "row.*", "valid_from", "valid_to").select(
        *config.columns, "valid_from", "valid_to"
    )


def _changes_with_tombstones(key_states: DataFrame, key: str) -> DataFrame:
    """Return non-conflicting new or changed states, plus a tombstone (null ``row``) at each run that deletes a key."""
    window = Window.partitionBy(key).orderBy("valid_from")
    is_consecutive = col("valid_from").eqNullSafe(lag("next_run").over(window))
    is_unchanged = is_consecutive & col("row").eqNullSafe(lag("row").over(window))
    is_deleted_next = col("next_run").isNotNull() & ~col("next_run").eqNullSafe(
        lead("valid_from").over(window)
    )
    is_upsert = col("row").isNotNull() & ~is_unchanged
    flagged = key_states.withColumns(
        {"is_news": is_upsert, "vanishes": is_deleted_next}
    ).filter("is_news OR vanishes")

    upsert = {"valid_from": when(col("is_news"), col("valid_from")), "row": "row"}
    tombstone = {"valid_from": when(col("vanishes"), col("next_run")), "row": lit(None)}
    return drop_missing(
        flagged.select(key, explode_rows(upsert, tombstone)), "valid_from"
    )


def _collapse_duplicates(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, dropping rows whose first key is null. ``row`` holds the columns, or null on conflict."""
    row = struct(*columns)
    return (
        drop_missing(df, keys[0])
        .groupBy(*keys)
        .agg(when(F.min(row) == F.max(row), F.min(row)).alias("row"))
    )


def _select_struct_fields(struct_col: str, field_names: Sequence[str]) -> Column:
    return struct(*(col(struct_col)[name].alias(name) for name in field_names))
