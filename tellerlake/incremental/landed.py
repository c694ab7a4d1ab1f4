"""Incrementally materialize a row-level transformation of an event feed, writing each row only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    unix_millis,
    when,
    xxhash64,
)

from tellerlake.functions.dates import timestamp_literal
from tellerlake.sources.tables import Manifest, Table, Tag


class Backlog:
    """Pending runs over one feed. Their checksums are computed lazily in a single scan."""

    def __init__(self, feed: DataFrame, run_timestamps: Iterable[datetime]) -> None:
        self._feed = feed
        self._runs = set(run_timestamps)
        self._loads: dict[datetime, Row] | None = None

    def covers(self, feed: DataFrame) -> bool:
        """Return whether ``feed`` has the same input files as the backlog, with none added or removed."""
        return set(feed.inputFiles()) == set(self._feed.inputFiles())

    def loads(self, last_run_ts: datetime, run_ts: datetime) -> dict[datetime, Row]:
        """Return statistics for the loads up to ``run_ts``. No load spans the ``last_run_ts`` boundary."""
        if self._loads is None or not {last_run_ts, run_ts} <= self._runs:
            self._runs |= {last_run_ts, run_ts}
            self._loads = _loads(self._feed, self._runs)
        return {ts: load for ts, load in self._loads.items() if ts <= run_ts}


def publish_incremental(
    table: Table,
    feed: DataFrame,
    run_ts: datetime,
    stage: Callable[[DataFrame], Manifest],
    max_writes: int = 64,
    backlog: Backlog | None = None,
    **tags: Tag,
) -> None:
    """Sync ``table`` with the transformed ``feed``, reusing files from earlier runs if they are still valid.

    Files are valid if the rows landed by the last run still match its recorded checksum. Any change to
    those rows, such as a correction, deletion or backdated insert, triggers a full rewrite.

    Args:
        feed: The rows that have landed by ``run_ts``.
        stage: Transforms and stages a subset of those rows. No row's result may depend on another row.
        max_writes: Number of accumulated writes after which the next run compacts the table by rewriting it.
        backlog: The series of runs that this one belongs to. If omitted, the run computes its own checksums.
    """
    current_version = table.latest()
    last_run_ts = datetime.fromisoformat(
        current_version.tags.get("landed_by", datetime.min.isoformat())
    )
    loads = (
        backlog.loads(last_run_ts, run_ts)
        if backlog and backlog.covers(feed)
        else _loads(feed, [last_run_ts])
    )
    previous_loads = [load for ts, load in loads.items() if ts <= last_run_ts]
    new_loads = [load for ts, load in loads.items() if ts > last_run_ts]
    if (
        _combine_checksums(previous_loads) == current_version.tags.get("feed_checksum")
        and len(current_version.contents.folders) < max_writes
    ):
        is_new = col("landed_at").isNull() | (
            col("landed_at") > timestamp_literal(last_run_ts)
        )
        manifest = current_version.contents + stage(
            feed.filter(_file_pruning_filter(feed, new_loads) & is_new)
        )
    else:
        manifest = stage(feed)
    table.publish(
        manifest,
        landed_by=run_ts.isoformat(),
        feed_checksum=_combine_checksums(previous_loads + new_loads),
        **tags,
    )


def _loads(feed: DataFrame, run_timestamps: Iterable[datetime]) -> dict[datetime, Row]:
    """Return the checksum and source file bounds of the rows that first become visible in each run.

    Rows that are not visible to any run are grouped under ``datetime.max``.
    """
    timestamps = sorted(run_timestamps)
    run_matches = (
        when(col("landed_at") <= timestamp_literal(ts), index)
        for index, ts in enumerate(timestamps)
    )
    run_no = coalesce(*run_matches, lit(len(timestamps))).alias("run_no")
    file_stats = feed.groupBy(run_no, *_file_metadata_columns(feed)).agg(
        *_checksum_columns(feed)
    )
    run_stats = file_stats.groupBy("run_no").agg(
        F.sum("rows").alias("rows"),
        F.sum("hashes").alias("hashes"),
        F.min("path").alias("first_path"),
        F.max("path").alias("last_path"),
        F.min("written").alias("first_written"),
    )
    run_keys = [*timestamps, datetime.max]
    return {run_keys[load.run_no]: load for load in run_stats.collect()}


def _checksum_columns(feed: DataFrame) -> list[Column]:
    """Return row count and hash sum aggregates, which are independent of row order and file layout."""
    # xxhash64 skips nulls, so include null indicators to capture their positions.
    row_hash = xxhash64(*feed.columns, *map(isnull, feed.columns))
    return [
        count("*").alias("rows"),
        F.sum(row_hash.cast("decimal(28,0)")).alias("hashes"),
    ]


def _combine_checksums(loads: Sequence[Row]) -> str:
    """Combine per-load checksums into the string stored in the table's tags."""
    return (
        f"{sum(load.rows for load in loads)} {sum(int(load.hashes) for load in loads)}"
        if loads
        else "0"
    )


def _file_pruning_filter(feed: DataFrame, loads: Sequence[Row]) -> Column:
    """Build a predicate matching files within the path and modification time bounds of ``loads``.

    This lets Spark prune the other files without opening them. It cannot prune by ``landed_at``, because
    ``timestamp_ntz`` filters are not pushed down to Parquet statistics.
    """
    if not loads:
        return lit(False)
    path, modified_at = _file_metadata_columns(feed)
    is_recent = modified_at >= min(load.first_written for load in loads)
    return is_recent & path.between(
        min(load.first_path for load in loads), max(load.last_path for load in loads)
    )


def _file_metadata_columns(feed: DataFrame) -> tuple[Column, Column]:
    """Return the source file's ``path`` and modification time (``written``), or literals if there is no file metadata."""
    try:
        metadata = feed.metadataColumn("_metadata")
    except AnalysisException:
        return lit("").alias("path"), lit(0).cast("bigint").alias("written")
    return metadata["file_path"].alias("path"), unix_millis(
        metadata["file_modification_time"]
    ).alias("written")
