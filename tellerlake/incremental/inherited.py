"""Merge full extracts into a legacy SCD2 history that may have data quality issues."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tellerlake.models.snapshots import StaleRunError
from tellerlake.operators.scd2 import (
    Scd2Config,
    conflicting_keys,
    scd2_merge,
    rejected_rows,
)
from tellerlake.operators.versions import is_open
from tellerlake.session import run_concurrently
from tellerlake.sources.folders import materialize
from tellerlake.sources.tables import Table


def merge_legacy_history(
    table: Table,
    quarantine: Table,
    legacy_history: DataFrame,
    extract: DataFrame,
    config: Scd2Config,
    run_ts: datetime,
) -> DataFrame:
    """Merge an extract into the table, seeded from ``legacy_history``, and return its rows with this run's ``action``.

    Rows closed by an earlier run are stored in a separate partition that the merge neither reads nor rewrites.

    Raises:
        StaleRunError: The run predates the last one, or repeats it with a different extract. The table is unchanged.
    """
    last_run_ts = datetime.fromisoformat(
        table.latest().tags.get("run_ts", datetime.min.isoformat())
    )
    if run_ts < last_run_ts:
        raise StaleRunError(
            f"{table.folder.path} is already at {last_run_ts}, after {run_ts}"
        )
    history = (
        table.read().filter(~col("is_final")).drop("action", "is_final")
        if table.exists()
        else legacy_history
    )
    is_final = ~is_open() & (col("action") == "kept")
    merged = scd2_merge(history, extract, config, run_ts).withColumn(
        "is_final", is_final
    )
    staged, conflicts = run_concurrently(
        extract.sparkSession,
        [
            lambda: table.stage(merged, "is_final", rebalance=False),
            lambda: materialize(conflicting_keys(extract, config)),
        ],
    )
    if (
        run_ts == last_run_ts
        and not table.scan(staged).filter(col("action") != "kept").isEmpty()
    ):
        raise StaleRunError(
            f"{table.folder.path} already holds a different file for {run_ts}"
        )
    quarantine.replace(rejected_rows(extract, conflicts, config.key))
    finalized, _ = table.split(table.latest().contents, ["true"])
    table.publish(finalized + staged, run_ts=run_ts.isoformat())
    return table.read().drop("is_final")
