"""Write-audit-publish: validate staged data on disk before it becomes visible to readers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lit, struct, when

from tellerlake.functions.aggregates import conditional_sum
from tellerlake.functions.dates import timestamp_literal
from tellerlake.operators.scd2 import run_order_window
from tellerlake.quality.rules import Check, ReportTable, Tables, get_suite_model
from tellerlake.sources.tables import Table


def publish_checked(
    df: DataFrame,
    table: Table,
    suite: Sequence[Check],
    report: ReportTable,
    parents: Tables | None = None,
    fingerprint: str | None = None,
    partition_by: str | None = None,
) -> bool:
    """Replace ``table`` with ``df`` only if it passes every blocking test, and record the results either way.

    Args:
        suite: The tests to run on ``df``, all belonging to a single model.
        parents: The tables referenced by the relationship tests.
        fingerprint: Identifies the candidate version; stored with both the table and the test results.
    """
    model = get_suite_model(suite)
    candidate = table.stage(df, partition_by)
    report.record({**(parents or {}), model: table.scan(candidate)}, suite, fingerprint)
    passed = report.passed(suite)
    if passed:
        table.publish(candidate, stamp=fingerprint)
    return passed


def publish_runs(
    extracts: DataFrame, key: str, runs: DataFrame, table: Table, audit_table: Table
) -> None:
    """Validate each run's full extract in order, replacing ``table`` if ``key`` is non-null and unique.

    The entire backlog is validated in one pass. Only the latest valid extract is written, since it
    would immediately overwrite the earlier ones. Runs that already have an audit result are skipped.

    Args:
        extracts: The candidate extracts, identified by ``extract_ts``.
        runs: The distinct ``extract_ts`` of the runs. A run may have no rows.
    """
    checkpoint = audit_table.latest().tags
    watermark = datetime.fromisoformat(
        checkpoint.get("run_ts", datetime.min.isoformat())
    )
    is_pending = col("extract_ts") > timestamp_literal(watermark)
    results_df = (
        runs.filter(is_pending)
        .join(_key_check_counts(extracts.filter(is_pending), key), "extract_ts", "left")
        .fillna(0)
    )

    passed = col("null_ids") + col("repeated_ids") == 0
    live_run = F.max(when(passed, struct("extract_ts", "row_count"))).over(
        run_order_window()
    )
    previous_live_ts = lit(checkpoint.get("live_run_ts")).cast("timestamp_ntz")
    staged = audit_table.stage(
        results_df.withColumns({"published": passed, "live": live_run}).select(
            col("extract_ts").alias("run_ts"),
            *("row_count", "null_ids", "repeated_ids", "published"),
            coalesce("live.extract_ts", previous_live_ts).alias("live_run_ts"),
            coalesce("live.row_count", lit(checkpoint.get("live_rows", 0))).alias(
                "live_rows"
            ),
        )
    )
    last_run = audit_table.scan(staged).orderBy(desc("run_ts")).first()
    if last_run is None:
        return
    live_tags = {
        "live_run_ts": last_run.live_run_ts and last_run.live_run_ts.isoformat(),
        "live_rows": last_run.live_rows,
    }
    # After an interrupted run, the target table can be ahead of the audit table and must not be rolled back.
    if last_run.live_run_ts and live_tags["live_run_ts"] > table.latest().tags.get(
        "live_run_ts", ""
    ):
        table.replace(
            extracts.filter(
                col("extract_ts") == timestamp_literal(last_run.live_run_ts)
            ),
            **live_tags,
        )
    audit_table.publish(
        audit_table.latest().contents + staged,
        run_ts=last_run.run_ts.isoformat(),
        **live_tags,
    )


def _key_check_counts(extracts: DataFrame, key: str) -> DataFrame:
    key_counts = extracts.groupBy("extract_ts", key).count()
    return key_counts.groupBy("extract_ts").agg(
        F.sum("count").alias("row_count"),
        conditional_sum("count", col(key).isNull()).alias("null_ids"),
        count_if(col(key).isNotNull() & (col("count") > 1)).alias("repeated_ids"),
    )
