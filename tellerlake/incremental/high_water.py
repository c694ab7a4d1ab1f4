"""Load an append-only feed incrementally using a high-water mark."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from tellerlake.functions.dates import timestamp_literal
from tellerlake.functions.money import money_sum, total_or_zero
from tellerlake.sources.tables import Table


def rows_after_high_water(
    source: DataFrame, target: DataFrame, column: str
) -> DataFrame:
    """Return the source rows where ``column`` exceeds the target's maximum, or all rows if the target is empty.

    The high-water mark is inlined as a literal so the source scan can skip files and row groups below it.
    """
    (watermark,) = target.agg(F.max(column).cast("string")).first()
    return (
        source
        if watermark is None
        else source.filter(
            col(column) > lit(watermark).cast(target.schema[column].dataType)
        )
    )


def append_new_rows(target: Table, source: DataFrame, column: str) -> None:
    """Append the source rows above the target's high-water mark, tagged with the next ``load_no``.

    Each load is one partition whose values all exceed those of earlier loads, so the high-water mark
    is read from the latest non-empty partition only.
    """
    current_version = target.latest()
    load_no = current_version.number + 1
    last_nonempty_load = current_version.tags.get("last_filled_load")
    if last_nonempty_load:
        source = rows_after_high_water(
            source, target.read().filter(col("load_no") == last_nonempty_load), column
        )
    staged = target.stage(
        source.withColumn("load_no", lit(load_no)), "load_no", rebalance=False
    )
    target.publish(
        current_version.contents + staged,
        last_filled_load=load_no if staged.folders else last_nonempty_load,
    )


def update_lifetime_values(totals: Table, transactions: DataFrame) -> None:
    """Incrementally update each customer's exact lifetime ``value``, aggregating only the latest loads.

    Lifetime value is the only mart measure that needs the full history. The latest load may be
    incomplete, so the total before it is stored separately as ``earlier_value`` and the next run
    re-aggregates that load. If an older load gains rows, which is detected from row counts by
    ``landed_at`` alone, the totals are fully recomputed.
    """
    landed_at = col("landed_at")
    tags = totals.latest().tags
    watermark = datetime.fromisoformat(
        tags.get("newest_load", datetime.min.isoformat())
    )
    load_counts = transactions.groupBy(landed_at).count()
    latest_load_ts, latest_load_count, total_count, count_before_watermark = (
        load_counts.agg(
            F.max(landed_at),
            max_by("count", landed_at),
            F.sum("count"),
            F.sum(
                when(landed_at < timestamp_literal(watermark), col("count")).otherwise(
                    0
                )
            ),
        ).first()
    )
    latest_load_ts = latest_load_ts or datetime.min
    is_incremental = (
        totals.exists()
        and latest_load_ts >= watermark
        and count_before_watermark == tags.get("earlier_rows")
    )

    amount = col("transaction_amount")
    pending = (
        transactions.filter(landed_at >= timestamp_literal(watermark))
        if is_incremental
        else transactions
    )
    new_totals = pending.groupBy("customer_id").agg(
        money_sum(amount).alias("value"),
        money_sum(when(landed_at < timestamp_literal(latest_load_ts), amount)).alias(
            "earlier_value"
        ),
    )
    if is_incremental:
        previous_totals = totals.read().withColumn("value", col("earlier_value"))
        grouped = new_totals.unionByName(previous_totals).groupBy("customer_id")
        new_totals = grouped.agg(
            *(
                total_or_zero(F.sum(name)).alias(name)
                for name in ("value", "earlier_value")
            )
        )
    totals.replace(
        new_totals,
        newest_load=latest_load_ts.isoformat(),
        earlier_rows=(total_count or 0) - (latest_load_count or 0),
    )
