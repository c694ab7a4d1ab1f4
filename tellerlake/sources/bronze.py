"""Ingestion of landing files into the bronze layer."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from tellerlake.operators.rows import union_all
from tellerlake.session import run_concurrently
from tellerlake.sources.delimited import (
    write_landing_files,
    parse_inferred,
    parse_lines,
    read_lines,
)
from tellerlake.sources.feeds import FEED_LAYOUTS, header_layout
from tellerlake.sources.folders import Folder, scratch_folder
from tellerlake.sources.tables import Manifest, Table
from tellerlake.sources.warehouse import BRONZE, QUARANTINE, Warehouse


def restore_landing(
    lines: DataFrame, feeds: Collection[str] = tuple(FEED_LAYOUTS)
) -> str:
    """Restore archived lines as files in a new scratch folder, partitioned by feed, and return its path."""
    landing = scratch_folder(lines.sparkSession, "landing")
    write_landing_files(
        lines.filter(col("feed").isin(*feeds)), landing.path, by=["feed"]
    )
    for feed in feeds:
        (landing / f"feed={feed}").make()
    return landing.path


def feed_folder(landing: Folder, feed: str) -> str:
    """Return a feed's landing path: the ``feed=<name>`` partition if it exists, otherwise ``<name>``."""
    return (landing / (f"feed={feed}" if landing.holds(f"feed={feed}") else feed)).path


def stage_records(
    parsed_df: DataFrame, bronze_table: Table
) -> tuple[Manifest, DataFrame]:
    """Stage parsed lines in one pass. Return a publishable manifest of the valid rows, and the rejected lines."""
    outcome = when(col("bad_line").isNull(), "loaded").otherwise("rejected")
    staged = bronze_table.stage(
        parsed_df.withColumn("outcome", outcome), "outcome", rebalance=False
    )
    loaded, rejected = bronze_table.split(staged, ["loaded"])
    rejected_df = bronze_table.scan(rejected).select("file_name", "bad_line")
    return Manifest(parsed_df.drop("bad_line").schema, loaded.folders), rejected_df


def load_feed(
    warehouse: Warehouse, landing_dir: str, feed: str, infer: bool = False
) -> None:
    """Overwrite a feed's bronze and quarantine tables with the contents of its landing folder.

    The load is skipped if the table was already loaded from the same files with the same ``infer`` setting.

    Args:
        infer: Whether to infer column types. If true, only lines with the wrong field count are rejected.
    """
    bronze_table = warehouse.table(BRONZE, feed)
    lines = read_lines(
        warehouse.spark, feed_folder(Folder(warehouse.spark, landing_dir), feed)
    )
    source_fingerprint = f"{warehouse.origins({feed: lines})[feed]} {'inferred' if infer else 'declared'}"
    if bronze_table.latest().tags.get("origin") == source_fingerprint:
        bronze_table.announce()
        return
    if infer:
        parsed_df = parse_inferred(lines, list(header_layout(feed)), as_text=["mobile"])
    else:
        parsed_df = parse_lines(lines, FEED_LAYOUTS[feed])
    manifest, rejected_df = stage_records(parsed_df, bronze_table)
    warehouse.table(QUARANTINE, feed).replace(rejected_df)
    bronze_table.publish(manifest, origin=source_fingerprint)


def load_bronze(
    warehouse: Warehouse, landing_dir: str, infer: bool = False
) -> dict[str, DataFrame]:
    """Load all four feeds concurrently with ``load_feed`` and return their bronze tables."""
    run_concurrently(
        warehouse.spark,
        (
            partial(load_feed, warehouse, landing_dir, feed, infer)
            for feed in FEED_LAYOUTS
        ),
    )
    return {feed: warehouse.read_source(feed) for feed in FEED_LAYOUTS}


def load_report(warehouse: Warehouse, source_files: DataFrame) -> DataFrame:
    """Count the loaded and rejected rows for each ``feed`` and ``file_name`` in ``source_files``."""
    layer_dfs = [
        warehouse.table(layer, feed)
        .read()
        .select(lit(feed).alias("feed"), "file_name", lit(layer).alias("layer"))
        for feed in FEED_LAYOUTS
        for layer in (BRONZE, QUARANTINE)
    ]
    return (
        union_all([*layer_dfs, source_files.select("feed", "file_name")])
        .groupBy("feed", "file_name")
        .agg(
            count_if(col("layer") == BRONZE).alias("loaded_rows"),
            count_if(col("layer") == QUARANTINE).alias("rejected_rows"),
        )
    )
