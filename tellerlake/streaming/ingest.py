"""Incremental ingestion of landing files into the bronze layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tellerlake.session import run_concurrently
from tellerlake.sources.bronze import feed_folder, load_feed, stage_records
from tellerlake.sources.delimited import mark_headers, parse_lines, scan_text
from tellerlake.sources.feeds import EVENT_FEEDS, FEED_LAYOUTS, as_ddl, file_stream
from tellerlake.sources.folders import Folder
from tellerlake.sources.tables import Table
from tellerlake.sources.warehouse import BRONZE, QUARANTINE, Warehouse
from tellerlake.streaming.sinks import is_batch_committed, start_stream


def ingest_files(
    folder: str, feed: str, bronze: Table, quarantine: Table, every: str | None = None
) -> StreamingQuery:
    """Load each file that appears in a feed's landing folder exactly once, quarantining malformed lines."""

    def write_batch(lines_df: DataFrame, batch_id: int) -> None:
        manifest, rejected_df = stage_records(
            parse_lines(mark_headers(lines_df), FEED_LAYOUTS[feed]), bronze
        )
        if not is_batch_committed(quarantine, batch_id):
            quarantine.append(rejected_df, batch_id=batch_id)
        bronze.publish(bronze.latest().contents + manifest, batch_id=batch_id)

    bronze.create(
        StructType.fromDDL(as_ddl({"file_name": "string", **FEED_LAYOUTS[feed]}))
    )
    return start_stream(
        scan_text(file_stream(bronze.folder.spark), folder),
        bronze,
        write_batch,
        every=every,
    )


def update_bronze(warehouse: Warehouse, landing_dir: str) -> dict[str, DataFrame]:
    """Reload the two full-extract feeds, ingest the event feeds incrementally, and return all four bronze tables."""

    def update_feed(feed: str) -> None:
        if feed in EVENT_FEEDS:
            tables = (warehouse.table(layer, feed) for layer in (BRONZE, QUARANTINE))
            ingest_files(
                feed_folder(Folder(warehouse.spark, landing_dir), feed), feed, *tables
            ).awaitTermination()
        else:
            load_feed(warehouse, landing_dir, feed)

    run_concurrently(
        warehouse.spark, (partial(update_feed, feed) for feed in FEED_LAYOUTS)
    )
    return {feed: warehouse.read_source(feed) for feed in FEED_LAYOUTS}
