"""Jobs that ingest and inspect the feeds' delimited landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tellerlake.settings import DEFAULTS, Settings
from tellerlake.sources import bronze, delimited
from tellerlake.sources.feeds import CUSTOMERS, FEED_LAYOUTS, LANDING_LINES, Feeds
from tellerlake.sources.warehouse import Warehouse


def load_bronze(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the four bronze tables from the landing files and report loaded and rejected row counts per file."""
    lines = Feeds(spark, data_dir).read(LANDING_LINES)
    warehouse = Warehouse(spark, settings.warehouse_dir, listed=True)
    bronze.load_bronze(warehouse, bronze.restore_landing(lines))
    return bronze.load_report(warehouse, lines)


def read_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer files with their declared schema, keeping malformed lines in ``bad_line``."""
    landing_dir = bronze.restore_landing(
        Feeds(spark, data_dir).read(LANDING_LINES), [CUSTOMERS]
    )
    return delimited.read_delimited(spark, landing_dir, FEED_LAYOUTS[CUSTOMERS])


def infer_landing_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each landing file's column types to reveal drift from the declared schema."""
    lines = (
        Feeds(spark, data_dir)
        .read(LANDING_LINES)
        .withColumn("is_header", col("line_no") == 1)
    )
    return delimited.infer_types(lines, ["feed", "file_name"])
