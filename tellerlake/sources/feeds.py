"""Declared schemas and Parquet readers for the bank's four feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_millis
from pyspark.sql.streaming import DataStreamReader

from tellerlake.sources.folders import Folder
from tellerlake.sources.warehouse import path_relation_sql

CUSTOMERS = "customer_raw"
ENROLLMENTS = "product_enrollments"
TRANSACTIONS = "transaction_history"
INTERACTIONS = "crm_interactions"
EVENT_FEEDS = (TRANSACTIONS, INTERACTIONS)

CUSTOMER_EXTRACTS = "customer_extracts"
ENROLLMENT_EXTRACTS = "enrollment_extracts"
LEGACY_HISTORY = "legacy_customer_history"
LANDING_LINES = "landing_lines"

# Field names and types for each feed, in source file order.
FEED_LAYOUTS = {
    CUSTOMERS: {
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "mobile": "string",
        "gender": "string",
        "date_of_birth": "date",
        "signup_date": "date",
    },
    ENROLLMENTS: {
        "product_id": "bigint",
        "customer_id": "bigint",
        "product_type": "string",
        "enrollment_date": "date",
        "limit_amount": "double",
    },
    TRANSACTIONS: {
        "transaction_id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "transaction_amount": "double",
        "closing_balance": "double",
        "transaction_date": "timestamp_ntz",
        "status": "string",
    },
    INTERACTIONS: {
        "interaction_id": "bigint",
        "customer_id": "bigint",
        "interaction_type": "string",
        "interaction_date": "date",
    },
}

# Source header names that differ from the declared field names.
HEADER_TO_FIELD = {"limit": "limit_amount"}

TABLE_COLUMNS = {
    CUSTOMERS: FEED_LAYOUTS[CUSTOMERS],
    ENROLLMENTS: FEED_LAYOUTS[ENROLLMENTS],
    TRANSACTIONS: {**FEED_LAYOUTS[TRANSACTIONS], "landed_at": "timestamp_ntz"},
    INTERACTIONS: {**FEED_LAYOUTS[INTERACTIONS], "landed_at": "timestamp_ntz"},
    CUSTOMER_EXTRACTS: {**FEED_LAYOUTS[CUSTOMERS], "extract_ts": "timestamp_ntz"},
    ENROLLMENT_EXTRACTS: {**FEED_LAYOUTS[ENROLLMENTS], "extract_ts": "timestamp_ntz"},
    LEGACY_HISTORY: {
        **FEED_LAYOUTS[CUSTOMERS],
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    LANDING_LINES: {
        "file_name": "string",
        "feed": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

_TOTALS_SCHEMA = "extract_ts timestamp_ntz, row_count bigint"

# Maximum input size per micro-batch, so that a large backlog is processed incrementally.
MAX_BATCH_BYTES = 256 * 2**30


def header_layout(feed: str) -> dict[str, str]:
    """Return a feed's field types keyed by source header name."""
    field_to_header = {field: header for header, field in HEADER_TO_FIELD.items()}
    return {
        field_to_header.get(field, field): dtype
        for field, dtype in FEED_LAYOUTS[feed].items()
    }


def as_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in columns.items())


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader, overriding ``maxFileAge`` so late files over a week old are not skipped."""
    return spark.readStream.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, maxFileAge="36500d"
    )


class Feeds:
    """Reader for the input tables in a folder, each a Parquet file or folder named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(as_ddl(TABLE_COLUMNS[name])).parquet(
            f"{self.data_dir}/{name}.parquet"
        )

    def in_sql(self, name: str) -> str:
        """Return the table reference to use in a SQL ``FROM`` clause."""
        return path_relation_sql(
            "parquet", Folder(self.spark, f"{self.data_dir}/{name}.parquet").qualified()
        )

    def control_totals(self, archive: str) -> DataFrame:
        """Return the ``extract_ts`` and ``row_count`` of each archived extract that is known to be complete.

        The source system marks extracts complete by listing them in ``<archive>_totals.parquet``. Without that
        table, files no newer than the ``_SUCCESS`` marker count as complete, as does a single-file archive.
        """
        folder = Folder(self.spark, self.data_dir)
        if folder.holds(totals_file := f"{archive}_totals.parquet"):
            totals = self.spark.read.schema(_TOTALS_SCHEMA).parquet(
                (folder / totals_file).path
            )
            return totals.groupBy("extract_ts").agg(
                F.max("row_count").alias("row_count")
            )
        archive_path = folder / f"{archive}.parquet"
        is_complete = lit(archive_path.is_file())
        if not archive_path.is_file() and archive_path.holds("_SUCCESS"):
            is_complete = (
                unix_millis("_metadata.file_modification_time")
                <= (archive_path / "_SUCCESS").modified_millis()
            )
        return (
            self.read(archive)
            .filter(is_complete)
            .groupBy("extract_ts")
            .agg(count("*").alias("row_count"))
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream."""
        # A glob pattern matches either a single file or a folder; a plain path would have to be a folder.
        return (
            file_stream(self.spark)
            .schema(as_ddl(TABLE_COLUMNS[name]))
            .parquet(f"{self.data_dir}/{{{name}.parquet}}")
        )

    def current(self) -> dict[str, DataFrame]:
        """Return the four feeds, keyed by name."""
        return {name: self.read(name) for name in FEED_LAYOUTS}

    def with_archives(self) -> dict[str, DataFrame]:
        """Return the four feeds and the two archives of historical snapshots, keyed by name."""
        return {
            name: self.read(name)
            for name in (*FEED_LAYOUTS, CUSTOMER_EXTRACTS, ENROLLMENT_EXTRACTS)
        }

    @property
    def customers(self) -> DataFrame:
        """The current full snapshot of customers."""
        return self.read(CUSTOMERS)

    @property
    def enrollments(self) -> DataFrame:
        """The current full snapshot of accounts and their holders."""
        return self.read(ENROLLMENTS)

    @property
    def transactions(self) -> DataFrame:
        """All transaction records received."""
        return self.read(TRANSACTIONS)

    @property
    def interactions(self) -> DataFrame:
        """All recorded customer interactions."""
        return self.read(INTERACTIONS)
