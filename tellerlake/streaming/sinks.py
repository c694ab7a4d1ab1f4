"""Exactly-once streaming sinks for warehouse tables.

Spark can replay the last micro-batch after a restart. Each commit records the ID of the batch that
produced it, so batches that are already committed are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery

from tellerlake.sources.tables import Table, Tag
from tellerlake.sources.warehouse import UPSERT_KEYS

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Unless the session overrides these, keep state on disk instead of the JVM heap and checkpoint only the changelog.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Pass each uncommitted micro-batch to ``write_batch``, which must commit it to ``table`` with ``batch_id=``.

    The checkpoint is stored in the table's folder so it always stays with the data.

    Args:
        every: Processing-time trigger interval, such as ``1 minute``. If omitted, the query processes
            all available data and stops.
    """
    if table.latest().contents.folders and not is_batch_committed(table, 0):
        raise ValueError(
            f"{table.folder.path} was last written by a batch job, whose rows a stream would repeat"
        )

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            write_batch(batch_df, batch_id)
        elif output_mode != "append":
            # Spark commits a batch's state only when the batch is evaluated, so force it with a no-op write.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (table.folder / "_stream").path)
        .foreachBatch(write_if_uncommitted)
    )
    with _use_state_store_defaults(stream_df.sparkSession):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether a micro-batch has already been committed to the table."""
    return table.latest().tags.get("batch_id", -1) >= batch_id


class KeyedTable:
    """A merge-on-read table for streaming upserts, with one current row per key.

    Each batch appends only its changed rows, and reads return the latest row per key. After
    ``max_deltas`` batches, the next upsert compacts the table, which also bounds the number of
    stored rows per key.
    """

    def __init__(self, table: Table, keys: Sequence[str], max_deltas: int = 16) -> None:
        self.table = table
        self.keys = keys
        self.max_deltas = max_deltas

    def follow(
        self, aggregate_df: DataFrame, every: str | None = None, **tags: Tag
    ) -> StreamingQuery:
        """Start a query that upserts updates from a streaming aggregation; see ``start_stream``."""
        return start_stream(
            aggregate_df, self.table, partial(self.upsert, **tags), "update", every
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in ``keys_df``."""
        df = (
            self.table.read()
            if keys_df is None
            else self.table.read().join(keys_df, list(self.keys), "left_semi")
        )
        return (df if self._deltas() <= 1 else self._latest(df)).drop("batch_id")

    def upsert(self, updates_df: DataFrame, batch_id: int, **tags: Tag) -> None:
        """Insert or update rows by key."""
        batch_df = updates_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if self._deltas() < self.max_deltas:
            self.table.append(
                batch_df, **self._tags(batch_id, self._deltas() + 1), **tags
            )
        else:
            self.replace(
                self._latest(self.table.read().unionByName(batch_df)), batch_id, **tags
            )

    def replace(self, rows: DataFrame, batch_id: int, **tags: Tag) -> None:
        """Replace the table's contents with ``rows`` as of ``batch_id``."""
        batch_df = rows.withColumn("batch_id", lit(batch_id).cast("bigint"))
        self.table.replace(batch_df, **self._tags(batch_id, 1), **tags)

    def _tags(self, batch_id: int, num_deltas: int) -> dict[str, Tag]:
        return {
            "batch_id": batch_id,
            "deltas": num_deltas,
            UPSERT_KEYS: ", ".join(self.keys) if num_deltas > 1 else None,
        }

    def _deltas(self) -> int:
        return self.table.latest().tags.get("deltas", 0)

    def _latest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("batch_id"))
        )
        return df.withColumn("_age", row_number).filter(col("_age") == 1).drop("_age")


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults. A query copies the session config at start, so they can then be unset."""
    missing_conf = {
        key: value
        for key, value in STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
