"""Merge full extracts into a history table once they are complete.

An extract may span many files and micro-batches. Merging a partial extract would expire every key
not yet received, so rows are buffered until their count matches the extract's control total.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from tellerlake.functions.dates import timestamp_literal
from tellerlake.models.snapshots import StaleRunError, StoredHistory
from tellerlake.sources.tables import Table
from tellerlake.streaming.sinks import is_batch_committed, start_stream


@dataclass(frozen=True)
class ExtractBuffer:
    """Buffers incoming extracts until they are complete, then merges them in timestamp order.

    Attributes:
        waiting: Buffer table for rows that have not been merged yet.
        too_late: Quarantine table for late rows, whose run is at or before the last merged run.
        control_totals: Returns the ``extract_ts`` and ``row_count`` of each extract the producer has marked complete.
    """

    history: StoredHistory
    waiting: Table
    too_late: Table
    control_totals: Callable[[], DataFrame]

    def follow(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of raw rows with an ``extract_ts`` column.

        Rows for an already merged run mean it was marked complete too early. They are quarantined
        and the stream fails with ``StaleRunError``. On restart, it resumes after those rows.
        """
        self.waiting.create(stream_df.schema)
        return start_stream(stream_df, self.waiting, self._receive, every=every)

    def merge_sealed(self) -> None:
        """Merge complete extracts. One with a missing or mismatched control total blocks all later extracts."""
        counts_df = self.waiting.read().groupBy("extract_ts").count()
        pending_df = counts_df.join(self.control_totals(), "extract_ts", "full").filter(
            self.history.lacks_run()
        )
        is_complete = coalesce("count", lit(0)).eqNullSafe(col("row_count"))
        (cutoff_ts,) = pending_df.filter(~is_complete).agg(F.min("extract_ts")).first()
        ready_df = (
            pending_df.filter(col("extract_ts") < timestamp_literal(cutoff_ts))
            if cutoff_ts
            else pending_df
        )
        self.history.merge(self.waiting.read(), ready_df.select("extract_ts"))

        # If the job stops here, the merged rows are no longer pending and the next call removes them from the buffer.
        if not self.waiting.read().filter(~self.history.lacks_run()).isEmpty():
            self.waiting.replace(
                self.waiting.read().filter(self.history.lacks_run()),
                **self.waiting.latest().tags,
            )

    def _receive(self, batch_df: DataFrame, batch_id: int) -> None:
        is_on_time = self.history.lacks_run()
        (late_ts,) = batch_df.filter(~is_on_time).agg(F.min("extract_ts")).first()
        if late_ts and not is_batch_committed(self.too_late, batch_id):
            self.too_late.append(batch_df.filter(~is_on_time), batch_id=batch_id)
        self.waiting.append(batch_df.filter(is_on_time), batch_id=batch_id)
        if late_ts:
            raise StaleRunError(
                f"rows came for the run of {late_ts}, which {self.history.snapshot.name} has passed"
            )
        self.merge_sealed()
