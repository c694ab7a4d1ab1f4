"""Detect and repair invalid or overlapping versions in an SCD2 history.

A corrupt history can contain any number of versions per key, so every ordered operation here uses a
``SlicedWindow``.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tellerlake.functions.aggregates import max_struct
from tellerlake.operators.ordered import (
    SlicedWindow,
    preceding_max,
    next_row,
    previous_row,
)
from tellerlake.operators.skew import repeat_rows
from tellerlake.operators.versions import is_open


class RepairResult(NamedTuple):
    """The repaired history, and the distinct dropped rows with their ``copies`` count and ``reason``."""

    versions: DataFrame
    dropped: DataFrame


def overlapping_versions(history: DataFrame, key: str) -> DataFrame:
    """Return versions that start before an earlier version of the same key ends.

    Among identical intervals, all but the first count as overlapping. ``earlier_valid_to`` is the
    latest ``valid_to`` of the earlier versions, or null if any of them is open.
    """
    intervals = history.filter(_has_positive_duration()).select(
        key, "valid_from", _valid_to_sort_key().alias("end")
    )
    counts = intervals.groupBy(key, "valid_from", "end").agg(count("*").alias("copies"))
    with_prior_end = SlicedWindow(intervals, [key], ["valid_from", "end"]).add(
        counts, earlier=preceding_max("end")
    )

    overlaps_prior = col("earlier.open") | (col("valid_from") < col("earlier.valid_to"))
    candidates = repeat_rows(
        with_prior_end.filter(overlaps_prior | (col("copies") > 1)), "copies"
    )
    is_duplicate = col("copy_no") > 1
    prior_end = when(is_duplicate, greatest("earlier", "end")).otherwise(col("earlier"))
    return candidates.filter(is_duplicate | overlaps_prior).select(
        key,
        "valid_from",
        "end.valid_to",
        prior_end["valid_to"].alias("earlier_valid_to"),
    )


def repair_history(
    history: DataFrame, key: str, attributes: Sequence[str]
) -> RepairResult:
    """Rebuild a history as non-overlapping versions.

    Empty and reversed intervals are dropped. Versions with the same start are deduplicated, keeping
    the one with the latest end, then the greatest attributes. Each version is truncated at the start
    of the next. Contiguous versions with equal attributes are merged and counted in ``source_versions``.
    Gaps are preserved.
    """
    valid_rows = history.filter(_has_positive_duration())
    deduped = (
        valid_rows.groupBy(key, "valid_from")
        .agg(
            max_struct(
                is_open().alias("open"), "valid_to", struct(*attributes).alias("row")
            ).alias("best")
        )
        .select(key, "valid_from", "best.*")
    )
    window = SlicedWindow(valid_rows, [key], ["valid_from"])
    with_adjacent = window.add(
        deduped,
        before=previous_row("open", "valid_to", "row"),
        after=next_row("valid_from"),
    )

    is_contiguous = col("before.open") | (col("before.valid_to") >= col("valid_from"))
    extends_previous = is_contiguous & (col("before.row") == col("row"))
    truncated = with_adjacent.select(
        key,
        "row",
        "valid_from",
        least("valid_to", "after.valid_from").alias("valid_to"),
        when(extends_previous, None).otherwise(col("valid_from")).alias("own_start"),
    )
    merged = (
        window.add(truncated, earlier_start=preceding_max("own_start"))
        .groupBy(key, "row", coalesce("own_start", "earlier_start").alias("valid_from"))
        .agg(
            when(~bool_or(is_open()), F.max("valid_to")).alias("valid_to"),
            count("*").alias("source_versions"),
        )
    )
    versions = merged.select(key, "row.*", "valid_from", "valid_to", "source_versions")
    return RepairResult(
        versions,
        _dropped_rows(history, deduped.select(key, "row.*", "valid_from", "valid_to")),
    )


def _dropped_rows(history: DataFrame, deduped: DataFrame) -> DataFrame:
    deltas = history.select(*deduped.columns, lit(1).alias("copies")).unionByName(
        deduped.withColumn("copies", lit(-1))
    )
    dropped = (
        deltas.groupBy(*deduped.columns)
        .agg(F.sum("copies").alias("copies"))
        .filter(col("copies") > 0)
    )
    return dropped.withColumn(
        "reason",
        when(_has_positive_duration(), "same_start").otherwise("empty_interval"),
    )


def _has_positive_duration() -> Column:
    return is_open() | (col("valid_to") > col("valid_from"))


def _valid_to_sort_key() -> Column:
    """Build a sort key for ``valid_to`` that orders open versions last."""
    return struct(is_open().alias("open"), "valid_to")
