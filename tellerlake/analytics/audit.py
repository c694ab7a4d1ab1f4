"""Change logs derived from history tables. Each key has at most one version per run, so window partitions are small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    nullif,
    struct,
    when,
)

from tellerlake.functions import explode_rows
from tellerlake.functions.money import to_decimal_amount
from tellerlake.operators.rows import drop_missing

TRANSITION_TYPES = ("opened", "changed", "closed", "reopened")


def get_version_transitions(history: DataFrame, key: str) -> DataFrame:
    """Return one row per key and change timestamp (``moment``), with ``kind`` set to one of ``TRANSITION_TYPES``.

    ``old`` and ``new`` hold the versions valid immediately before and after the change, or null if there is none.
    """
    by_key = Window.partitionBy(key).orderBy("valid_from")
    version = struct(*(name for name in history.columns if name != key))
    with_adjacent = history.withColumns(
        {
            "before": lag(version).over(by_key),
            "next_start": lead("valid_from").over(by_key),
        }
    )

    is_contiguous = col("before.valid_to") == col("valid_from")
    start_kind = (
        when(col("before").isNull(), "opened")
        .when(is_contiguous, "changed")
        .otherwise("reopened")
    )
    start = {
        "moment": "valid_from",
        "kind": start_kind,
        "old": when(is_contiguous, col("before")),
        "new": version,
    }
    end = {
        "moment": nullif("valid_to", "next_start"),
        "kind": lit("closed"),
        "old": version,
        "new": lit(None),
    }
    return drop_missing(with_adjacent.select(key, explode_rows(start, end)), "moment")


def get_attribute_changes(
    history: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per attribute changed between contiguous versions, with old and new values as strings."""
    comparisons = (
        {
            "attribute": lit(name),
            "old_value": col("old")[name].cast("string"),
            "new_value": col("new")[name].cast("string"),
        }
        for name in attributes
    )
    return (
        get_version_transitions(history, key)
        .filter(col("kind") == "changed")
        .select(key, col("moment").alias("changed_at"), explode_rows(*comparisons))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def get_lifecycle_events(enrollment_history: DataFrame) -> DataFrame:
    """Return the opening, limit change, closure and reopening events for each enrollment."""
    version = coalesce("new", "old")
    return get_version_transitions(enrollment_history, "enrollment_pk").select(
        "enrollment_pk",
        col("moment").alias("event_ts"),
        when(col("kind") == "changed", "limit_changed")
        .otherwise(col("kind"))
        .alias("event"),
        *(
            version[name].alias(name)
            for name in ("product_id", "customer_id", "product_type")
        ),
        to_decimal_amount("old.credit_limit").alias("old_limit"),
        to_decimal_amount("new.credit_limit").alias("new_limit"),
    )


def summarize_runs(history: DataFrame, key: str) -> DataFrame:
    """Count the keys opened, changed, closed and reopened by each run that modified the history table."""
    counts = (count_if(col("kind") == kind).alias(kind) for kind in TRANSITION_TYPES)
    validity_intervals = history.select(key, "valid_from", "valid_to")
    return (
        get_version_transitions(validity_intervals, key)
        .groupBy(col("moment").alias("run_ts"))
        .agg(*counts)
    )
