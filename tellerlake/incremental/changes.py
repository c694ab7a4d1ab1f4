"""Merge a new state into a keyed table and record a change data feed for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tellerlake.sources.folders import materialize
from tellerlake.sources.tables import Table


def compare_states(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the ``change`` type and new values for each key in either state. Values are null for deletes."""
    value_struct = struct(*(name for name in new_df.columns if name != key))
    joined = old_df.select(key, value_struct.alias("old")).join(
        new_df.select(key, value_struct.alias("new")), key, "full"
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("update")
    )
    return joined.select(key, change_type.alias("change"), "new.*")


def merge_state(
    table: Table, change_feed: Table, new_df: DataFrame, key: str
) -> DataFrame:
    """Apply the inserts, updates and deletes that make the table match ``new_df``, and return the diff.

    Changes are appended to ``change_feed`` with the resulting ``table_version``. Nothing is
    published if the table already exists and there are no changes.
    """
    next_version = table.latest().number + 1
    old_df = table.read() if table.exists() else new_df.limit(0)
    diff = materialize(compare_states(old_df, new_df, key))
    changes = diff.filter(col("change") != "unchanged")
    if not (table.exists() and changes.isEmpty()):
        # If the merge fails between these two writes, the retry overwrites the same change feed partition.
        change_feed.replace_partitions(
            changes.withColumn("table_version", lit(next_version)),
            "table_version",
            [next_version],
        )
        table.replace(diff.filter(col("change") != "delete").drop("change"))
    return diff
