"""Skew-aware joins and per-group aggregates.

A single merchant, a placeholder email or the null id can account for a third of a table. These hot
keys are detected from a small sample and salted across many tasks; all other keys are processed as
usual. Sampling only affects partitioning, never the output rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tellerlake.functions import ColumnOrName

# A key is hot if its row count exceeds both this setting and the average rows per task.
HOT_ROWS_SETTING = "spark.tellerlake.minHotKeyRows"
DEFAULT_HOT_ROWS = 20_000

_SAMPLED_ROWS_AT_THRESHOLD = 40
# Salt buckets are hash-partitioned, so they must be much smaller than an average task to balance the load.
_SALTS_PER_TASK_SHARE = 8


def min_hot_rows(spark: SparkSession) -> int:
    """Return the row count that a key must exceed to be considered hot in this session."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def num_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of a table, always fewer than the shuffle partition count. Falsy if there are none.

    Attributes:
        pieces: The number of salt buckets for each hot key, keyed by its 64-bit hash.
        rows: The estimated total row count of all hot keys.
    """

    pieces: dict[int, int]
    rows: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[ColumnOrName]) -> HotKeys:
        """Detect hot keys in ``df`` with one job that reads only the key columns.

        If ``keys`` is empty, all rows form one group, which is hot regardless of its size.
        """
        return cls.find_each(df, [keys])[0]

    @classmethod
    def find_each(
        cls, df: DataFrame, key_sets: Sequence[Sequence[ColumnOrName]]
    ) -> list[HotKeys]:
        """Detect hot keys for several key sets in a single pass over ``df``."""
        return cls._from_sample(
            df, key_sets, min_hot_rows(df.sparkSession) if all(key_sets) else 1
        )

    @classmethod
    def find_in_stored(cls, df: DataFrame, keys: Sequence[ColumnOrName]) -> HotKeys:
        """Detect hot keys in a DataFrame that is cheap to count, such as a stored table.

        The average rows per task is then known up front, so the sample size is independent of the
        table size and no minimum threshold is needed to keep it small.
        """
        rows_per_task = df.count() // num_shuffle_partitions(df.sparkSession)
        return cls._from_sample(df, [keys], max(rows_per_task, 1))[0]

    @classmethod
    def _from_sample(
        cls, df: DataFrame, key_sets: Sequence[Sequence[ColumnOrName]], min_rows: int
    ) -> list[HotKeys]:
        num_partitions = num_shuffle_partitions(df.sparkSession)
        fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / min_rows)
        sample = df.sample(fraction, seed=1).select(
            posexplode(array(*map(_key_hash, key_sets))).alias("set", "key")
        )
        # Every set has the same total and fewer than ``num_partitions`` hot keys, so the limit keeps all of them.
        top_counts = (
            sample.rollup("set", "key")
            .count()
            .orderBy(desc("count"))
            .limit((num_partitions + 1) * len(key_sets) + 1)
        )
        counts = {(index, key): count for index, key, count in top_counts.collect()}
        threshold = max(min_rows * fraction, counts.get((0, None), 0) / num_partitions)

        def get_hot_keys(set_index: int) -> HotKeys:
            key_counts = {
                key: count
                for (index, key), count in counts.items()
                if index == set_index and key is not None
            }
            hot_counts = {
                key: count for key, count in key_counts.items() if count > threshold
            }
            salt_counts = {
                key: math.ceil(count / threshold * _SALTS_PER_TASK_SHARE)
                for key, count in hot_counts.items()
            }
            return cls(salt_counts, math.ceil(sum(hot_counts.values()) / fraction))

        return [get_hot_keys(index) for index in range(len(key_sets))]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def include(self, keys: Sequence[ColumnOrName]) -> Column:
        """Return whether a row's key is hot. The result is never null."""
        return _key_hash(keys).isin(list(self.pieces))

    def salts(self, keys: Sequence[ColumnOrName]) -> Column:
        """Return the number of salt buckets for a row's key, or 1 if the key is not hot."""
        salt_counts = expr(
            f"map({', '.join(f'{key}L, {count}' for key, count in self.pieces.items())})"
        )
        return when(self.include(keys), salt_counts[_key_hash(keys)]).otherwise(1)


def repartition_unless_skewed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so that finer-grained downstream aggregations and windows share one shuffle.

    If there is a hot key, return ``df`` unchanged so that the next aggregation reduces it before shuffling.
    """
    return df if HotKeys.find(df, keys) else df.repartition(*keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting the hot keys of ``left`` to spread their rows across tasks.

    Only the ``right`` rows of hot keys are replicated. There is no broadcast hint: Spark still
    broadcasts ``right`` when its measured size allows.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        condition: An additional join condition on columns whose names occur on one side only.
        hot: The hot keys of ``left``. Pass them when they are cheaper to detect upstream.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted on its left side")
    hot = HotKeys.find(left, keys) if hot is None else hot
    right_keys = {key: f"_right_{key}" for key in keys}
    right = right.withColumnsRenamed(right_keys)
    join_conditions = [
        col(key) == col(right_key) for key, right_key in right_keys.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    if hot:
        # Including the partition id spreads duplicate rows. Unlike a random salt, it is deterministic
        # across task retries.
        salt = pmod(xxhash64(spark_partition_id(), *left.columns), hot.salts(keys))
        cast_right_keys = [
            col(right_keys[key]).try_cast(left.schema[key].dataType) for key in keys
        ]
        left = left.withColumn("_salt", salt)
        right = right.withColumn(
            "_right_salt", explode(sequence(lit(0), hot.salts(cast_right_keys) - 1))
        )
        join_conditions.append(col("_salt") == col("_right_salt"))
    return left.join(right, join_conditions, how).drop(
        "_salt", "_right_salt", *right_keys.values()
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row. Keys must not be null.

    Uses a single window when there are no hot keys. Otherwise, the groups are aggregated map-side
    and joined back with a salted join.
    """
    hot = HotKeys.find(df, keys) if hot is None else hot
    if not hot:
        return df.withColumns(
            {
                name: agg.over(Window.partitionBy(*keys))
                for name, agg in aggregates.items()
            }
        )
    aggregated_df = df.groupBy(*keys).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    return salted_join(df, aggregated_df, keys, hot=hot)


def repeat_rows(df: DataFrame, count_col: str, index_col: str = "copy_no") -> DataFrame:
    """Invert a ``groupBy().count()``: emit each row ``count_col`` times, numbered from 1.

    Each count is first split into bounded chunks, which are shuffled so that a very large group is
    expanded by many tasks.
    """
    chunk_size = min_hot_rows(df.sparkSession)
    chunks = df.filter(col(count_col) > 0).withColumn(
        "_first", explode(sequence(lit(1), count_col, lit(chunk_size)))
    )
    repartitioned_df = chunks.repartition(
        num_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    indices = sequence("_first", least(col("_first") + chunk_size - 1, count_col))
    return repartitioned_df.withColumn(index_col, explode(indices)).drop(
        "_first", count_col
    )


def _key_hash(keys: Sequence[ColumnOrName]) -> Column:
    return xxhash64(lit(0), *keys)
