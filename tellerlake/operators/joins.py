"""Joins between facts, dimensions and per-key aggregates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tellerlake.functions import ColumnOrName, as_column
from tellerlake.functions.aggregates import zero_if_null
from tellerlake.functions.dates import timestamp_literal
from tellerlake.operators.rows import union_all
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.operators.versions import current_rows, valid_at
from tellerlake.sources.folders import materialize


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    key: str,
    alias: str,
    how: str = "left",
    fixed_size: bool = False,
) -> DataFrame:
    """Add a dimension's ``key`` column as ``alias``. By default, unmatched rows are kept with a null.

    Args:
        on: Maps each join column of ``df`` to the corresponding dimension column.
        fixed_size: Whether the dimension is generated, like the date (32,871 days) and time (86,400
            seconds) dimensions. If so, it is broadcast and hot key detection on ``df`` is skipped.
    """
    lookup = dim.select(
        *(col(dim_col).alias(df_col) for df_col, dim_col in on.items()),
        col(key).alias(alias),
    )
    if fixed_size:
        return df.join(broadcast(lookup), list(on), how).select(*df.columns, alias)
    return salted_join(df, lookup, list(on), how)


def resolve_event_date(
    fact: DataFrame, dim_date: DataFrame, date_key: str
) -> DataFrame:
    """Look up ``date_key`` in the date dimension and add ``event_date``, dropping unmatched rows."""
    return lookup_key(
        fact,
        dim_date,
        {date_key: "date_pk"},
        "date",
        "event_date",
        "inner",
        fixed_size=True,
    )


def point_in_time_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    event_ts: ColumnOrName,
    columns: Mapping[str, str],
    how: str = "left",
    hot: HotKeys | None = None,
    crowded: HotKeys | None = None,
) -> DataFrame:
    """Join each row to every version of its key that was valid at ``event_ts``.

    This is an equi-join on the key with an additional validity predicate, so each row is compared
    only with versions of its own key. Hot keys are salted to spread their rows across tasks.

    Args:
        columns: Maps each output column name to its source column in ``versions``.
        how: ``left`` or ``inner``.
        crowded: The hot keys of ``versions``, such as an account with a very large number of holders.
            Their versions are also salted across tasks.
    """
    lookup = versions.select(
        key,
        col("valid_from").alias("_from"),
        col("valid_to").alias("_to"),
        *(col(source).alias(name) for name, source in columns.items()),
    )
    is_valid = valid_at(as_column(event_ts), "_from", "_to")
    hot = HotKeys.find(df, [key]) if hot is None else hot
    if crowded:
        return _salted_point_in_time_join(
            df, lookup, key, how, is_valid, hot, crowded
        ).drop("_from", "_to")
    return salted_join(df, lookup, [key], how, is_valid, hot).drop("_from", "_to")


def join_current(
    fact: DataFrame, dim: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Join each fact row to every current version of its key, dropping unmatched rows."""
    return salted_join(fact, current_rows(dim), [key], hot=hot)


def attach_metrics(
    base: DataFrame, metrics: Iterable[DataFrame], key: str, zero: Iterable[str] = ()
) -> DataFrame:
    """Left-join aggregates that have one row per key, filling nulls in the ``zero`` columns with 0."""
    for metric in metrics:
        base = base.join(metric, key, "left")
    return base.withColumns({name: zero_if_null(name) for name in zero})


def filter_by_incoming_timestamps(
    existing: DataFrame, incoming: DataFrame, ts_col: str, period_col: str
) -> DataFrame:
    """Return existing rows whose ``ts_col`` could match an incoming row's, including null timestamps.

    ``existing`` is partitioned by ``period_col``, a calendar period derived from the timestamp. The incoming
    periods and time range are inlined as literals to enable partition pruning and row group skipping.
    """
    periods, min_ts, max_ts, has_null_ts = incoming.agg(
        collect_set(period_col),
        F.min(ts_col),
        F.max(ts_col),
        bool_or(col(ts_col).isNull()),
    ).first()
    in_range = lit(False)
    if periods:
        in_range = col(period_col).isin(periods) & col(ts_col).between(
            timestamp_literal(min_ts), timestamp_literal(max_ts)
        )
    return existing.filter(
        in_range | (col(period_col).isNull() & col(ts_col).isNull())
        if has_null_ts
        else in_range
    )


def filter_by_incoming_hashes(
    existing: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return existing rows whose hash of ``columns`` matches an incoming row's: a superset of the exact matches.

    The join uses only 8-byte hashes, materialized first so that Spark has accurate size statistics.
    If they are small enough to broadcast, a large table is filtered without being shuffled.
    """
    row_hash = xxhash64(*columns).alias("_digest")
    incoming_hashes = materialize(incoming.select(row_hash).distinct())
    return (
        existing.select("*", row_hash)
        .join(incoming_hashes, "_digest", "left_semi")
        .drop("_digest")
    )


def _salted_point_in_time_join(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    how: str,
    is_valid: Column,
    left_hot: HotKeys,
    right_hot: HotKeys,
) -> DataFrame:
    """Salt the versions of each ``right_hot`` key into buckets 1..n and replicate its ``df`` rows to every bucket.

    No single salted bucket can determine that a row is unmatched, so bucket 0 holds the key's distinct validity
    intervals for that check. The number of runs keeps these few. Versions of all other keys go in bucket 0.
    """
    is_right_hot = right_hot.include([key])
    salt = 1 + pmod(
        xxhash64(spark_partition_id(), *versions.columns), right_hot.salts([key])
    )
    salted = versions.withColumns(
        {"_piece": when(is_right_hot, salt).otherwise(0), "_is_version": lit(True)}
    )
    intervals = versions.filter(is_right_hot).select(key, "_from", "_to").distinct()
    placeholders = intervals.withColumns({"_piece": lit(0), "_is_version": lit(False)})

    cast_key = [col(key).try_cast(versions.schema[key].dataType)]
    max_salt = when(
        col(key).isNotNull() & right_hot.include(cast_key), right_hot.salts(cast_key)
    ).otherwise(0)
    replicated = df.withColumn("_visited", explode(sequence(lit(0), max_salt)))
    join_condition = is_valid & (col("_visited") == col("_piece"))
    joined = salted_join(
        replicated,
        union_all([salted, placeholders]),
        [key],
        how,
        join_condition,
        left_hot,
    )
    return joined.filter(coalesce("_is_version", col("_visited") == 0)).drop(
        "_visited", "_piece", "_is_version"
    )
