"""Projections, filters and unions. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    hour,
    inline,
    lit,
    minute,
    second,
)

from tellerlake.functions import constant_structs
from tellerlake.functions.dates import DayRange, format_time_of_day, day_of
from tellerlake.functions.money import is_nonzero_amount
from tellerlake.functions.text import has_text


def cast_columns(
    df: DataFrame, types: Mapping[str, str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Select, cast and optionally rename the columns in ``types``. Malformed values raise in ANSI mode."""
    renames = renames or {}
    return df.select(
        *(
            col(name).cast(dtype).alias(renames.get(name, name))
            for name, dtype in types.items()
        )
    )


def split_timestamp(
    df: DataFrame, ts_col: str, date_col: str, time_col: str
) -> DataFrame:
    """Add columns for a timestamp's date and its time of day as ``HH:mm:ss``."""
    time_of_day = format_time_of_day(hour(ts_col), minute(ts_col), second(ts_col))
    return df.withColumns({date_col: day_of(ts_col), time_col: time_of_day})


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose value is null, empty or only spaces."""
    return df.filter(has_text(column))


def drop_zero_amounts(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose amount is null or zero."""
    return df.filter(is_nonzero_amount(column))


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this supports predicate pushdown."""
    return reduce(DataFrame.where, (col(column).isNotNull() for column in columns), df)


def trailing_window(
    df: DataFrame, column: str, as_of: date, days: int = 90
) -> DataFrame:
    """Keep rows dated in the ``days`` days ending on ``as_of``."""
    return df.filter(DayRange.trailing(as_of, days).contains(column))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's label as the first column."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def value_list(
    spark: SparkSession, output_col: str, values: Sequence[object]
) -> DataFrame:
    """Create one row per literal value, for reports that must include empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(output_col)
    )


def constant_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from JSON-like rows. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(constant_structs(rows, schema))
    )


def date_spine(
    spark: SparkSession, date_range: DayRange, output_col: str = "date"
) -> DataFrame:
    """Generate one row per day in the range."""
    offsets = spark.range(max(date_range.days, 0), numPartitions=1)
    return offsets.select(
        date_add(lit(date_range.first), col("id").cast("int")).alias(output_col)
    )
