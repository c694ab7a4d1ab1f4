"""Audit the values lost when staging casts bronze tables from inferred types to declared types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from tellerlake.functions import explode_rows
from tellerlake.functions.aggregates import zero_if_null
from tellerlake.operators.rows import drop_missing, union_with_labels
from tellerlake.sources.casts import cast_sql
from tellerlake.sources.feeds import header_layout

# Header fields that are renamed in staging.
_STAGED_NAMES = {"limit": "credit_limit", "transaction_date": "transaction_ts"}


def failed_casts(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``feed``, ``column_name``, ``value`` and ``file_name`` of each non-null value that casts to null."""

    def find_failures(feed: str, df: DataFrame) -> DataFrame:
        bronze_types = dict(df.dtypes)
        failure_exprs = (
            {
                "column_name": lit(name),
                "value": when(
                    expr(cast_sql(name, bronze_types[name], declared_type)).isNull(),
                    col(name).cast("string"),
                ),
            }
            for name, declared_type in header_layout(feed).items()
        )
        return drop_missing(
            df.select(explode_rows(*failure_exprs), "file_name"), "value"
        )

    return union_with_labels(
        "feed", {feed: find_failures(feed, df) for feed, df in bronze.items()}
    )


def cast_report(
    bronze: Mapping[str, DataFrame],
    staged: Mapping[str, DataFrame],
    failures_df: DataFrame,
) -> DataFrame:
    """Report per feed and field: both types, bronze row and null counts, failed casts and staged distinct count."""
    join_keys = ["feed", "column_name"]
    field_counts = union_with_labels(
        "feed", {feed: _field_counts(feed, df) for feed, df in bronze.items()}
    )
    distinct_counts = union_with_labels(
        "feed",
        {feed: _distinct_counts(feed, df, staged[feed]) for feed, df in bronze.items()},
    )
    return (
        field_counts.join(failures_df.groupBy(*join_keys).count(), join_keys, "left")
        .join(distinct_counts, join_keys)
        .select(
            *field_counts.columns,
            zero_if_null("count").alias("failed_casts"),
            "distinct_count",
        )
    )


def _field_counts(feed: str, bronze_df: DataFrame) -> DataFrame:
    bronze_types = dict(bronze_df.dtypes)
    declared_types = header_layout(feed)
    counts = bronze_df.agg(
        count("*").alias("row_count"),
        *(count(name).alias(name) for name in declared_types),
    )
    field_stats = (
        {
            "column_name": lit(name),
            "bronze_type": lit(bronze_types[name].removesuffix("_ntz")),
            "staged_type": lit(declared_type.removesuffix("_ntz")),
            "row_count": "row_count",
            "empty_count": col("row_count") - col(name),
        }
        for name, declared_type in declared_types.items()
    )
    return counts.select(explode_rows(*field_stats))


def _distinct_counts(
    feed: str, bronze_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Count distinct staged values per field, falling back to bronze for fields that staging drops."""

    def count_distinct_values(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        counts = df.agg(
            *(count_distinct(column).alias(field) for field, column in columns.items())
        )
        return counts.unpivot([], list(columns), "column_name", "distinct_count")

    columns = {field: _STAGED_NAMES.get(field, field) for field in header_layout(feed)}
    dropped_cols = {
        field: columns.pop(field)
        for field in list(columns)
        if columns[field] not in staged_df.columns
    }
    counts = count_distinct_values(staged_df, columns)
    return (
        counts.unionByName(count_distinct_values(bronze_df, dropped_cols))
        if dropped_cols
        else counts
    )
