"""Column profiling with exact statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, when

from tellerlake.functions.aggregates import conditional_sum, zero_if_null
from tellerlake.functions.text import has_text
from tellerlake.operators.rows import union_all, value_list


def column_profile(df: DataFrame) -> DataFrame:
    """Return row, null, distinct and top-value counts per column, plus blank count and max length for strings.

    Each column is scanned and aggregated separately, so a task holds only one column's distinct values. Pass a
    table stored in a columnar format so that column pruning keeps the total I/O to that of one full scan.
    """
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    profile_dfs = [
        _profile_distinct_values(df, name, name in string_columns)
        for name in df.columns
    ]
    return (
        union_all(
            [*profile_dfs, value_list(df.sparkSession, "column_name", df.columns)]
        )
        .groupBy("column_name")
        .agg(
            zero_if_null(F.sum("rows")).alias("row_count"),
            conditional_sum("rows", ~col("present")).alias("null_count"),
            count_if("present").alias("distinct_count"),
            zero_if_null(F.max(when(col("present"), col("rows")))).alias("top_count"),
            when(
                col("column_name").isin(string_columns),
                conditional_sum("rows", col("blank")),
            ).alias("blank_count"),
            F.max("length").alias("max_length"),
        )
    )


def _profile_distinct_values(df: DataFrame, column: str, is_string: bool) -> DataFrame:
    """Return one row of statistics per distinct value of a column, including null."""
    value_counts_df = df.groupBy(col(column).alias("value")).agg(
        count("*").alias("rows")
    )
    string_value = col("value") if is_string else lit(None).cast("string")
    return value_counts_df.select(
        lit(column).alias("column_name"),
        "rows",
        col("value").isNotNull().alias("present"),
        (~has_text(string_value)).alias("blank"),
        length(string_value).alias("length"),
    )
