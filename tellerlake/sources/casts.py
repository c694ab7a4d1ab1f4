"""Casts from a bronze column's stored type to its declared type.

The casts are SQL strings so that DataFrames and catalog views can share them. A value becomes null
if it does not match the declared type's format or cannot be cast losslessly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tellerlake.sources.feeds import FEED_LAYOUTS, HEADER_TO_FIELD

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME = r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"

# Required string format for each declared type. Doubles represent monetary amounts.
DECLARED_FORMATS = {
    "bigint": r"-?\d+",
    "double": r"-?\d{1,12}(\.\d{1,2})?",
    "date": DATE_PATTERN,
    "timestamp_ntz": rf"{DATE_PATTERN}{TIME}(\.\d{{1,6}})?",
}

_TIME_TYPES = ("date", "timestamp", "timestamp_ntz")


def cast_sql(column: str, stored_type: str, declared_type: str) -> str:
    """Build a SQL expression that casts a column from ``stored_type`` to ``declared_type``."""
    quoted_column = f"`{column}`"
    cast_expr = f"try_cast({quoted_column} AS {declared_type})"
    if stored_type == declared_type:
        return quoted_column
    if declared_type == "string":
        return cast_expr
    if stored_type == "string":
        return rf"if({quoted_column} RLIKE r'\A{DECLARED_FORMATS[declared_type]}\z', {cast_expr}, NULL)"
    if (stored_type in _TIME_TYPES) != (declared_type in _TIME_TYPES):
        return f"CAST(NULL AS {declared_type})"
    return f"if(try_cast({cast_expr} AS {stored_type}) = {quoted_column}, {cast_expr}, NULL)"


def conformed_columns(stored_types: Mapping[str, str], feed: str) -> list[str]:
    """Build select expressions that apply a feed's declared names and types, passing other columns through."""
    field_names = {
        column: HEADER_TO_FIELD.get(column, column) for column in stored_types
    }
    return [
        f"{cast_sql(column, dtype, FEED_LAYOUTS[feed].get(field_names[column], dtype))} AS `{field_names[column]}`"
        for column, dtype in stored_types.items()
    ]


def conform(raw_df: DataFrame, feed: str) -> DataFrame:
    """Conform a feed to its declared schema using ``conformed_columns``."""
    stored_types = dict(raw_df.dtypes)
    is_conformed = FEED_LAYOUTS[feed].items() <= stored_types.items()
    return (
        raw_df
        if is_conformed
        else raw_df.selectExpr(*conformed_columns(stored_types, feed))
    )
