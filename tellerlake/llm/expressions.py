"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    exp,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    struct,
    transform,
)

from tellerlake.functions import ColumnOrName, as_column

# Words are delimited by ASCII whitespace, matching Python's bytes.split().
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ROW_COLUMN = "row"


def text_or_empty(text: ColumnOrName) -> Column:
    """Replace null text with an empty string."""
    return coalesce(as_column(text), lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in the text, returning 0 for null."""
    return size(words(text)).cast("bigint")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than per element when a lambda references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def shingles(tokens: Column, width: int) -> Column:
    """Return all space-joined n-grams of ``width`` tokens, or an empty array if there are too few tokens."""

    def build_ngrams(bound_tokens: Column) -> Column:
        start_tokens = F.slice(
            bound_tokens, 1, greatest(size(bound_tokens) - (width - 1), lit(0))
        )
        return transform(
            start_tokens,
            lambda _, start: concat_ws(
                " ", *(get(bound_tokens, start + i) for i in range(width))
            ),
        )

    return bind(tokens, build_ngrams)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def null_safe_key(value: ColumnOrName) -> Column:
    """Wrap a join key in a struct so that nulls match each other."""
    return struct(as_column(value).alias("value"))


def pack_columns(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``ROW_COLUMN`` struct to avoid name collisions, and add ``temp_cols``."""
    return df.select(
        struct("*").alias(ROW_COLUMN),
        *(column.alias(name) for name, column in temp_cols.items()),
    )


def unpack_columns(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and add ``result_cols``, replacing any of the same name."""
    row = col(ROW_COLUMN)
    for name, column in result_cols.items():
        row = row.withField(f"`{name}`", column)
    return df.select(row.alias(ROW_COLUMN)).select(f"{ROW_COLUMN}.*")
