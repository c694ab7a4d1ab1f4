"""Aggregate expressions. All support map-side partial aggregation, so hot keys don't overload one task."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_set,
    lit,
    sort_array,
    struct,
    when,
)

from tellerlake.functions import ColumnOrName, as_column
from tellerlake.functions.text import folded


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace a null count or measure with 0."""
    return coalesce(value, lit(0))


def distinct_list(category: ColumnOrName, sep: str = ", ") -> Column:
    """Aggregate distinct normalized categories into a sorted, delimited string; empty if all are null."""
    return array_join(sort_array(collect_set(folded(category))), sep)


def conditional_sum(value: ColumnOrName, condition: Column) -> Column:
    """Sum the values in rows that match the condition, returning 0 if there are none."""
    return zero_if_null(F.sum(when(condition, as_column(value))))


def max_struct(*columns: ColumnOrName) -> Column:
    """Aggregate to the maximum struct of the columns, compared field by field with nulls lowest."""
    return F.max(struct(*columns))


def activity_flag(*counts: ColumnOrName) -> Column:
    """Return whether any of the counts is positive; never null."""
    return reduce(operator.or_, (zero_if_null(count) > 0 for count in counts))
