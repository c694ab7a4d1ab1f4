"""Ordered window functions that scale to skewed groups.

A standard window sorts each group in one task. Here, a hot group is range-partitioned into slices
at sampled boundaries. The window runs within each slice, and one summary row per slice supplies
the contribution of the group's other slices. With no hot groups, a standard window is used.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tellerlake.functions import ColumnOrName, as_column
from tellerlake.functions.aggregates import zero_if_null
from tellerlake.functions.dates import MICROSECOND_TIMESTAMP_OPTIONS
from tellerlake.operators.skew import HotKeys, repeat_rows

_MAX_SLICES = 16_384
_SAMPLED_ROWS_PER_SLICE = 16


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    Attributes:
        value: The per-row input expression.
        over: Applies the function over an ordered window of either rows or slice summaries.
        summary: Aggregates a slice, given its values and their sort keys.
        combine: Merges the within-slice result with the result from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_sum(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the sum over all preceding rows in the group, or 0 for the first row."""
    return SlicedWindowFunction(
        as_column(value),
        over=lambda column, window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summary=lambda column, _sort_key: F.sum(column),
        combine=lambda local_sum, offset: zero_if_null(local_sum)
        + zero_if_null(offset),
    )


def preceding_max(value: ColumnOrName) -> SlicedWindowFunction:
    """Compute the maximum over all preceding rows in the group, or null for the first row."""
    return SlicedWindowFunction(
        as_column(value),
        over=lambda column, window: F.max(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        summary=lambda column, _sort_key: F.max(column),
        combine=greatest,
    )


def previous_row(*columns: ColumnOrName) -> SlicedWindowFunction:
    """Get ``columns`` from the previous row in the group as a struct, or null for the first row."""
    return SlicedWindowFunction(
        struct(*columns),
        lambda column, window: lag(column).over(window),
        max_by,
        coalesce,
    )


def next_row(*columns: ColumnOrName) -> SlicedWindowFunction:
    """Get ``columns`` from the next row in the group as a struct, or null for the last row."""
    return SlicedWindowFunction(
        struct(*columns),
        lambda column, window: lead(column).over(window),
        min_by,
        coalesce,
    )


class SlicedWindow:
    """A window partitioned by ``keys`` (global if empty) and sorted by ``order`` ascending, nulls first.

    Args:
        reference_df: A cheap-to-scan DataFrame with roughly the same distribution as the window's input.
        order: Columns that uniquely order the rows in a group. Aggregate duplicates first, because
            tied rows go to the same slice.
    """

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        self.hot = HotKeys.find(reference_df, keys)
        self._slice = self._choose_slices(reference_df) if self.hot else None

    def add(self, df: DataFrame, **functions: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function."""
        if not self.hot:
            window = Window.partitionBy(*self.keys).orderBy(*self.order)
            null = lit(None)
            return df.withColumns(
                {
                    name: f.combine(f.over(f.value, window), null)
                    for name, f in functions.items()
                }
            )

        sliced = df.withColumn("_slice", self._slice)
        slice_keys = [*self.keys, "_slice"]
        slice_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        in_slice = sliced.withColumns(
            {name: f.over(f.value, slice_window) for name, f in functions.items()}
        )

        summaries = (
            sliced.filter(self.hot.include(self.keys))
            .groupBy(*slice_keys)
            .agg(
                *(
                    f.summary(f.value, struct(*self.order)).alias(name)
                    for name, f in functions.items()
                )
            )
        )
        summary_window = Window.partitionBy(*self.keys).orderBy("_slice")
        cross_slice = summaries.select(
            struct(*slice_keys).alias("_summarized"),
            *(
                f.over(col(name), summary_window).alias(f"_outside_{name}")
                for name, f in functions.items()
            ),
        )
        # Safe to broadcast at any data size: one row per hot slice, so at most boundaries + hot keys rows.
        return in_slice.join(
            broadcast(cross_slice), struct(*slice_keys) == col("_summarized"), "left"
        ).select(
            *df.columns,
            *(
                f.combine(col(name), col(f"_outside_{name}")).alias(name)
                for name, f in functions.items()
            ),
        )

    def _choose_slices(self, reference_df: DataFrame) -> Column:
        """Build the expression for a row's slice in its group. Literal boundaries keep retries deterministic."""
        num_slices = min(sum(self.hot.pieces.values()), _MAX_SLICES)
        fraction = min(1.0, num_slices * _SAMPLED_ROWS_PER_SLICE / self.hot.rows)
        stride = max(1, round(self.hot.rows * fraction / num_slices))

        # The sample has only a few rows per slice, regardless of group size.
        is_hot = self.hot.include(self.keys)
        sort_key = struct(*self.keys, *self.order)
        sample = (
            reference_df.filter(is_hot)
            .sample(fraction, seed=2)
            .select(sort_key.alias("position"))
        )
        every_nth = F.filter(
            sort_array(collect_list("position")),
            lambda _, index: index % stride == stride - 1,
        )
        (boundaries_json,) = sample.agg(
            to_json(every_nth, MICROSECOND_TIMESTAMP_OPTIONS)
        ).first()
        boundaries_type = ArrayType(sample.schema["position"].dataType)
        boundaries = sort_array(
            from_json(
                lit(boundaries_json), boundaries_type, MICROSECOND_TIMESTAMP_OPTIONS
            )
        )
        return when(
            is_hot, count_at_most(boundaries, sort_key, 2 * num_slices)
        ).otherwise(0)


def count_at_most(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search.

    Uses a single ``aggregate`` because the optimizer expands a chain of dependent columns exponentially.
    """
    steps = lit([2**bit for bit in reversed(range(max_length.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda count, step: when(
            get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count),
    )


def number_duplicates(
    df: DataFrame,
    key: str,
    order_by: Sequence[ColumnOrName],
    output_col: str = "sequence_no",
) -> DataFrame:
    """Add a 1-based row number within each key, keeping all rows. Null keys form one group."""
    sort_cols = {
        f"_order_{index}": as_column(column) for index, column in enumerate(order_by)
    }
    with_sort_cols = df.withColumns(sort_cols)
    window = SlicedWindow(with_sort_cols, [key], list(sort_cols))
    row_number = (
        F.row_number().over(Window.partitionBy(key).orderBy(*order_by)).cast("bigint")
    )
    if not window.hot:
        return df.withColumn(output_col, row_number)

    is_hot = window.hot.include([key])
    counts = (
        with_sort_cols.filter(is_hot)
        .groupBy(*with_sort_cols.columns)
        .agg(F.count("*").alias("_copies"))
    )
    expanded = repeat_rows(
        window.add(counts, _before=preceding_sum("_copies")).drop(*sort_cols),
        "_copies",
        "_copy_no",
    )
    numbered = expanded.select(
        *df.columns, (col("_before") + col("_copy_no")).alias(output_col)
    )
    return df.filter(~is_hot).withColumn(output_col, row_number).unionByName(numbered)
