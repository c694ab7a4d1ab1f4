"""Exact arithmetic on monetary amounts.

Source feeds provide amounts as doubles with cent precision. Floating-point sums depend on row
order, so totals are computed in integer cents and returned as decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, rint, shiftright, struct

from tellerlake.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

_LOW_BITS = 20


def to_decimal_amount(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal."""
    return as_column(amount).cast(AMOUNT_TYPE)


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents."""
    return rint(as_column(amount) * 100).cast("bigint")


def from_cents(amount_cents: Column) -> Column:
    """Convert integer cents to a decimal total."""
    return (amount_cents.cast("decimal(28,0)") * lit(Decimal("0.01"))).cast(TOTAL_TYPE)


def is_nonzero_amount(amount: ColumnOrName) -> Column:
    """Return whether an amount is non-zero; null if the input is null. Supports predicate pushdown."""
    return as_column(amount) != 0


def subtotal(amount: ColumnOrName) -> Column:
    """Aggregate double amounts into an exact partial sum that is cheap to merge.

    The high and low bits of the cents are summed separately. That keeps the per-row work in 64-bit
    integers, several times faster than decimals, and handles trillions of rows without overflow.
    """
    amount_cents = cents(amount)
    return struct(
        F.sum(shiftright(amount_cents, _LOW_BITS)).alias("high"),
        F.sum(amount_cents.bitwiseAND(2**_LOW_BITS - 1)).alias("low"),
    )


def merge_subtotals(
    subtotals: ColumnOrName, window: WindowSpec | None = None
) -> Column:
    """Sum subtotal structs into a single subtotal, as an aggregate or over ``window`` if given."""
    sums = {field: F.sum(as_column(subtotals)[field]) for field in ("high", "low")}
    return struct(
        *(
            (total if window is None else total.over(window)).alias(field)
            for field, total in sums.items()
        )
    )


def subtotal_to_decimal(subtotals: ColumnOrName) -> Column:
    """Convert a subtotal struct to a decimal, returning 0 if no amounts were summed."""
    parts = as_column(subtotals)
    return total_or_zero(
        from_cents(parts["high"].cast("decimal(20,0)") * 2**_LOW_BITS + parts["low"])
    )


def money_sum(amount: ColumnOrName) -> Column:
    """Sum double amounts into an exact decimal total, returning 0 if there are none."""
    return subtotal_to_decimal(subtotal(amount))


def credit(amount: ColumnOrName) -> Column:
    """Return the amount if it is positive, otherwise 0."""
    return greatest(as_column(amount), lit(0.0))


def debit(amount: ColumnOrName) -> Column:
    """Return the absolute value of the amount if it is negative, otherwise 0."""
    return credit(-as_column(amount))


def total_or_zero(total: ColumnOrName) -> Column:
    """Cast a total to a decimal, replacing null with 0."""
    return coalesce(as_column(total).cast(TOTAL_TYPE), lit(0).cast(TOTAL_TYPE))


def whole_units(total: ColumnOrName) -> Column:
    """Round a decimal total to the nearest whole number, with ties rounded away from zero."""
    return F.round(total, 0).cast(TOTAL_TYPE)
