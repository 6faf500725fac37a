"""Exact sums and means. Monetary amounts are never computed in floating point."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, count, lit, try_divide, when
from pyspark.sql.types import DecimalType

from wardmill.functions.columns import ColumnOrName, as_column

MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def as_total(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for report totals, replacing null with 0."""
    return or_zero(amount).cast(MONEY_TOTAL)


def cost_total(cost: ColumnOrName = "total_cost") -> Column:
    """Sum the non-null costs in a group, returning 0 if there are none."""
    return as_total(F.sum(cost))


def to_cents(amount: ColumnOrName) -> Column:
    return (as_column(amount) * 100).cast("long")


def from_units(units: ColumnOrName, scale: int = 2) -> Column:
    """Convert an integer number of minor units (cents by default) to a decimal."""
    return as_column(units).cast(DecimalType(30, 0)) * lit(Decimal(1).scaleb(-scale))


def rounded_divide(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, rounding half away from zero. Returns null unless the divisor is positive."""
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return when(
        divisor > 0, call_function("div", dividend * 2 + rounding_offset, divisor * 2)
    )


def exact_mean(value: ColumnOrName, scale: int) -> Column:
    """Average the non-null values in a group, rounding once to ``scale`` decimal places.

    ``round(avg(...))`` rounds twice, so it can incorrectly round up a mean just below the midpoint.
    """
    return from_units(rounded_divide(F.sum(value) * 10**scale, count(value)), scale)


def mean_cost(cost: ColumnOrName = "total_cost") -> Column:
    """Average the non-null costs in a group, rounding to the nearest cent."""
    return exact_mean(cost, MONEY.scale).cast(MONEY)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio, or null if the denominator is zero or null."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
