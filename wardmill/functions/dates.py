"""Date arithmetic for admission and discharge dates."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    datediff,
    greatest,
    last_day,
    lit,
    trunc,
    year,
)

from wardmill.functions.columns import ColumnOrName, any_of, as_column


def month_of(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month, which identifies its reporting period."""
    return trunc(date_col, "month")


def month_number(date_col: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(date_col) * 12 + F.month(date_col)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return datediff(end, start)


def years_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference in calendar years. Reported ages use this rather than completed years."""
    return year(end) - year(start)


def length_of_stay() -> Column:
    """Return the days from admission to discharge: null for open stays, negative if the dates are reversed."""
    return days_between("admit_date", "discharge_date")


def nights() -> Column:
    """Return the nights spent in hospital, or 0 for open stays, same-day stays and reversed dates."""
    return greatest(length_of_stay(), lit(0))


def is_discharged_before_admission() -> Column:
    """Check whether the discharge date precedes the admission date. Never returns null."""
    return coalesce(length_of_stay() < 0, lit(False))


def within_days(gap: ColumnOrName, max_days: int) -> Column:
    """Check whether a gap is at most ``max_days`` long. Returns false for a null gap."""
    return coalesce(as_column(gap) <= max_days, lit(False))


def in_months(date_col: ColumnOrName, months: Collection[date]) -> Column:
    """Check whether a date falls in any of ``months``, using range predicates so Parquet scans can skip row groups."""
    indexed_months = enumerate(sorted(months))
    consecutive_groups = groupby(
        indexed_months, key=lambda entry: entry[1].year * 12 + entry[1].month - entry[0]
    )
    spans = ([month for _, month in group] for _, group in consecutive_groups)
    return any_of(
        as_column(date_col).between(lit(span[0]), last_day(lit(span[-1])))
        for span in spans
    )
