"""General-purpose column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, since chaining hundreds would overflow Spark's stack."""
    conditions = list(conditions)
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def clamp(
    value: ColumnOrName, lower_bound: Column | float, upper_bound: Column | float
) -> Column:
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names of the true conditions, or an empty string if there are none."""
    return concat_ws(
        ",", *[when(conditions[name], name) for name in sorted(conditions)]
    )


def checked_cast(value: ColumnOrName, target_type: DataType, name: str) -> Column:
    """Cast a value to ``target_type``, failing the job instead of returning null if it does not fit."""
    value = as_column(value)
    cast_error = raise_error(
        f"{name} holds a value that does not fit {target_type.simpleString()}"
    )
    return coalesce(
        value.try_cast(target_type), when(value.isNotNull(), cast_error)
    ).alias(name)
