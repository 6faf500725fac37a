"""Crosstabs that fill empty cells with 0."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
)

from wardmill.sources.scratch import materialize


def crosstab(
    df: DataFrame,
    group_col: str,
    pivot_col: str,
    values_by_name: Mapping[str, str],
    *,
    total: str,
    other: str = "other",
    distinct: str | None = None,
) -> DataFrame:
    """Count rows per group, with one column per named ``pivot_col`` value, one for all other values, and a total.

    If ``distinct`` is given, each cell and the total count the distinct values of that column instead.
    """
    conditions = {
        name: col(pivot_col).eqNullSafe(value) for name, value in values_by_name.items()
    }
    conditions[other] = ~coalesce(
        col(pivot_col).isin(*values_by_name.values()), lit(False)
    )
    if distinct:
        match_flags = [
            bool_or(condition).alias(name) for name, condition in conditions.items()
        ]
        df = (
            df.filter(isnotnull(distinct))
            .groupBy(group_col, distinct)
            .agg(*match_flags)
        )
        conditions = {name: col(name) for name in conditions}
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.groupBy(group_col).agg(*counts, count("*").alias(total))


def dynamic_crosstab(
    df: DataFrame, group_col: str, pivot_col: str, weight: str | None = None
) -> DataFrame:
    """Pivot on ``pivot_col``, counting rows or summing ``weight``. The pivot values must be valid column names."""
    agg_expr = F.sum(weight) if weight else count("*")
    cells = materialize(df.groupBy(group_col, pivot_col).agg(agg_expr.alias("_cell")))
    pivot_values = sorted(
        value for (value,) in cells.select(pivot_col).distinct().collect()
    )
    return (
        cells.groupBy(group_col)
        .pivot(pivot_col, pivot_values)
        .sum("_cell")
        .fillna(0, pivot_values)
    )
