"""Exact percentiles per key, without holding a key's values in memory as ``percentile`` does."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from wardmill.operators.ordered import with_running_aggregates
from wardmill.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame, key: str, value: str, percents: Mapping[str, int]
) -> DataFrame:
    """Return nearest-rank percentiles and the number of non-null values (``value_count``) per non-null key.

    Each percent p gets a column holding the sorted value at rank ``ceil(value_count * p / 100)``.
    """
    non_null_df = df.filter(isnotnull(key) & isnotnull(value))
    histogram_df = materialize(
        non_null_df.groupBy(key, value).agg(count("*").alias("copies"))
    )
    frequency = col("copies")
    ranked_df = with_running_aggregates(
        histogram_df,
        [key],
        [value],
        sums={"last_position": frequency},
        totals={"value_count": frequency},
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("last_position") * 100 >= col("value_count") * percent, col(value))
        )

    return ranked_df.groupBy(key, "value_count").agg(
        *[percentile(percent).alias(name) for name, percent in percents.items()]
    )
