"""Per-key temporal operators: as-of joins and daily counts of open intervals."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    count,
    explode,
    isnotnull,
    lit,
    posexplode,
    unix_date,
    when,
)

from wardmill.functions.columns import ColumnOrName
from wardmill.operators.ordered import with_running_aggregates


def asof_join(
    df: DataFrame,
    candidates: DataFrame,
    *,
    key: str,
    row_day: str,
    candidate_day: str,
    direction: Literal["after", "before"],
    take: Mapping[str, Column],
    id_column: str = "event_id",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """As-of join each row to the nearest candidate with the same key strictly after or before its date.

    Same-day ties are broken by the lowest ``id_column``. The values in ``take`` must not be null (wrap
    nullable ones in a struct). They are null in the output for rows with no date or no matching candidate.

    Both sides are unioned into one timeline per key, which avoids a pairwise join.
    """
    sort_sign = -1 if direction == "after" else 1

    def build_sort_columns(
        day: ColumnOrName, is_candidate: Column
    ) -> dict[str, Column]:
        return {
            "_day": unix_date(day) * sort_sign,
            "_is_candidate": is_candidate,
            "_falling_id": bitwise_not(id_column),
        }

    is_eligible = isnotnull(candidate_day) & isnotnull(key)
    if candidates is df:
        # For a self-join, duplicating rows with explode scans them once and preserves any partitioning by the key.
        candidate_flag = col("_is_candidate")
        exploded_df = df.withColumn(
            "_is_candidate", explode(lit([False, True]))
        ).filter(~candidate_flag | is_eligible)
        timeline_df = exploded_df.withColumns(
            {
                name: when(~candidate_flag, col(f"`{name}`"))
                for name in df.columns
                if name != key
            }
            | build_sort_columns(
                when(candidate_flag, col(candidate_day)).otherwise(col(row_day)),
                candidate_flag,
            )
            | {name: when(candidate_flag, value) for name, value in take.items()}
        )
    else:
        candidate_cols = build_sort_columns(candidate_day, lit(True)) | take
        eligible_df = candidates.filter(is_eligible).select(
            key, *[value.alias(name) for name, value in candidate_cols.items()]
        )
        timeline_df = df.withColumns(
            build_sort_columns(row_day, lit(False))
        ).unionByName(eligible_df, allowMissingColumns=True)
    order_by = ["_day", "_is_candidate", "_falling_id"]
    filled_df = with_running_aggregates(
        timeline_df,
        [key],
        order_by,
        previous={name: col(name) for name in take},
        keys_like=timeline_df if keys_like is None else keys_like,
    )
    return filled_df.filter(~col("_is_candidate")).drop(*order_by)


def daily_occupancy(
    df: DataFrame, key: str, arrival: ColumnOrName, departure: ColumnOrName
) -> DataFrame:
    """Count ``arrivals``, ``departures`` and end-of-day occupancy (``present``) per key and ``day`` with activity.

    A null departure is treated as an open-ended stay. Rows are aggregated by day before the running total, so
    long stays and heavy keys add no extra work.
    """
    movements_df = df.select(
        key, posexplode(array(arrival, departure)).alias("is_departure", "day")
    )
    departures = F.sum("is_departure")
    daily_df = (
        movements_df.filter(isnotnull("day"))
        .groupBy(key, "day")
        .agg(
            (count("*") - departures).alias("arrivals"), departures.alias("departures")
        )
    )
    occupancy = F.sum(col("arrivals") - col("departures")).over(daily_window(key))
    return with_day_number(daily_df).withColumn("present", occupancy)


def with_day_number(daily_df: DataFrame, day: str = "day") -> DataFrame:
    return daily_df.withColumn("day_number", unix_date(day))


def daily_window(key: str) -> WindowSpec:
    """Return a per-key window over ``with_day_number`` output with one row per day. All its frames share one sort."""
    return Window.partitionBy(key).orderBy("day_number")
