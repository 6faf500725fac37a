"""A range join that scales with its input and output size rather than quadratically with its largest key.

Dates are grouped into bins that become part of the join key, so a range is only compared with nearby points.
Skewed keys would still produce too many comparisons, so they use one-day bins, in which every range matches every
point. A day with many ranges or points is split further into a grid of tiles that are joined in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from wardmill.functions.columns import ColumnOrName, as_column
from wardmill.operators.lookup import hint_build_side, lookup
from wardmill.operators.skew import HeavyKeys, find_heavy_keys
from wardmill.session import get_heavy_key_threshold, get_shuffle_partitions
from wardmill.sources.scratch import materialize

# Pairwise comparison is cheap up to this many rows. Used as both the skew threshold and the tile size per side.
MAX_PAIR_JOIN_ROWS = 2000


def find_skewed_join_keys(df: DataFrame, key: str) -> HeavyKeys:
    return find_heavy_keys(df, [key], _pair_join_threshold(df))


def range_join(
    ranges: DataFrame,
    points: DataFrame,
    *,
    key: str,
    first_day: ColumnOrName,
    last_day: ColumnOrName,
    point_day: str,
    bin_days: int,
    crowded: HeavyKeys,
) -> DataFrame:
    """Join each range to the points with the same key between ``first_day`` and ``last_day``, inclusive.

    ``key`` must have the same type on both sides and be the only column name they share.
    """
    if ranges.schema[key].dataType != points.schema[key].dataType:
        raise TypeError(f"{key} must have the same type on both sides")
    is_skewed = crowded.contain([key])
    first_day = as_column(first_day)
    last_day = as_column(last_day)

    def to_bin(day: ColumnOrName) -> Column:
        return floor(unix_date(day) / when(is_skewed, 1).otherwise(bin_days)).cast(
            "int"
        )

    bins = explode(sequence(to_bin(first_day), to_bin(last_day)))
    ranges = ranges.filter(first_day <= last_day).withColumn("_bin", bins)
    points = points.withColumn("_bin", to_bin(point_day))
    if crowded:
        candidates_df = tiled_join(ranges, points, [key, "_bin"], is_skewed)
    else:
        candidates_df = ranges.join(hint_build_side(points), [key, "_bin"])
    return candidates_df.filter(col(point_day).between(first_day, last_day)).drop(
        "_bin"
    )


def expanding_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Run a high fan-out inner join across all shuffle partitions.

    Spark sizes tasks by their input, so it would otherwise run this join in only a few tasks.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    return left.repartition(num_partitions, *on).join(
        right.repartition(num_partitions, *on).hint("merge"), on
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: list[str], is_skewed: Column
) -> DataFrame:
    """Run an inner join that salts skewed keys on both sides and joins each pair of salts separately.

    Unmatched rows with a skewed key are dropped before the shuffle.
    """

    def count_salts(df: DataFrame, name: str) -> DataFrame:
        return (
            df.filter(is_skewed)
            .groupBy(on)
            .agg(ceil(count("*") / _pair_join_threshold(df)).alias(name))
        )

    salt_counts_df = materialize(
        count_salts(left, "_left").join(count_salts(right, "_right"), on)
    )

    def assign_tiles(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        with_counts_df = lookup(
            df.withColumn("_hash", xxhash64(*df.columns)),
            salt_counts_df,
            on,
            spread_by="_hash",
        )
        return (
            with_counts_df.filter(~is_skewed | isnotnull(salt_col))
            .fillna(1, [salt_col, other_salt_col])
            .withColumn(salt_col, pmod("_hash", col(salt_col)))
            .withColumn(
                other_salt_col, explode(sequence(lit(0), col(other_salt_col) - 1))
            )
            .drop("_hash")
        )

    tile_cols = ["_left", "_right"]
    return expanding_join(
        assign_tiles(left, "_left", "_right"),
        assign_tiles(right, "_right", "_left"),
        on + tile_cols,
    ).drop(*tile_cols)


def _pair_join_threshold(df: DataFrame) -> int:
    return min(MAX_PAIR_JOIN_ROWS, get_heavy_key_threshold(df.sparkSession))
