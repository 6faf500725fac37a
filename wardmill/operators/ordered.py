"""Order-dependent calculations that avoid sending a whole group or table to a single task.

Large groups are range-partitioned into consecutive slices. Each slice is processed independently, then
combined with state from the other slices through a summary with one row per slice. Range bounds are sampled,
so the slices are materialized first to keep them stable across later steps and retries.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from wardmill.functions.money import or_zero
from wardmill.operators.groups import join_summary
from wardmill.operators.skew import find_heavy_keys, task_count
from wardmill.session import get_shuffle_partitions
from wardmill.sources.scratch import materialize

# monotonically_increasing_id() stores the position within a partition in its low bits and the partition id above them.
_POSITION_BITS = 33

# Approximate minimum rows per range, and rows sampled per range to choose the bounds.
_RANGE_ROWS = 20_000
_RANGE_SAMPLES = 30

# Ranges are written as files. To limit the file count, a range may be this many times the normal task size.
_RANGE_SHARES = 2


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add running aggregate columns per key, in ascending ``order_by`` order.

    ``sums`` are cumulative sums including the current row and ``totals`` are per-key totals; both treat null as 0.
    ``previous`` gives the last non-null value before the current row. ``order_by`` must be unique within a key.
    If ``keys`` is empty, the whole table is one group.

    Heavy keys, detected from ``keys_like`` if provided, are range-partitioned; the rest use a regular window.
    """
    sums, totals, previous = sums or {}, totals or {}, previous or {}
    values_df = rows.withColumns(
        {name: or_zero(value) for name, value in (sums | totals).items()} | previous
    )
    scan = _PrefixScan(order_by, sums, totals, previous)
    if not keys:
        return scan.in_slices(values_df, keys)
    heavy_keys = find_heavy_keys(rows if keys_like is None else keys_like, keys)
    if not heavy_keys:
        return scan.in_windows(values_df, keys)
    non_skewed_df = scan.in_windows(values_df.filter(~heavy_keys.contain(keys)), keys)
    return non_skewed_df.unionByName(
        scan.in_slices(values_df.filter(heavy_keys.contain(keys)), keys)
    )


@dataclass(frozen=True)
class _PrefixScan:
    """A prefix scan that replaces each named column with its running aggregate."""

    order_by: Sequence[str]
    sums: Collection[str]
    totals: Collection[str]
    previous: Collection[str]

    def in_windows(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order_by)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumns(
            {name: F.sum(name).over(running_window) for name in self.sums}
            | {name: F.sum(name).over(full_window) for name in self.totals}
            | {
                name: last(name, ignorenulls=True).over(preceding_window)
                for name in self.previous
            }
        )

    def in_slices(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        slice_cols = {
            "_run": struct(*keys) if keys else lit(0),
            "_slice": spark_partition_id(),
        }
        sliced_df = materialize(
            rows.repartitionByRange(*keys, *self.order_by).withColumns(slice_cols)
        )
        partial_df = join_summary(
            self.in_windows(sliced_df, list(slice_cols)),
            self._carried(sliced_df),
            list(slice_cols),
        )
        carry_in = col("_carried")
        return partial_df.withColumns(
            {name: col(name) + carry_in[name] for name in self.sums}
            | {name: carry_in[name] for name in self.totals}
            | {name: coalesce(name, carry_in[name]) for name in self.previous}
        ).drop(*slice_cols, "_carried")

    def _carried(self, sliced_df: DataFrame) -> DataFrame:
        """Compute each slice's carry-in state: at most one row per shuffle partition plus one per heavy key."""
        sort_key = struct(*self.order_by)
        summary_df = sliced_df.groupBy("_run", "_slice").agg(
            *[F.sum(name).alias(name) for name in (*self.sums, *self.totals)],
            *[
                max_by(name, when(isnotnull(name), sort_key)).alias(name)
                for name in self.previous
            ],
        )
        group_window = Window.partitionBy("_run")
        preceding_window = group_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_in = struct(
            *[
                or_zero(F.sum(name).over(preceding_window)).alias(name)
                for name in self.sums
            ],
            *[F.sum(name).over(group_window).alias(name) for name in self.totals],
            *[
                last(name, ignorenulls=True).over(preceding_window).alias(name)
                for name in self.previous
            ],
        )
        return summary_df.select("_run", "_slice", carry_in.alias("_carried"))


def with_row_numbers(
    rows: DataFrame, name: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, as the first column.

    Sorting by ``order_by`` costs one shuffle. Without it, rows are numbered in their existing partitions with no shuffle.
    """
    ordered_df = (
        rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        if order_by
        else rows
    )
    indexed_df = materialize(
        ordered_df.withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    position = col("_place").bitwiseAND(2**_POSITION_BITS - 1)

    return indexed_df.select(
        (_first_row_number(indexed_df, partition_id, lit(1)) + position).alias(name),
        *rows.columns,
    )


def with_number_ranges(
    rows: DataFrame, name: str, size: Column, row_id: str
) -> DataFrame:
    """Allocate a range of ``size`` numbers to each row and add its start. The ranges are contiguous from 1.

    The input is scanned twice, and ``row_id`` must be unique.
    """
    bucket = pmod(F.hash(row_id), lit(4 * get_shuffle_partitions(rows.sparkSession)))
    window = (
        Window.partitionBy(bucket)
        .orderBy(row_id)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumn(
        name, _first_row_number(rows, bucket, size) + F.sum(size).over(window) - size
    )


def _first_row_number(rows: DataFrame, bucket: Column, size: Column) -> Column:
    """Return 1 plus the total size of all preceding buckets. Expects about as many buckets as partitions."""
    totals = dict(rows.groupBy(bucket).agg(F.sum(size)).collect())
    sizes = (totals.get(index, 0) for index in range(max(totals, default=0)))
    return get(
        from_json(lit(json.dumps(list(accumulate(sizes, initial=1)))), "array<bigint>"),
        bucket,
    )


def repartition_by_range_like(
    rows: DataFrame, reference_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Range-partition with bounds sampled from a cheaper table. ``repartitionByRange`` would compute ``rows`` twice."""
    size = reference_df.count()
    num_ranges = max(
        min(size // _RANGE_ROWS + 1, get_shuffle_partitions(rows.sparkSession)),
        task_count(reference_df, _RANGE_SHARES),
    )
    bucketed_df = _RangeBounds.sampled(
        reference_df.select(*order_by), size, num_ranges
    ).place(rows, struct(*order_by), "_range")
    return bucketed_df.repartitionById(num_ranges, "_range").drop("_range")


def range_partitioned_lookup(
    rows: DataFrame, table: DataFrame, reference_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Range-partition by ``key`` and the bigint ``row_id``, and left join ``table`` on the key, in one shuffle.

    A heavy key spans several ranges, so its lookup row is replicated to each of them.
    """
    num_ranges = task_count(reference_df, _RANGE_SHARES)
    bounds = _RangeBounds.sampled(
        reference_df.select(key, row_id), reference_df.count(), num_ranges
    )
    for name, id_limit in (("_first", -(2**63)), ("_last", 2**63 - 1)):
        table = bounds.place(table, struct(key, lit(id_limit).alias(row_id)), name)
    replicated_df = table.withColumn(
        "_range", explode(sequence("_first", "_last"))
    ).drop("_first", "_last")
    bucketed_df = bounds.place(rows, struct(key, row_id), "_range")
    bucketed_df, replicated_df = (
        side.repartitionById(num_ranges, "_range")
        for side in (bucketed_df, replicated_df)
    )
    return bucketed_df.join(replicated_df.hint("merge"), [key, "_range"], "left").drop(
        "_range"
    )


@dataclass(frozen=True)
class _RangeBounds:
    """Sorted boundary keys, each marking the start of a new range."""

    keys: Column
    count: int

    @classmethod
    def sampled(cls, keys: DataFrame, size: int, num_ranges: int) -> _RangeBounds:
        sample_df = keys.dropna().sample(
            min(num_ranges * _RANGE_SAMPLES / max(size, 1), 1.0), seed=0
        )
        samples = sorted(sample_df.collect())
        bounds = [
            samples[len(samples) * index // num_ranges].asDict()
            for index in range(1, num_ranges)
            if samples
        ]
        return cls(
            from_json(
                lit(json.dumps(bounds, default=str)), ArrayType(sample_df.schema)
            ),
            len(bounds),
        )

    def place(self, rows: DataFrame, key: Column, name: str) -> DataFrame:
        """Add each row's range index, using binary search to count the bounds at or below its key."""
        bucketed_df = rows.withColumn(name, lit(0))
        range_index = col(name)
        for bit in reversed(range(self.count.bit_length())):
            reaches_bound = get(self.keys, range_index + (2**bit - 1)) <= key
            bucketed_df = bucketed_df.withColumn(
                name, when(reaches_bound, range_index + 2**bit).otherwise(range_index)
            )
        return bucketed_df
