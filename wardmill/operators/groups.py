"""Select one row per key, and add group-level aggregates to rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, max_by, min_by, struct

from wardmill.functions.columns import all_of
from wardmill.operators.skew import find_heavy_keys, input_bytes
from wardmill.sources.scratch import materialize

# Maximum on-disk size of a summary to broadcast. One row per heavy key or partition is well below this.
_MAX_BROADCAST_SUMMARY_BYTES = 32 * 2**20


def first_per_key(
    rows: DataFrame, key: str, order_by: Sequence[str], *totals: Column
) -> DataFrame:
    """Return the first row per key by ``order_by`` (nulls first), plus any per-key aggregates in ``totals``.

    Uses an aggregation rather than a ranking window, so each task shuffles only one row per key.
    """
    return _select_row_per_key(min_by, rows, key, order_by, totals)


def last_per_key(
    rows: DataFrame, key: str, order_by: Sequence[str], *totals: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the last row per key."""
    return _select_row_per_key(max_by, rows, key, order_by, totals)


def _select_row_per_key(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    totals: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name != key]
    aggregated = rows.groupBy(key).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row"), *totals
    )
    return aggregated.select(key, "_row.*", *aggregated.columns[2:])


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add aggregates of each row's group as new columns. Null keys compare as equal.

    Non-skewed keys use a single window. Rows with heavy keys are never shuffled: they are aggregated
    map-side, and the totals (one row per heavy key) are broadcast-joined back.
    """
    window = Window.partitionBy(*keys)
    window_totals = {name: total.over(window) for name, total in totals.items()}
    heavy_keys = find_heavy_keys(rows, keys)
    if not heavy_keys:
        return rows.withColumns(window_totals)

    heavy_rows = rows.filter(heavy_keys.contain(keys))
    heavy_totals = heavy_rows.groupBy(*keys).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    non_skewed_rows = rows.filter(~heavy_keys.contain(keys)).withColumns(window_totals)
    return non_skewed_rows.unionByName(join_summary(heavy_rows, heavy_totals, keys))


def join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Null-safe join a summary back to its rows. The summary is materialized first, and broadcast only if small."""
    key_aliases = {name: f"_summary_{name}" for name in keys}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    )
    summary = materialize(summary.withColumnsRenamed(key_aliases))
    summary = (
        broadcast(summary)
        if input_bytes(summary) <= _MAX_BROADCAST_SUMMARY_BYTES
        else summary
    )
    return rows.join(summary, join_condition).drop(*key_aliases.values())
