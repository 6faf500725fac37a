"""Many-to-one joins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from wardmill.operators.sieve import BloomFilter
from wardmill.operators.skew import fits_in_memory, find_heavy_keys
from wardmill.session import get_shuffle_partitions

# Maximum number of ids to push down as an IN filter, which lets Parquet skip row groups and pages.
LISTED_IDS = 500


def hint_build_side(table: DataFrame) -> DataFrame:
    """Hint the cheapest join strategy for the size of the right side, which must have no heavy keys.

    Prefers a broadcast join, then a shuffled hash join, which avoids sorting the larger side. Falls back to
    Spark's sort-merge join, which can spill to disk.
    """
    if fits_in_memory(table):
        return broadcast(table)
    if fits_in_memory(table, parts=get_shuffle_partitions(table.sparkSession)):
        return table.hint("shuffle_hash")
    return table


def lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    *,
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    spread_by: str = "event_id",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to the lookup ``table`` many-to-one, handling key skew. Null keys never match.

    The table is broadcast if it is small enough. Otherwise both sides are shuffled, rows with a heavy key
    are salted by ``spread_by``, and the matching lookup row is replicated once per salt.

    Heavy keys are detected from ``keys_like`` if provided. Pass the source table of ``df`` when ``df`` is
    expensive to compute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if spread_by not in df.columns:
        raise ValueError(
            f"spread_by must name a column that tells a key's rows apart, and {spread_by} is not there"
        )
    if fits_in_memory(table):
        return df.join(broadcast(table), keys, how)
    heavy_keys = find_heavy_keys(df if keys_like is None else keys_like, keys)
    if not heavy_keys:
        return df.join(hint_build_side(table), keys, how)

    # Hashes depend on data types, so align the key types for both sides to agree on which keys are heavy.
    table = table.withColumns(
        {name: col(name).try_cast(df.schema[name].dataType) for name in keys}
    )
    num_salts = when(
        heavy_keys.contain(keys), 4 * get_shuffle_partitions(df.sparkSession)
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(hint_build_side(replicated_df), [*keys, "_salt"], how).drop(
        "_salt"
    )


def sparse_lookup(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    *,
    how: Literal["left", "inner", "left_semi", "left_anti"] = "left",
    spread_by: str | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup`` with a low match rate, using a Bloom filter to shuffle only possible matches.

    Both sides are scanned more than once, so they should be cheap to compute. Set ``spread_by`` if ``df`` may be skewed.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_in_memory(table):
        return df.join(broadcast(table), keys, how)
    may_match = BloomFilter.of(table.select(keys)).may_hold(*keys)
    if spread_by:
        source_df = df if keys_like is None else keys_like
        joined_df = lookup(
            df.filter(may_match),
            table,
            keys,
            how=how,
            spread_by=spread_by,
            keys_like=source_df,
        )
    else:
        joined_df = df.filter(may_match).join(hint_build_side(table), keys, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(df.filter(~may_match), allowMissingColumns=True)


@dataclass(frozen=True)
class IdSet:
    """A set of ids for filtering a large table, backed by a single-column DataFrame that is cheap to read.

    Small sets use predicate pushdown, medium sets are broadcast, and large sets are joined after a Bloom filter.
    The result is the same in each case. An instance must not outlive the scratch scope in which it was first used.
    """

    ids: DataFrame
    at_most: int

    @cached_property
    def _listed(self) -> str:
        return (
            ", ".join(f"{value}L" for (value,) in set(self.ids.dropna().collect()))
            or "NULL"
        )

    @cached_property
    def _sieve(self) -> BloomFilter | None:
        if self.at_most <= LISTED_IDS or fits_in_memory(self.ids.distinct()):
            return None
        return BloomFilter.of(self.ids)

    def may_hold(self, column: str) -> Column:
        """Return a predicate that matches every id in the set. Removing any false positives requires a join."""
        if self.at_most <= LISTED_IDS:
            return expr(f"{column} IN ({self._listed})")
        return self._sieve.may_hold(column) if self._sieve else lit(True)

    def narrow(self, df: DataFrame, column: str) -> DataFrame:
        """Prefilter ``df``, dropping the rows that can be ruled out at scan time."""
        return df.filter(self.may_hold(column))

    def candidates_in(self, df: DataFrame, column: str) -> DataFrame:
        """Return all rows for these ids, and all rows for any false-positive ids, without a shuffle."""
        return self.narrow(df, column) if self._sieve else self.rows_in(df, column)

    def rows_in(
        self, df: DataFrame, column: str, spread_by: str = "event_id"
    ) -> DataFrame:
        prefiltered_df = self.narrow(df, column)
        if self.at_most <= LISTED_IDS:
            return prefiltered_df
        ids_df = self.ids.toDF(column).distinct()
        # A unique row id cannot be skewed.
        if spread_by == column:
            return prefiltered_df.join(hint_build_side(ids_df), column, "left_semi")
        return lookup(
            prefiltered_df,
            ids_df,
            column,
            how="left_semi",
            spread_by=spread_by,
            keys_like=df,
        )
