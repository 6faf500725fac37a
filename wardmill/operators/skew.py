"""Size estimates and skew detection for choosing query plans. They affect how work is distributed, never results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, lit, xxhash64

from wardmill.session import get_heavy_key_threshold, get_shuffle_partitions

# Only the most frequent keys get skew handling. Any key beyond this limit holds under 0.1% of the rows.
MAX_HEAVY_KEYS = 1000

# Expected sample count for a key at the threshold, which gives a relative error of about 15%.
_SAMPLE_HITS = 50

# On-disk size of a narrow row, used to infer from file sizes that an input is too small to have a heavy key.
_STORED_ROW_BYTES = 16

# On-disk size of the rows that one task sorts or aggregates. They can be up to 20 times larger in memory.
TASK_BYTES = 16 << 20

# Spark reports at least this size for an input that it cannot estimate.
_UNKNOWN_SIZE_BYTES = 1 << 60


@dataclass(frozen=True)
class HeavyKeys:
    """The hashes of up to ``MAX_HEAVY_KEYS`` heavy (skewed) keys. Falsy when empty."""

    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def contain(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for rows with a heavy key. It is never null."""
        if not self:
            return lit(False)
        columns = ", ".join(f"`{name}`" for name in keys)
        return expr(
            f"xxhash64({columns}) IN ({', '.join(f'{value}L' for value in self.hashes)})"
        )


def find_heavy_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int | None = None
) -> HeavyKeys:
    """Sample the key columns to find keys, including null, with roughly ``min_rows`` rows or more."""
    min_rows = min_rows or get_heavy_key_threshold(df.sparkSession)
    if df.isStreaming or (size_bytes := input_bytes(df)) < min_rows * _STORED_ROW_BYTES:
        return HeavyKeys()
    keys_df = df.select(*keys)
    return _sample_heavy_keys(
        _HeavyKeyQuery(keys_df, keys_df.semanticHash(), size_bytes), min_rows
    )


@dataclass(frozen=True)
class _HeavyKeyQuery:
    """A cache key identifying an input and its key columns, which a job often checks for skew several times."""

    keyed: DataFrame = field(compare=False)
    plan_hash: int
    input_bytes: int


@lru_cache(maxsize=32)
def _sample_heavy_keys(question: _HeavyKeyQuery, min_rows: int) -> HeavyKeys:
    keys_df = question.keyed
    fraction = min(1.0, _SAMPLE_HITS / min_rows)
    counts_df = (
        keys_df.sample(fraction, seed=0)
        .groupBy(xxhash64(*keys_df.columns).alias("hash"))
        .count()
    )
    heavy_keys_df = counts_df.filter(col("count") >= min_rows * fraction).orderBy(
        desc("count")
    )
    return HeavyKeys(tuple(row["hash"] for row in heavy_keys_df.take(MAX_HEAVY_KEYS)))


def fits_in_memory(df: DataFrame, parts: int = 1) -> bool:
    """Whether each of so many equal parts is within ``spark.sql.autoBroadcastJoinThreshold``, by estimate."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        _plan_size_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold * parts
    )


def task_count(df: DataFrame, size_factor: int = 1) -> int:
    """Return a partition count for at most ``size_factor * TASK_BYTES`` of input each, raised if cores would idle."""
    spark = df.sparkSession
    size_bytes = input_bytes(df)
    max_bytes = size_factor * TASK_BYTES
    if size_bytes >= _UNKNOWN_SIZE_BYTES:
        return get_shuffle_partitions(spark)
    return max(
        size_bytes // max_bytes + 1,
        min(16 * size_bytes // max_bytes + 1, spark.sparkContext.defaultParallelism),
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total on-disk size of the sources of ``df``, or a very large value if Spark cannot estimate it."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
