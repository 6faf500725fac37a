"""Shared helpers for document tables, which have at least ``doc_id`` and ``text`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from wardmill.operators.lookup import hint_build_side

# The ASCII whitespace that separates words, for use in a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def or_empty(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def to_utf8_bytes(name: str) -> Column:
    """Cast text to bytes, treating null as empty. On bytes, Python's ``lower`` and ``split`` are ASCII-only."""
    return or_empty(name).cast("binary")


def word_count(name: str) -> Column:
    return regexp_count(or_empty(name), lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def row_key(docs: DataFrame) -> Column:
    """Build a compact join key from ``doc_id`` and a hash of all columns. Only duplicate rows share a key."""
    columns = [col(f"`{name.replace('`', '``')}`") for name in docs.columns]
    content_hash = xxhash64(
        *[
            expr
            for column in columns
            for expr in (column.isNull(), column.cast("string"))
        ]
    )
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def join_decisions(docs: DataFrame, decisions: DataFrame, name: str) -> DataFrame:
    """Deduplicate the documents and inner-join their decisions as the column ``name``.

    ``decisions`` must have a ``decision`` column and at most one row per ``key``, which is a ``row_key``. The texts
    are shuffled once, on a key that is unique to each distinct row.
    """
    join_key = unique_column_name(docs, f"{name}_key")
    keyed_decisions = decisions.select(
        col("key").alias(join_key), col("decision").alias(name)
    )
    return (
        docs.withColumn(join_key, row_key(docs))
        .dropDuplicates([join_key])
        .join(hint_build_side(keyed_decisions), join_key)
        .drop(join_key)
    )
