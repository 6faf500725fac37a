"""Duplicate key, null and referential integrity checks, plus column profiling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DataType

from wardmill.functions.columns import any_of
from wardmill.functions.money import cost_total, or_zero
from wardmill.operators.lookup import lookup
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import (
    BIGINT,
    FEEDS,
    INT,
    MEDICAL_EVENTS,
    PATIENTS,
    PHYSICIANS,
    SOURCE_TABLES,
    STAGED_EVENTS,
    TEXT,
)

ANY_LOOKUP = "any"


def find_duplicate_keys(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Return duplicate non-null key values with their row counts."""
    counts = df.filter(isnotnull(key)).groupBy(key).agg(F.count("*").alias("row_count"))
    return counts.filter(col("row_count") > 1).select(
        lit(table_name).alias("table_name"), col(key).alias("key_value"), "row_count"
    )


def count_null_violations(
    df: DataFrame, table_name: str, required_columns: Sequence[str]
) -> DataFrame:
    """Count nulls and blank strings in each required column in a single pass. Only nulls fail the check."""

    def build_column_stats(name: str) -> Column:
        is_blank = trim(name) == "" if df.schema[name].dataType == TEXT else lit(False)
        return struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            count_if(is_blank).alias("blank_count"),
        )

    stats = df.agg(array(*map(build_column_stats, required_columns)).alias("columns"))
    return stats.select(inline("columns")).withColumn("passed", col("null_count") == 0)


def count_orphan_keys(events: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return the event count and cost that inner joins would drop, per lookup table and overall (``any``).

    The join key of each entry in ``lookups`` must be ``<name>_id``.
    """
    joined = events
    for name, table in lookups.items():
        lookup_keys = table.select(f"{name}_id", lit(True).alias(f"has_{name}"))
        joined = lookup(joined, lookup_keys, f"{name}_id", keys_like=events)

    def build_violation(name: str, is_unmatched: Column, foreign_key: Column) -> Column:
        return when(
            is_unmatched,
            struct(lit(name).alias("relationship"), foreign_key.alias("missed_id")),
        )

    any_unmatched = any_of(isnull(f"has_{name}") for name in lookups)
    violation_exprs = [
        build_violation(name, isnull(f"has_{name}"), col(f"{name}_id"))
        for name in lookups
    ]
    violation_exprs.append(
        build_violation(ANY_LOOKUP, any_unmatched, lit(None).cast(BIGINT))
    )
    violations = joined.filter(any_unmatched).select(
        inline(array_compact(array(*violation_exprs))),
        "total_cost",
        lit(True).alias("is_lost"),
    )
    all_relationships = events.sparkSession.range(1).select(
        explode(lit([*lookups, ANY_LOOKUP])).alias("relationship")
    )

    is_single_lookup = col("relationship") != ANY_LOOKUP
    return (
        violations.unionByName(all_relationships, allowMissingColumns=True)
        .groupBy("relationship")
        .agg(
            when(is_single_lookup, F.count("is_lost") - F.count("missed_id")).alias(
                "null_ids"
            ),
            when(is_single_lookup, F.count("missed_id")).alias("orphan_events"),
            when(is_single_lookup, count_distinct("missed_id")).alias("orphan_ids"),
            F.count("is_lost").alias("lost_events"),
            cost_total().alias("lost_cost"),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the completeness, exact cardinality, skew and string length of every column in the tables.

    Columns of the same type are aggregated together, so each is read once and no value is cast to string.
    """
    labels: list[Column] = []
    values_by_type: dict[DataType, list[DataFrame]] = defaultdict(list)
    for table_name, df in tables.items():
        for field in df.schema:
            values = df.select(
                lit(len(labels)).alias("position"), col(field.name).alias("value")
            )
            values_by_type[field.dataType].append(values)
            labels.append(
                struct(
                    lit(table_name).alias("table_name"),
                    lit(field.name).alias("column_name"),
                )
            )

    def count_values(data_type: DataType) -> DataFrame:
        length = F.length("value") if data_type == TEXT else lit(None).cast(INT)
        counts = (
            reduce(DataFrame.union, values_by_type[data_type])
            .groupBy("position", "value")
            .count()
        )
        return counts.select(
            "position",
            "count",
            isnull("value").alias("is_null"),
            length.alias("length"),
        )

    value_counts = reduce(DataFrame.union, map(count_values, values_by_type))
    all_positions = value_counts.sparkSession.range(len(labels)).select(
        col("id").cast(INT).alias("position")
    )
    is_null, count = col("is_null"), col("count")
    profiles = (
        value_counts.unionByName(all_positions, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            or_zero(F.sum(count)).alias("row_count"),
            or_zero(F.sum(when(is_null, count))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            or_zero(F.max(when(~is_null, count))).alias("top_value_count"),
            F.max("length").alias("max_length"),
        )
    )
    labelled_profiles = profiles.withColumn("label", get(array(*labels), "position"))
    return labelled_profiles.select("label.*", *profiles.columns[1:])


def run_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate keys in all source tables and feeds."""
    sources = Sources.in_folder(spark, source_dir)
    checks = (
        find_duplicate_keys(sources[spec], spec.name, *spec.key)
        for spec in (*SOURCE_TABLES, *FEEDS)
    )
    return reduce(DataFrame.union, checks)


def run_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count missing values in the required columns of the source tables and staged events."""
    sources = Sources.in_folder(spark, source_dir)
    required = {spec: spec.required for spec in SOURCE_TABLES} | {
        STAGED_EVENTS: MEDICAL_EVENTS.required
    }
    checks = (
        count_null_violations(sources[spec], spec.name, columns)
        for spec, columns in required.items()
    )
    return reduce(DataFrame.union, checks)


def run_orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys in the events for each of the four lookup tables."""
    sources = Sources.in_folder(spark, source_dir)
    lookups = {
        "patient": sources.patients,
        "physician": sources.physicians,
        "admission_type": sources.admission_types,
        "discharge_type": sources.discharge_types,
    }
    return count_orphan_keys(sources.medical_events, lookups)


def run_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the source tables that grow over time: events, patients and physicians."""
    sources = Sources.in_folder(spark, source_dir)
    return profile_columns(
        {spec.name: sources[spec] for spec in (MEDICAL_EVENTS, PATIENTS, PHYSICIANS)}
    )
