"""Detect anomalies in schema-valid events: duplicates, overlapping stays and inconsistent values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    when,
)

from wardmill.functions.dates import (
    days_between,
    is_discharged_before_admission,
    nights,
)
from wardmill.functions.labels import DIED
from wardmill.operators.groups import with_group_totals
from wardmill.operators.lookup import lookup
from wardmill.operators.ranges import find_skewed_join_keys, range_join
from wardmill.plans.readmissions import latest_admission_date
from wardmill.sources.inputs import Sources

# ID and audit columns, which describe the record rather than the encounter itself.
_ENTRY_COLUMNS = ("event_id", "created_at", "updated_at")

# Range join bin size. Most stays last a few days, so few span more than one bin.
_OVERLAP_BIN_DAYS = 64


def double_entries(events: DataFrame) -> DataFrame:
    """Return events that duplicate an event with a lower ID, ignoring the ID and audit timestamps."""
    dedup_columns = [name for name in events.columns if name not in _ENTRY_COLUMNS]
    aggregations = {"original_event_id": F.min("event_id"), "copies": count("*")}
    return (
        with_group_totals(events, dedup_columns, aggregations)
        .filter(col("event_id") != col("original_event_id"))
        .select(
            "event_id",
            "original_event_id",
            "patient_id",
            "admit_date",
            "total_cost",
            "copies",
        )
    )


def find_overlapping_stays(events: DataFrame) -> DataFrame:
    """Return pairs of stays for the same patient that overlap by at least one night.

    Two stays overlap if and only if the later admission falls on one of the earlier stay's nights, so each
    pair is found once, from its earlier stay.
    """
    stays = events.filter(nights() > 0).select(
        "patient_id", "event_id", "admit_date", "discharge_date"
    )
    # Cap the range at the latest admission, in case a discharge date was mistyped far into the future.
    last_night = least(date_sub("discharge_date", 1), latest_admission_date(events))
    pairs = range_join(
        stays.withColumn("last_night", last_night),
        stays.toDF("patient_id", "later_id", "overlap_start", "later_discharge"),
        key="patient_id",
        first_day="admit_date",
        last_day="last_night",
        point_day="overlap_start",
        bin_days=_OVERLAP_BIN_DAYS,
        crowded=find_skewed_join_keys(stays, "patient_id"),
    )
    is_later = (col("overlap_start") > col("admit_date")) | (
        col("later_id") > col("event_id")
    )
    return pairs.filter(is_later).select(
        least("event_id", "later_id").alias("event_id"),
        greatest("event_id", "later_id").alias("other_event_id"),
        "patient_id",
        "overlap_start",
        days_between("overlap_start", least("discharge_date", "later_discharge")).alias(
            "overlap_nights"
        ),
    )


def find_implausible_encounters(
    events: DataFrame,
    patients: DataFrame,
    physicians: DataFrame,
    discharge_types: DataFrame,
) -> DataFrame:
    """Return one row per event and failed check, covering internal consistency and birth, death and hire dates."""
    fatal_types = discharge_types.filter(col("discharge_type_code") == DIED).select(
        "discharge_type_id"
    )
    fatal_stays = lookup(events, fatal_types, "discharge_type_id", how="left_semi")
    deaths = fatal_stays.groupBy("patient_id").agg(
        F.min("discharge_date").alias("date_of_death")
    )

    enriched = lookup(
        events, patients.select("patient_id", "date_of_birth"), "patient_id"
    )
    enriched = lookup(enriched, deaths, "patient_id", keys_like=events)
    enriched = lookup(
        enriched,
        physicians.select("physician_id", "hire_date"),
        "physician_id",
        keys_like=events,
    )

    admit_date = col("admit_date")
    checks = {
        "discharge_before_admit": is_discharged_before_admission(),
        "negative_cost": col("total_cost") < 0,
        "discharge_type_without_date": isnotnull("discharge_type_id")
        & isnull("discharge_date"),
        "admit_before_birth": admit_date < col("date_of_birth"),
        "admit_before_hire": admit_date < col("hire_date"),
        "admit_after_death": admit_date > col("date_of_death"),
    }
    finding = explode(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    return enriched.select("event_id", finding.alias("finding"), "patient_id").filter(
        isnotnull("finding")
    )


def run_double_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate encounters with different IDs, which pass the duplicate key check and inflate costs."""
    return double_entries(Sources.in_folder(spark, source_dir).medical_events)


def run_overlapping_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find overlapping stays for the same patient, a sign of double billing or a missed discharge."""
    return find_overlapping_stays(Sources.in_folder(spark, source_dir).medical_events)


def run_implausible_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find encounters with implausible dates or costs."""
    sources = Sources.in_folder(spark, source_dir)
    return find_implausible_encounters(
        sources.medical_events,
        sources.patients,
        sources.physicians,
        sources.discharge_types,
    )
