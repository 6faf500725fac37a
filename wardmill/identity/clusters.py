"""Deterministic matching of patient registrations on medical record number (MRN), or on name and birth date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    length,
    lower,
    posexplode,
    when,
)

from wardmill.functions.columns import all_of
from wardmill.functions.money import or_zero
from wardmill.functions.text import trim_to_null
from wardmill.operators.components import component_roots
from wardmill.operators.groups import with_group_totals
from wardmill.operators.lookup import lookup
from wardmill.reports.readmissions import next_admissions
from wardmill.sources.inputs import Sources
from wardmill.sources.scratch import materialize


def link_to_min_patient_id(
    registrations: DataFrame, match_keys: Sequence[Column]
) -> DataFrame:
    """Return edges from each ``patient_id`` to the lowest ID sharing a match key, ``first_patient_id``.

    One edge per member connects a group without generating all pairs. Null keys never match.
    """
    keyed = registrations.select(
        "patient_id", posexplode(array(*match_keys)).alias("kind", "key")
    )
    aggregations = {"first_patient_id": F.min("patient_id")}
    grouped = with_group_totals(
        keyed.filter(isnotnull("key")), ["key", "kind"], aggregations
    )
    return grouped.filter(col("patient_id") != col("first_patient_id")).select(
        "patient_id", *aggregations
    )


def find_duplicate_registrations(patients: DataFrame) -> DataFrame:
    """Map each duplicate ``patient_id`` to ``master_patient_id``, the lowest ID in its connected component.

    Matching is transitive across both keys and ignores case and surrounding spaces. Blank values never match.
    """
    mrn, first_name, last_name = (
        lower(trim_to_null(name)) for name in ("mrn", "first_name", "last_name")
    )
    # Include the first name's length so that different splits of the same full name do not collide.
    key_parts = [last_name, first_name, length(first_name), col("date_of_birth")]
    name_dob_key = when(
        all_of(part.isNotNull() for part in key_parts), concat_ws("|", *key_parts)
    )
    edges = link_to_min_patient_id(patients, [mrn, name_dob_key])
    return component_roots(edges, "patient_id", "first_patient_id").toDF(
        "patient_id", "master_patient_id"
    )


def build_identity_clusters(patients: DataFrame) -> DataFrame:
    """Return every registration with its cluster's master (lowest) patient ID and size."""
    duplicates = find_duplicate_registrations(patients)
    duplicate_counts = duplicates.groupBy("master_patient_id").count()
    clusters = (
        patients.select("patient_id")
        .join(duplicates, "patient_id", "left")
        .withColumn("master_patient_id", coalesce("master_patient_id", "patient_id"))
    )
    with_counts = lookup(
        clusters,
        duplicate_counts,
        "master_patient_id",
        spread_by="patient_id",
        keys_like=duplicates,
    )
    return with_counts.select(
        "patient_id", "master_patient_id", (or_zero("count") + 1).alias("cluster_size")
    )


def find_hidden_readmissions(events: DataFrame, patients: DataFrame) -> DataFrame:
    """Return discharges whose readmission is only detected after resolving duplicate registrations."""
    duplicates = find_duplicate_registrations(patients)
    masters = duplicates.select(
        col("master_patient_id").alias("patient_id"), "master_patient_id"
    ).distinct()
    stays = events.select("event_id", "patient_id", "admit_date", "discharge_date")
    affected_stays = materialize(
        lookup(stays, duplicates.union(masters), "patient_id", how="inner")
    )

    original_readmissions = next_admissions(affected_stays)
    merged_readmissions = next_admissions(
        affected_stays.withColumn("patient_id", col("master_patient_id"))
    )
    hidden_readmissions = merged_readmissions.join(
        original_readmissions, "initial_event_id", "left_anti"
    )
    return hidden_readmissions.withColumnRenamed("patient_id", "master_patient_id")


def run_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map every patient registration to its master registration."""
    return build_identity_clusters(Sources.in_folder(spark, source_dir).patients)


def run_hidden_readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find readmissions that reports miss because the patient was readmitted under another registration."""
    sources = Sources.in_folder(spark, source_dir)
    return find_hidden_readmissions(sources.medical_events, sources.patients)
