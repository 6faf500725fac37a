"""Merge duplicate registrations in the warehouse so that first visits and readmissions are counted per person."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnotnull, when

from wardmill.functions.money import or_zero
from wardmill.identity.clusters import find_duplicate_registrations
from wardmill.operators.components import component_roots
from wardmill.operators.lookup import IdSet, lookup, sparse_lookup
from wardmill.plans.amendments import (
    PATIENT_MERGES,
    current_lookups,
    has_merges,
    refresh_number,
)
from wardmill.plans.encounters import age_labels
from wardmill.plans.incremental import analytics_follower, replace_patients
from wardmill.plans.readmissions import readmissions
from wardmill.plans.refresh import refreshed
from wardmill.plans.summaries import first_visits
from wardmill.session import run_concurrently
from wardmill.sources.inputs import Sources
from wardmill.sources.loads import Rewrite
from wardmill.sources.schemas import (
    ANALYTICS_TABLES,
    FIRST_VISITS,
    LOAD_TIMESTAMP,
    MEDICAL_ENCOUNTERS,
    READMISSION_ANALYSIS,
)
from wardmill.sources.scratch import materialize
from wardmill.sources.spec import TableSpec, timestamp_literal
from wardmill.sources.warehouse import Run, Warehouse


def merge_registrations(run: Run, sources: Sources) -> None:
    """Reassign encounters from duplicates to their masters and recompute the affected first visits and readmissions.

    Merges are persisted and apply to later event changes until the next full refresh. The operation is idempotent,
    since every step compares the stored state with the desired state.
    """
    warehouse = run.warehouse
    loaded_specs = [
        spec for spec in ANALYTICS_TABLES if warehouse.table(spec).was_loaded()
    ]
    # Finish any interrupted batch first, since it references pre-merge patient IDs.
    analytics_follower(sources, warehouse, loaded_specs).catch_up(run)

    patients = current_lookups(sources, warehouse)["patients"]
    id_map = find_duplicate_registrations(patients)
    if has_merges(warehouse):
        id_map = component_roots(
            id_map.union(warehouse.read(PATIENT_MERGES)), *id_map.columns
        ).toDF(*id_map.columns)
    with run.loading(PATIENT_MERGES, position=refresh_number(warehouse)) as merges_load:
        merges_load.overwrite(id_map, keyed=True)
    merges = warehouse.read(PATIENT_MERGES)
    _reassign_encounters(run, merges, patients)

    affected_ids = IdSet(
        merges.select(explode(array(*merges.columns))), 2 * merges_load.rows_written
    )
    encounters = materialize(
        affected_ids.rows_in(warehouse.table(MEDICAL_ENCOUNTERS).read(), "patient_id")
    )

    def recompute(spec: TableSpec, transform: Rewrite) -> None:
        with run.loading(spec) as load:
            replace_patients(load, affected_ids, transform(encounters))

    transforms = {FIRST_VISITS: first_visits, READMISSION_ANALYSIS: readmissions}
    run_concurrently(
        warehouse.spark,
        [
            partial(recompute, spec, transforms[spec])
            for spec in loaded_specs
            if spec in transforms
        ],
    )


def _reassign_encounters(run: Run, merges: DataFrame, patients: DataFrame) -> None:
    birth_dates = patients.select(
        col("patient_id").alias("master_patient_id"), "date_of_birth"
    )
    new_values = age_labels() | {
        "patient_id": col("master_patient_id"),
        LOAD_TIMESTAMP.name: timestamp_literal(run.load_time),
    }
    is_reassigned = isnotnull("master_patient_id")
    updates = {
        name: when(is_reassigned, value).otherwise(col(name))
        for name, value in new_values.items()
    }
    with run.loading(MEDICAL_ENCOUNTERS) as load:
        master_lookup = materialize(
            lookup(merges, birth_dates, "master_patient_id", spread_by="patient_id")
        )
        duplicate_ids = master_lookup.select("patient_id")
        affected_files = load.files_holding(
            lambda df: sparse_lookup(
                df, duplicate_ids, "patient_id", how="left_semi", spread_by="event_id"
            )
        )
        load.rewrite(
            affected_files,
            lambda df: lookup(df, master_lookup, "patient_id").withColumns(updates),
            only=duplicate_ids,
        )


def summarize_merged_patients(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return each stored patient's first visit, minimum age, and encounter, reassigned event and readmission counts."""
    encounters = warehouse.read(MEDICAL_ENCOUNTERS).groupBy("patient_id")
    encounters = encounters.agg(
        F.min("patient_age").alias("youngest_age"), count("*").alias("encounter_count")
    )
    reassigned = sparse_lookup(
        events,
        warehouse.read(PATIENT_MERGES),
        "patient_id",
        how="inner",
        spread_by="event_id",
    )
    reassigned = reassigned.groupBy("master_patient_id")
    readmission_pairs = warehouse.read(READMISSION_ANALYSIS).groupBy("patient_id")
    result = warehouse.read(FIRST_VISITS).select(
        "patient_id", "first_visit_date", "first_physician_id"
    )
    result = result.join(encounters, "patient_id")
    for name, grouped in (
        ("moved_encounters", reassigned),
        ("readmission_pairs", readmission_pairs),
    ):
        result = result.join(
            grouped.count().toDF("patient_id", name), "patient_id", "left"
        )
        result = result.withColumn(name, or_zero(name))
    return result


def run_registration_merge(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load the analytics tables, merge duplicate registrations, and summarize the resulting patients."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = refreshed(spark, sources, target)
    merge_registrations(warehouse.start_run(), sources)
    return summarize_merged_patients(warehouse, sources.medical_events)
