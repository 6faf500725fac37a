"""Incremental loads that match a full refresh while processing only the affected months and patients.

New rows are appended, and only the existing files that contain stale rows are rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from wardmill.functions.columns import any_of
from wardmill.functions.dates import in_months
from wardmill.operators.lookup import IdSet, hint_build_side, lookup, sparse_lookup
from wardmill.plans.amendments import current_lookups, under_master_ids
from wardmill.plans.changes import current_events
from wardmill.plans.encounters import enrich_events
from wardmill.plans.journal import (
    ANALYTICS_JOURNAL,
    SOURCE_JOURNAL,
    ChangeFollower,
    ChangeDelta,
    Update,
    journal_table,
)
from wardmill.plans.readmissions import (
    STAY_COLUMNS,
    new_readmissions,
    pairing_candidates,
)
from wardmill.plans.refresh import (
    control_totals,
    load_cost_summary,
    load_readmissions,
    refreshed,
)
from wardmill.plans.source_layer import seed_source_table
from wardmill.plans.summaries import (
    cost_summary,
    diagnosed_first_visits,
    first_day_candidates,
    first_visits,
    specialty_counts,
    with_summary_labels,
)
from wardmill.sources.inputs import Sources
from wardmill.sources.loads import Load
from wardmill.sources.schemas import (
    ANALYTICS_TABLES,
    COST_SUMMARY,
    FIRST_VISITS,
    LOOKUP_TABLES,
    MEDICAL_ENCOUNTERS,
    MEDICAL_EVENTS,
    READMISSION_ANALYSIS,
    SPECIALTY_COUNTS,
)
from wardmill.sources.scratch import materialize
from wardmill.sources.spec import TableSpec
from wardmill.sources.warehouse import Warehouse


def source_event_follower(warehouse: Warehouse) -> ChangeFollower:
    """Build a follower that applies changes to the stored source events."""
    return ChangeFollower(
        warehouse,
        SOURCE_JOURNAL,
        known_events=lambda: warehouse.read(MEDICAL_EVENTS),
        table=MEDICAL_EVENTS,
        update=lambda load, delta: delta.swap_events(load, delta.upserts()),
    )


def analytics_follower(
    sources: Sources,
    warehouse: Warehouse,
    tables: Collection[TableSpec] = ANALYTICS_TABLES,
) -> ChangeFollower:
    """Build a follower that updates the fact table and the reports in ``tables`` after a full refresh.

    Each batch rechecks the warehouse for amended lookups and merged patient registrations.
    """
    fact_table = warehouse.table(MEDICAL_ENCOUNTERS)
    if not fact_table.was_loaded():
        raise LookupError(
            f"{warehouse.root} needs a full refresh before it can take changes"
        )
    sources.require_keyed(LOOKUP_TABLES)

    def update_fact(load: Load, delta: ChangeDelta) -> None:
        lookups = current_lookups(sources, warehouse)
        lookups["patients"] = delta.patients.rows_in(
            lookups["patients"], "patient_id", spread_by="patient_id"
        )
        delta.swap_events(load, enrich_events(delta.upserts(), **lookups))

    def read_patient_history(delta: ChangeDelta) -> DataFrame:
        return delta.patients.candidates_in(fact_table.read(), "patient_id")

    def update_first_visits(load: Load, delta: ChangeDelta) -> None:
        visits = first_visits(first_day_candidates(read_patient_history(delta)))
        replace_patients(
            load,
            delta.patients,
            delta.patients.rows_in(visits, "patient_id", spread_by="patient_id"),
        )

    def update_monthly(load: Load, delta: ChangeDelta) -> None:
        replace_months(load, delta.months, fact_table.read_partitions(delta.months))

    reports: dict[TableSpec, Update] = {
        COST_SUMMARY: update_monthly,
        FIRST_VISITS: update_first_visits,
        READMISSION_ANALYSIS: lambda load, delta: replace_pairs(
            load, delta, read_patient_history(delta)
        ),
        SPECIALTY_COUNTS: update_monthly,
    }
    return ChangeFollower(
        warehouse,
        ANALYTICS_JOURNAL,
        known_events=fact_table.read,
        table=MEDICAL_ENCOUNTERS,
        update=update_fact,
        reports={spec: update for spec, update in reports.items() if spec in tables},
        prepare=lambda changes: under_master_ids(changes, warehouse),
    )


def cost_summary_follower(sources: Sources, warehouse: Warehouse) -> ChangeFollower:
    """Build a follower that updates the cost summary without a fact table."""

    def update(load: Load, delta: ChangeDelta, events: DataFrame) -> None:
        replace_months(load, delta.months, with_summary_labels(events, sources))

    def filter_affected_months(delta: ChangeDelta, rows: DataFrame) -> DataFrame:
        return rows.filter(in_months("admit_date", delta.months))

    columns = ("discharge_date", "physician_id", "admission_type_id", "total_cost")
    return _report_follower(
        sources, warehouse, COST_SUMMARY, columns, filter_affected_months, update
    )


def first_visit_follower(sources: Sources, warehouse: Warehouse) -> ChangeFollower:
    """Build a follower that updates first visits and their diagnoses without a fact table."""

    def update(load: Load, delta: ChangeDelta, history: DataFrame) -> None:
        visits = diagnosed_first_visits(
            history, sources.physicians, sources.admission_types
        )
        replace_patients(load, delta.patients, visits)

    columns = ("discharge_date", "physician_id", "admission_type_id", "diagnosis_code")
    return _report_follower(
        sources, warehouse, FIRST_VISITS, columns, _filter_affected_patients, update
    )


def readmission_follower(sources: Sources, warehouse: Warehouse) -> ChangeFollower:
    """Build a follower that updates the readmission pairs without a fact table."""
    columns = ("discharge_date", "diagnosis_code")
    return _report_follower(
        sources,
        warehouse,
        READMISSION_ANALYSIS,
        columns,
        _filter_affected_patients,
        replace_pairs,
    )


def _filter_affected_patients(delta: ChangeDelta, rows: DataFrame) -> DataFrame:
    return delta.patients.rows_in(rows, "patient_id")


def _report_follower(
    sources: Sources,
    warehouse: Warehouse,
    spec: TableSpec,
    columns: Collection[str],
    filter_affected: Callable[[ChangeDelta, DataFrame], DataFrame],
    update: Callable[[Load, ChangeDelta, DataFrame], None],
) -> ChangeFollower:
    """Build a follower that calls ``update`` with the current events selected by ``filter_affected``.

    The journal is merged with the source events on read. The source events are not copied, so they must not change
    after the report's initial load.
    """
    journal = journal_table(spec.name)
    base_columns = ("event_id", "patient_id", "admit_date")

    def read_reported_events() -> DataFrame:
        applied_changes = warehouse.read(journal).filter(
            col("entry") <= warehouse.table(spec).version().position
        )
        return current_events(
            sources.medical_events.select(*base_columns), applied_changes
        )

    def update_report(load: Load, delta: ChangeDelta) -> None:
        events = filter_affected(
            delta, sources.medical_events.select(*base_columns, *columns)
        )
        changes = warehouse.read(journal)
        # Only deduplicate changes for events that have ever belonged to the affected months or patients.
        event_ids = events.select("event_id").union(
            filter_affected(delta, changes).select("event_id")
        )
        current = current_events(
            events,
            materialize(
                changes.join(hint_build_side(event_ids), "event_id", "left_semi")
            ),
        )
        update(load, delta, filter_affected(delta, current))

    return ChangeFollower(warehouse, journal, read_reported_events, spec, update_report)


def replace_months(load: Load, months: Collection[date], encounters: DataFrame) -> None:
    """Recompute the given months of a monthly report from their encounters. Months with no encounters are removed."""
    if load.table.spec == COST_SUMMARY:
        recomputed = load.with_new_ids(
            cost_summary(encounters, load.spec.field("total_cost").type)
        )
    else:
        recomputed = specialty_counts(encounters)
    unaffected = load.table.read().filter(~in_months(load.spec.key[0], months))
    load.overwrite(unaffected.unionByName(load.conform(recomputed)), keyed=True)


def replace_patients(load: Load, patients: IdSet, new_rows: DataFrame) -> None:
    """Replace the given patients' rows with ``new_rows``. Most are unchanged, so only the differences are applied."""
    stored = patients.rows_in(
        load.table.read(), "patient_id", spread_by=load.spec.key[0]
    ).select(new_rows.columns)
    combined = stored.withColumn("balance", lit(-1)).union(
        new_rows.withColumn("balance", lit(1))
    )
    balance = col("balance")
    diff = materialize(
        combined.groupBy(new_rows.columns)
        .agg(F.sum(balance).alias("balance"))
        .filter(balance != 0)
    )
    candidates = patients.narrow(load.table.read(), "patient_id")
    load.replace_keys(
        diff.filter(balance < 0),
        load.with_new_ids(diff.filter(balance > 0)),
        candidates,
    )


def replace_pairs(load: Load, delta: ChangeDelta, stays: DataFrame) -> None:
    """Replace the readmission pairs that include a changed event.

    ``stays`` contains the affected patients' current stays. Their other pairs cannot have changed, and skipping them
    avoids most of the work for a placeholder patient ID that appears in every batch.
    """

    def find_stale_pairs(stored: DataFrame) -> DataFrame:
        exploded = stored.withColumn("event_id", explode(array(*load.spec.key)))
        return delta.events.rows_in(
            delta.patients.narrow(exploded, "patient_id"),
            "event_id",
            spread_by="readmission_id",
        )

    def rewrite_pairs(stored: DataFrame) -> DataFrame:
        may_be_stale = any_of(
            delta.events.may_hold(key) for key in load.spec.key
        ).eqNullSafe(True)
        candidates = stored.filter(may_be_stale)
        for key in load.spec.key:
            changed = delta.rows.select(col("event_id").alias(key))
            candidates = lookup(
                candidates,
                changed,
                key,
                how="left_anti",
                spread_by="readmission_id",
                keys_like=stored,
            )
        unchanged_stays = delta.without_changed_events(
            pairing_candidates(stays, delta.upserts())
        )
        new_pairs = new_readmissions(
            delta.upserts(), unchanged_stays.select(*STAY_COLUMNS)
        )
        return (
            stored.filter(~may_be_stale)
            .unionByName(candidates)
            .unionByName(load.conform(load.with_new_ids(new_pairs)))
        )

    load.rewrite(
        load.files_holding(find_stale_pairs) if delta.alters_stored_events else [],
        rewrite_pairs,
    )


def run_event_upsert(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the change log to the stored source events and return them with their ``last_change_id``."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    seed_source_table(sources, warehouse, MEDICAL_EVENTS)
    source_event_follower(warehouse).apply_backlog(sources.event_changes)
    journal = warehouse.read(SOURCE_JOURNAL)
    last_changes = journal.groupBy("event_id").agg(
        F.max("change_id").alias("last_change_id")
    )
    return sparse_lookup(warehouse.read(MEDICAL_EVENTS), last_changes, "event_id")


def run_incremental_refresh(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load all five analytics tables, apply the change log to them and return their control totals."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = refreshed(spark, sources, target)
    analytics_follower(sources, warehouse).apply_backlog(sources.event_changes)
    return control_totals(warehouse)


def run_incremental_encounters(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load the fact table, apply the change log to it and return its stored rows."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = refreshed(spark, sources, target, [MEDICAL_ENCOUNTERS])
    analytics_follower(sources, warehouse, [MEDICAL_ENCOUNTERS]).apply_backlog(
        sources.event_changes
    )
    return warehouse.read(MEDICAL_ENCOUNTERS)


def run_incremental_costs(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load the cost summary, apply the change log to it and return its stored rows."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    with warehouse.start_run().loading(COST_SUMMARY, position=0) as load:
        load_cost_summary(load, with_summary_labels(sources.medical_events, sources))
    cost_summary_follower(sources, warehouse).apply_backlog(sources.event_changes)
    return warehouse.read(COST_SUMMARY)


def run_incremental_first_visits(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load the first visits with their diagnoses, apply the change log and return the stored rows."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    with warehouse.start_run().loading(FIRST_VISITS, position=0) as load:
        visits = diagnosed_first_visits(
            sources.medical_events, sources.physicians, sources.admission_types
        )
        load.overwrite(visits, keyed=True)
    first_visit_follower(sources, warehouse).apply_backlog(sources.event_changes)
    return warehouse.read(FIRST_VISITS)


def run_incremental_readmissions(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load the readmission pairs, apply the change log to them and return the stored rows."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    with warehouse.start_run().loading(READMISSION_ANALYSIS, position=0) as load:
        load_readmissions(load, sources.medical_events)
    readmission_follower(sources, warehouse).apply_backlog(sources.event_changes)
    return warehouse.read(READMISSION_ANALYSIS)
