"""Measure how far the stored tables have drifted from the sources since they were loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from wardmill.functions.columns import all_of, names_where
from wardmill.functions.dates import month_of
from wardmill.functions.money import as_total, or_zero
from wardmill.operators.lookup import lookup
from wardmill.plans.changes import current_events, current_physicians, latest_changes
from wardmill.plans.encounters import (
    encounters,
    physician_labels,
    with_physician_defaults,
)
from wardmill.plans.refresh import load_cost_summary, load_specialty_counts
from wardmill.plans.summaries import with_summary_labels
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import COST_SUMMARY, SPECIALTY_COUNTS
from wardmill.sources.warehouse import Warehouse

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"


def diff_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ between two table snapshots, with the names of the changed columns."""
    value_columns = [name for name in old.columns if name != key]
    old, new = (
        df.select(key, struct(*value_columns).alias(side))
        for df, side in ((old, "old"), (new, "new"))
    )
    change_type = (
        when(isnull("old"), ADDED).when(isnull("new"), REMOVED).otherwise(CHANGED)
    )
    return (
        old.join(new, key, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            key,
            change_type.alias("difference"),
            when(change_type == CHANGED, _changed_columns(value_columns)).alias(
                "changed_columns"
            ),
        )
    )


def _changed_columns(columns: Sequence[str]) -> Column:
    return names_where(
        {name: ~col("old")[name].eqNullSafe(col("new")[name]) for name in columns}
    )


def find_stale_encounters(sources: Sources) -> DataFrame:
    """Return the encounters that the event and physician changes would insert, update or delete.

    Only events in the change log get a full before/after comparison. Other events can differ only in their
    physician attributes, which are compared once per physician.
    """
    events = sources.medical_events
    changes = sources.event_changes
    updated_sources = sources.replacing(
        physicians=current_physicians(sources.physicians, sources.physician_changes)
    )
    changed_ids = changes.select("event_id").distinct()

    before = encounters(
        events.join(changed_ids, "event_id", "left_semi"), **sources.lookups()
    )
    after = encounters(
        latest_changes(changes, "event_id").filter(~col("is_deleted")),
        **updated_sources.lookups(),
    )

    changed_physicians = _find_changed_physicians(
        sources.physicians, sources.physician_changes
    )
    physician_only_diffs = (
        lookup(events, changed_physicians, "physician_id", how="inner")
        .join(changed_ids, "event_id", "left_anti")
        .select("event_id", lit(CHANGED).alias("difference"), "changed_columns")
    )
    return diff_snapshots(before, after, "event_id").unionByName(physician_only_diffs)


def _find_changed_physicians(physicians: DataFrame, changes: DataFrame) -> DataFrame:
    label_columns = ["physician_name", "specialty"]
    new_labels = physician_labels(latest_changes(changes, "physician_id"))
    new_labels = new_labels.select("physician_id", struct(*label_columns).alias("new"))
    joined = with_physician_defaults(
        new_labels.join(physician_labels(physicians), "physician_id", "left")
    )
    return (
        joined.withColumn("old", struct(*label_columns))
        .filter(col("old") != col("new"))
        .select(
            "physician_id", _changed_columns(label_columns).alias("changed_columns")
        )
    )


def reconcile_reports(
    cost_summary: DataFrame, specialty_counts: DataFrame, events: DataFrame
) -> DataFrame:
    """Reconcile the monthly encounter counts and costs in the two reports against the current events."""
    reported_counts = specialty_counts.select(
        "report_period", col("total_encounters").alias("reported_encounters")
    )
    reported_costs = cost_summary.groupBy(
        col("summary_period").alias("report_period")
    ).agg(
        F.sum("encounter_count").alias("reported_costed"),
        F.sum("total_cost").alias("reported_cost"),
    )
    source_totals = events.groupBy(month_of("admit_date").alias("report_period")).agg(
        count("*").alias("source_encounters"),
        count("total_cost").alias("source_costed"),
        F.sum("total_cost").alias("source_cost"),
    )
    joined = reported_counts.join(reported_costs, "report_period", "full").join(
        source_totals, "report_period", "full"
    )

    measures = {"encounters": or_zero, "costed": or_zero, "cost": as_total}
    filled_columns = {
        f"{side}_{name}": fill_nulls(f"{side}_{name}")
        for side in ("reported", "source")
        for name, fill_nulls in measures.items()
    }
    in_balance = all_of(
        col(f"reported_{name}") == col(f"source_{name}") for name in measures
    )
    return joined.withColumns(filled_columns).withColumn("in_balance", in_balance)


def reconcile_warehouse(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Run ``reconcile_reports`` on the stored reports without modifying the warehouse."""
    return reconcile_reports(
        warehouse.read(COST_SUMMARY), warehouse.read(SPECIALTY_COUNTS), events
    )


def run_stale_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the loaded encounters that pending changes make stale, and the affected columns."""
    return find_stale_encounters(Sources.in_folder(spark, source_dir))


def run_reconciliation(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile the stored monthly reports against the events with the pending changes applied.

    Reports missing from the target are loaded first. Existing reports are left unchanged.
    """
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    run = warehouse.start_run()
    for spec, load_report in (
        (COST_SUMMARY, load_cost_summary),
        (SPECIALTY_COUNTS, load_specialty_counts),
    ):
        if not warehouse.table(spec).was_loaded():
            with run.loading(spec, position=0) as load:
                load_report(load, with_summary_labels(sources.medical_events, sources))

    costs = sources.medical_events.select("event_id", "admit_date", "total_cost")
    return reconcile_warehouse(warehouse, current_events(costs, sources.event_changes))
