"""Upsert cleansed events into the source layer: insert new events and update those with a newer version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
)

from wardmill.functions.dates import month_of
from wardmill.operators.lookup import sparse_lookup
from wardmill.plans.source_layer import seed_source_table
from wardmill.session import run_concurrently
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import DATE, MEDICAL_EVENTS, TEXT
from wardmill.sources.spec import Field, TableSpec
from wardmill.sources.warehouse import Run, Warehouse
from wardmill.staging.cleansing import CLEANSED_EVENTS, load_staging

INSERTED = "inserted"
UPDATED = "updated"
IGNORED = "ignored"
UNTOUCHED = "untouched"

MERGE_DECISIONS = TableSpec(
    "staging",
    "merge_decisions",
    (
        *MEDICAL_EVENTS.fields,
        Field("previous_admit_date", DATE),
        Field("merge_action", TEXT, required=True),
    ),
    key=("event_id",),
)


def merge_decisions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each incoming event as it would be stored, with its ``merge_action``.

    An existing event keeps its ``created_at`` and is only updated by a strictly later ``updated_at`` (null is oldest).
    """
    matched = sparse_lookup(
        existing, incoming.select("event_id"), "event_id", how="left_semi"
    )
    old_values = matched.select(
        "event_id", struct("admit_date", "created_at", "updated_at").alias("old")
    )
    is_new = isnull("old")
    is_newer = coalesce(
        col("updated_at") > col("old.updated_at"), isnotnull("updated_at")
    )
    decisions = incoming.join(old_values, "event_id", "left").withColumns(
        {
            "created_at": when(is_new, col("created_at")).otherwise(
                col("old.created_at")
            ),
            "previous_admit_date": col("old.admit_date"),
            "merge_action": when(is_new, INSERTED)
            .when(is_newer, UPDATED)
            .otherwise(IGNORED),
        }
    )
    return decisions.select(MERGE_DECISIONS.columns)


def merge_events(run: Run, incoming: DataFrame) -> dict[str, int]:
    """Upsert events (unique by ``event_id``), rewriting only files with updated rows; return counts per action."""
    run.overwrite(
        MERGE_DECISIONS, merge_decisions(run.warehouse.read(MEDICAL_EVENTS), incoming)
    )
    decisions = run.warehouse.read(MERGE_DECISIONS)
    action = col("merge_action")
    is_upsert = action != IGNORED

    with run.loading(MEDICAL_EVENTS) as load:
        summary = decisions.agg(
            collect_set(when(is_upsert, month_of("previous_admit_date"))).alias(
                "old_months"
            ),
            *[
                count_if(action == name).alias(name)
                for name in (INSERTED, UPDATED, IGNORED)
            ],
        ).first()
        candidate_rows = load.table.read_partitions(summary["old_months"])
        load.replace_keys(
            decisions.filter(action == UPDATED),
            decisions.filter(is_upsert),
            candidate_rows,
        )
        load.counts.update(
            {name: summary[name] for name in (INSERTED, UPDATED, IGNORED)}
        )
    return load.counts


def run_staged_event_merge(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Cleanse the staged lines, merge them into the event table, and return every event with its ``merge_action``."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    run = warehouse.start_run()
    run_concurrently(
        spark,
        [
            lambda: seed_source_table(sources, warehouse, MEDICAL_EVENTS),
            lambda: load_staging(run, sources.staged_events, sources.code_spellings),
        ],
    )
    merge_events(run, warehouse.read(CLEANSED_EVENTS))
    actions = warehouse.read(MERGE_DECISIONS).select("event_id", "merge_action")
    merged = sparse_lookup(warehouse.read(MEDICAL_EVENTS), actions, "event_id")
    return merged.fillna({"merge_action": UNTOUCHED})
