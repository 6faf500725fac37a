"""Tables maintained from the event change stream. Late, duplicate and replayed changes are handled safely."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from wardmill.plans.journal import ChangeFollower, ChangeDelta, journal_table
from wardmill.sources.loads import Load
from wardmill.sources.schemas import EVENT_CHANGES, LOAD_TIMESTAMP, MEDICAL_EVENTS
from wardmill.sources.spec import TableSpec
from wardmill.sources.warehouse import Run, Warehouse
from wardmill.streaming.runner import start_stream

OPEN_STAYS = TableSpec(
    "analytics",
    "open_stays",
    (
        *MEDICAL_EVENTS.pick(
            "event_id",
            "patient_id",
            "physician_id",
            "admit_date",
            "department",
            "total_cost",
        ),
        LOAD_TIMESTAMP,
    ),
    key=("event_id",),
)
LANDED_CHANGES = replace(EVENT_CHANGES, layer="staging")


def start_change_stream(
    changes: DataFrame, follower: ChangeFollower, interval: str | None = None
) -> StreamingQuery:
    """Apply each micro-batch to the follower's tables, using the same logic as the incremental loads."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        follower.apply(batch, f"{follower.table.name}-stream-{batch_id}")

    return start_stream(
        changes, follower.warehouse, follower.table, process_batch, interval
    )


def load_open_stays(run: Run, events: DataFrame) -> None:
    """Initialize the open stays table with the events that have no discharge date."""
    with run.loading(OPEN_STAYS, position=0) as load:
        load.overwrite(events.filter(isnull("discharge_date")))


def build_open_stay_follower(warehouse: Warehouse) -> ChangeFollower:
    """Build the follower for open stays. Its journal tracks closed stays, so a late admission cannot reopen one."""

    def apply_delta(load: Load, delta: ChangeDelta) -> None:
        delta.swap_events(load, delta.upserts().filter(isnull("discharge_date")))

    return ChangeFollower(
        warehouse,
        journal_table(OPEN_STAYS.name),
        known_events=lambda: warehouse.read(OPEN_STAYS),
        table=OPEN_STAYS,
        update=apply_delta,
    )


def land_changes(
    changes: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Store every change exactly once, no matter how late a duplicate arrives."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.start_run(f"{LANDED_CHANGES.name}-stream-{batch_id}").loading(
            LANDED_CHANGES
        ) as load:
            # Ids increase over time, so this range filter lets Parquet skip nearly all previously landed data.
            min_id, max_id = batch.agg(F.min("change_id"), F.max("change_id")).first()
            existing = load.table.read().filter(
                col("change_id").between(lit(min_id), lit(max_id))
            )
            load.append(
                batch.distinct().join(existing, "change_id", "left_anti"), keyed=True
            )

    return start_stream(changes, warehouse, LANDED_CHANGES, process_batch, interval)
