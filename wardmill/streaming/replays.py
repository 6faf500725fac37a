"""Replay a stored table as a stream, to backfill the target or test the pipeline before a feed goes live.

To resume an interrupted job, rerun it with the same target.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wardmill.operators.skew import input_bytes
from wardmill.plans.incremental import analytics_follower, cost_summary_follower
from wardmill.plans.refresh import control_totals, refreshed
from wardmill.session import get_shuffle_partitions
from wardmill.sources.files import Folder, OwnedFolder
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import (
    ANALYTICS_TABLES,
    COST_SUMMARY,
    EVENT_CHANGES,
    MEDICAL_ENCOUNTERS,
    MEDICAL_EVENTS,
    STAGED_EVENTS,
)
from wardmill.sources.spec import TableSpec
from wardmill.sources.warehouse import Warehouse
from wardmill.streaming import alerts, changes, monitors
from wardmill.streaming.runner import read_stream

REPLAY_BATCHES = 3

# The column that orders each table's rows by arrival.
_ARRIVAL_ORDER = {
    EVENT_CHANGES: "received_at",
    MEDICAL_EVENTS: "event_id",
    STAGED_EVENTS: "line_id",
}
_MIN_FILE_BYTES = 2 * 2**20


def replay_feed(
    sources: Sources,
    feed: TableSpec,
    warehouse: Warehouse,
    table: TableSpec,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay all rows of a stored feed, unchanged, as micro-batches for the stream that writes to ``table``.

    Rows are written to ``inbox/<table>`` in the warehouse, where live files can later land under the same checkpoint.
    The directory is published atomically and then reused, so history is never replayed into a stream twice.
    """
    spark = warehouse.spark
    feed_df = sources[feed]
    inbox = _inbox(warehouse, table)
    files_per_batch = max(
        1,
        min(
            input_bytes(feed_df) // (num_batches * _MIN_FILE_BYTES),
            get_shuffle_partitions(spark),
        ),
    )
    if not inbox.exists():
        staging_dir = OwnedFolder(spark, warehouse.location("inbox", "_drafts"))
        partitioned_df = feed_df.repartitionByRange(
            num_batches * files_per_batch, _ARRIVAL_ORDER[feed], *feed.key
        )
        partitioned_df.write.mode("append").parquet(staging_dir.location)
        staging_dir.publish_as(inbox.location)
    return read_stream(spark, feed, inbox.location, files_per_batch=files_per_batch)


def _inbox(warehouse: Warehouse, table: TableSpec) -> Folder:
    """Return the table's inbox directory. It is created after the initial load, which must not rerun if it exists."""
    return Folder(warehouse.spark, warehouse.location("inbox", table.name))


def run_refresh_stream(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load all five analytics tables, stream the change log into them and return their control totals."""
    return control_totals(
        _load_and_stream_changes(ANALYTICS_TABLES, spark, source_dir, target)
    )


def run_encounter_stream(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load the fact table, stream the change log into it and return its stored rows."""
    return _load_and_stream_changes(
        [MEDICAL_ENCOUNTERS], spark, source_dir, target
    ).read(MEDICAL_ENCOUNTERS)


def _load_and_stream_changes(
    tables: Collection[TableSpec],
    spark: SparkSession,
    source_dir: str,
    target: str | None,
) -> Warehouse:
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    if not _inbox(warehouse, MEDICAL_ENCOUNTERS).exists():
        refreshed(spark, sources, warehouse.root, tables)
    stream_df = replay_feed(sources, EVENT_CHANGES, warehouse, MEDICAL_ENCOUNTERS)
    changes.start_change_stream(
        stream_df, analytics_follower(sources, warehouse, tables)
    ).awaitTermination()
    return warehouse


def run_cost_summary_stream(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build a cost summary from streamed change log events only and return the stored summary."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    stream_df = replay_feed(sources, EVENT_CHANGES, warehouse, COST_SUMMARY)
    sources_without_events = sources.replacing(
        medical_events=MEDICAL_EVENTS.empty(spark)
    )
    changes.start_change_stream(
        stream_df, cost_summary_follower(sources_without_events, warehouse)
    ).awaitTermination()
    return warehouse.read(COST_SUMMARY).drop("summary_id")


def run_open_stay_stream(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load the open stays table, stream the change log into it and return the stays that remain open."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    if not _inbox(warehouse, changes.OPEN_STAYS).exists():
        changes.load_open_stays(warehouse.start_run(), sources.medical_events)
    stream_df = replay_feed(sources, EVENT_CHANGES, warehouse, changes.OPEN_STAYS)
    changes.start_change_stream(
        stream_df, changes.build_open_stay_follower(warehouse)
    ).awaitTermination()
    return warehouse.read(changes.OPEN_STAYS)


def run_change_landing_stream(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the change log into a deduplicated landing table and return that table."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    stream_df = replay_feed(sources, EVENT_CHANGES, warehouse, changes.LANDED_CHANGES)
    changes.land_changes(stream_df, warehouse).awaitTermination()
    return warehouse.read(changes.LANDED_CHANGES)


def run_readmission_alert_stream(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the events and return the alerts raised for readmissions within seven days."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    stream_df = replay_feed(
        sources, MEDICAL_EVENTS, warehouse, alerts.READMISSION_ALERTS
    )
    alerts.raise_readmission_alerts(stream_df, warehouse).awaitTermination()
    return warehouse.read(alerts.READMISSION_ALERTS)


def run_feed_quality_stream(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the staged lines and return the stored daily line and quality failure counts per source system."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    stream_df = replay_feed(sources, STAGED_EVENTS, warehouse, monitors.FEED_QUALITY)
    counts_df = monitors.feed_quality(stream_df, sources.code_spellings)
    monitors.upsert_stream_counts(
        counts_df, warehouse, monitors.FEED_QUALITY
    ).awaitTermination()
    return warehouse.read(monitors.FEED_QUALITY)


def run_emergency_volume_stream(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the events and return the stored emergency admission counts per department and sliding week."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    stream_df = replay_feed(
        sources, MEDICAL_EVENTS, warehouse, monitors.EMERGENCY_VOLUME
    )
    counts_df = monitors.emergency_volume(stream_df, sources.admission_types)
    monitors.upsert_stream_counts(
        counts_df, warehouse, monitors.EMERGENCY_VOLUME
    ).awaitTermination()
    return warehouse.read(monitors.EMERGENCY_VOLUME)
