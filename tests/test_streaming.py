"""Each stream takes half of its rows, is made to replay that batch, and then gets the other half."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import Outage, assert_matches_sql, settings, side_by_side
from wardmill.plans.equivalent_sql import CURRENT_ENCOUNTERS
from wardmill.plans.incremental import analytics_follower, cost_summary_follower
from wardmill.plans.refresh import refresh_all
from wardmill.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import (
    COST_SUMMARY,
    EVENT_CHANGES,
    MEDICAL_ENCOUNTERS,
    MEDICAL_EVENTS,
    STAGED_EVENTS,
)
from wardmill.sources.tables import StoredTable
from wardmill.sources.warehouse import Warehouse
from wardmill.streaming import alerts, changes, monitors
from wardmill.streaming import equivalent_sql as sql
from wardmill.streaming.replays import replay_feed
from wardmill.streaming.runner import read_stream


def encounters(stream, sources, warehouse):
    refresh_all(sources, warehouse.start_run("initial"), [MEDICAL_ENCOUNTERS])
    return changes.start_change_stream(
        stream, analytics_follower(sources, warehouse, [MEDICAL_ENCOUNTERS])
    )


def live_costs(stream, sources, warehouse):
    from_nothing = sources.replacing(
        medical_events=MEDICAL_EVENTS.empty(warehouse.spark)
    )
    return changes.start_change_stream(
        stream, cost_summary_follower(from_nothing, warehouse)
    )


def open_stays(stream, sources, warehouse):
    if not warehouse.table(changes.OPEN_STAYS).was_loaded():
        changes.load_open_stays(warehouse.start_run("initial"), sources.medical_events)
    return changes.start_change_stream(
        stream, changes.build_open_stay_follower(warehouse)
    )


def landing(stream, sources, warehouse):
    return changes.land_changes(stream, warehouse)


def readmission_alerts(stream, sources, warehouse):
    return alerts.raise_readmission_alerts(stream, warehouse)


def feed_quality(stream, sources, warehouse):
    counts = monitors.feed_quality(stream, sources.code_spellings)
    return monitors.upsert_stream_counts(counts, warehouse, monitors.FEED_QUALITY)


def emergency_volume(stream, sources, warehouse):
    counts = monitors.emergency_volume(stream, sources.admission_types)
    return monitors.upsert_stream_counts(counts, warehouse, monitors.EMERGENCY_VOLUME)


# For each way to start a stream: the table that it reads, the table that it fills, and what that must hold.
STREAMS = {
    encounters: (EVENT_CHANGES, MEDICAL_ENCOUNTERS, CURRENT_ENCOUNTERS),
    live_costs: (EVENT_CHANGES, COST_SUMMARY, sql.CHANGED_EVENT_COST_SUMMARY),
    open_stays: (EVENT_CHANGES, changes.OPEN_STAYS, sql.OPEN_STAYS),
    landing: (EVENT_CHANGES, changes.LANDED_CHANGES, sql.LANDED_CHANGES),
    readmission_alerts: (
        MEDICAL_EVENTS,
        alerts.READMISSION_ALERTS,
        sql.READMISSION_ALERTS,
    ),
    feed_quality: (STAGED_EVENTS, monitors.FEED_QUALITY, sql.FEED_QUALITY),
    emergency_volume: (MEDICAL_EVENTS, monitors.EMERGENCY_VOLUME, sql.EMERGENCY_VOLUME),
}


def crash_after_first_batch(table):
    """The batch is stored, but the application ends before Spark notes that in the checkpoint."""
    publish = table.publish

    def publish_and_die(version):
        publish(version)
        if (version.run_id or "").endswith("stream-0"):
            raise Outage("lost the application")

    table.publish = publish_and_die


@pytest.fixture(scope="module")
def drained(request, spark, awkward_dir, tmp_path_factory):
    sources = Sources.in_folder(spark, awkward_dir)
    root = tmp_path_factory.mktemp("streams")

    def drain(start):
        feed, result, _ = STREAMS[start]
        inbox = root / f"{result.name}-inbox"
        records = pq.read_table(f"{awkward_dir}/{feed.name}.parquet")
        inbox.mkdir()
        stream = read_stream(spark, feed, str(inbox), files_per_batch=1)
        half = len(records) // 2

        pq.write_table(records[:half], inbox / "first.parquet")
        doomed = Warehouse(spark, str(root / result.name))
        crash_after_first_batch(doomed.table(result))
        with pytest.raises(StreamingQueryException, match="lost the application"):
            start(stream, sources, doomed).awaitTermination()

        pq.write_table(records[half:], inbox / "second.parquet")
        restarted = Warehouse(spark, doomed.root)
        query = start(stream, sources, restarted)
        query.awaitTermination()
        return [progress.batchId for progress in query.recentProgress], restarted.read(
            result
        )

    with side_by_side(request, "start", drain) as outcome_of:
        yield outcome_of


@pytest.mark.parametrize("start", STREAMS)
def test_a_restart_neither_loses_nor_doubles_rows(drained, awkward_dir, start):
    batches_after_restart, stored = drained(start)
    assert batches_after_restart == [0, 1]
    assert_matches_sql(stored.drop("summary_id"), STREAMS[start][-1], awkward_dir)


@pytest.fixture(scope="module")
def resumed(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("jobs")
    doomed = set()
    publish = StoredTable.publish

    def publish_unless_doomed(table, version):
        if (version.run_id or "").endswith(
            "stream-1"
        ) and table.data_location.startswith(tuple(doomed)):
            raise Outage("lost the application")
        publish(table, version)

    def stop_and_resume(job):
        target = f"{root}/{job.__name__}/"
        doomed.add(target)
        with pytest.raises(StreamingQueryException, match="lost the application"):
            job(spark, awkward_dir, target)
        doomed.remove(target)
        return job(spark, awkward_dir, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "publish", publish_unless_doomed)
        with side_by_side(request, "job", stop_and_resume) as outcome_of:
            yield outcome_of


def test_small_state_is_not_spread_over_all_shuffle_partitions(
    spark, warehouse, awkward_dir
):
    sources = Sources.in_folder(spark, awkward_dir)
    with settings(spark, {SHUFFLE_PARTITIONS: "5000"}):
        query = emergency_volume(
            replay_feed(sources, MEDICAL_EVENTS, warehouse, MEDICAL_EVENTS, 1),
            sources,
            warehouse,
        )
        assert get_shuffle_partitions(spark) == 5000
        query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == monitors.STATE_PARTITIONS
    )
