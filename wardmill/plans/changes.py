"""Change data capture. Each change is a full record, and the highest ``change_id`` applies regardless of arrival order."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wardmill.operators.groups import last_per_key
from wardmill.operators.lookup import sparse_lookup
from wardmill.sources.spec import timestamp_literal


def latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the change with the highest ``change_id`` for each key."""
    return last_per_key(changes, key, ["change_id"])


def current_events(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest change to each event: deletes remove the event, and all other changes are upserted."""
    changed_ids_df = changes.select("event_id").distinct()
    latest_df = latest_changes(
        changes.select("change_id", "is_deleted", *events.columns), "event_id"
    )
    unchanged_df = sparse_lookup(events, changed_ids_df, "event_id", how="left_anti")
    return unchanged_df.unionByName(
        latest_df.filter(~col("is_deleted")).select(events.columns)
    )


def current_physicians(physicians: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest change for each physician. The physician change log has no deletes."""
    latest_df = latest_changes(changes, "physician_id").select(physicians.columns)
    return physicians.join(latest_df, "physician_id", "left_anti").unionByName(
        latest_df
    )


def split_into_arrival_batches(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog of changes into batches covering equal ``received_at`` intervals, oldest first."""
    earliest, latest = changes.agg(F.min("received_at"), F.max("received_at")).first()
    if earliest is None:
        return [changes]
    boundaries = [
        earliest + (latest - earliest) * index / num_batches
        for index in range(1, num_batches)
    ]
    past_boundary = [
        lit(True),
        *(col("received_at") >= timestamp_literal(ts) for ts in boundaries),
        lit(False),
    ]
    return [
        changes.filter(past_start & ~past_end)
        for past_start, past_end in pairwise(past_boundary)
    ]
