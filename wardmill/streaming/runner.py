"""Helpers for reading file streams and running streaming queries that write to the warehouse."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardmill.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from wardmill.sources.extracts import READ_OPTIONS
from wardmill.sources.scratch import scratch_scope
from wardmill.sources.spec import TableSpec
from wardmill.sources.warehouse import Warehouse


def read_stream(
    spark: SparkSession,
    spec: TableSpec,
    source_dir: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read files arriving in a directory as a streaming DataFrame, using the table's declared schema."""
    reader = (
        spark.readStream.format(file_format)
        .schema(spec.schema)
        .options(**READ_OPTIONS[file_format])
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source_dir)


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: TableSpec,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``.

    ``write_batch`` must be idempotent, as the last batch may be replayed after a restart. The query checks for new
    data every ``trigger_interval``, such as '1 minute'. If no interval is set, it processes all available data and
    stops. The checkpoint is stored in the warehouse, so a restart resumes where the query left off.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", warehouse.location("checkpoints", table.name)
    ).start()


def with_state_partitions(stream_df: DataFrame, at_most: int) -> DataFrame:
    """Return the stream in an isolated session, capping its state partitions without affecting other jobs.

    A query's state partition count is permanently fixed to its session's shuffle partition count, which is tuned
    for much larger data.
    """
    shared_session = stream_df.sparkSession
    isolated_session = stream_df.sparkSession.newSession()
    for key, value in (
        shared_session.conf.getAll.items() - isolated_session.conf.getAll.items()
    ):
        isolated_session.conf.set(key, value)
    isolated_session.conf.set(
        SHUFFLE_PARTITIONS, min(get_shuffle_partitions(shared_session), at_most)
    )
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{shared_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view_name)
