"""Streaming monitoring metrics. The aggregations accept both streaming and batch DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, date_sub, explode, sequence, to_date
from pyspark.sql.streaming import StreamingQuery

from wardmill.functions.columns import any_of
from wardmill.functions.labels import or_unknown
from wardmill.plans.encounters import enrich_events
from wardmill.sources.schemas import BIGINT, DATE, LOAD_TIMESTAMP, TEXT
from wardmill.sources.spec import Field, TableSpec
from wardmill.sources.warehouse import Warehouse
from wardmill.staging.lines import (
    CODE_COLUMNS,
    DATE_COLUMNS,
    is_unmapped,
    misfits,
    missing_required,
    with_type_ids,
)
from wardmill.streaming.runner import start_stream, with_state_partitions

WEEK_DAYS = 7

# Kept low: the state is only counts per day and source system or department, and each partition writes files per batch.
STATE_PARTITIONS = 8

FEED_QUALITY = TableSpec(
    "analytics",
    "feed_quality",
    (
        Field("received_date", DATE, required=True),
        Field("source_system", TEXT, required=True),
        *(
            Field(name, BIGINT)
            for name in (
                "line_count",
                "missing_required",
                "invalid_dates",
                "unmapped_codes",
            )
        ),
        LOAD_TIMESTAMP,
    ),
    key=("received_date", "source_system"),
)
EMERGENCY_VOLUME = TableSpec(
    "analytics",
    "emergency_volume",
    (
        Field("department", TEXT, required=True),
        Field("week_start", DATE, required=True),
        Field("emergency_count", BIGINT),
        LOAD_TIMESTAMP,
    ),
    key=("department", "week_start"),
)


def feed_quality(lines_df: DataFrame, code_spellings_df: DataFrame) -> DataFrame:
    """Count total lines and lines failing each data quality check, by received date and source system."""
    received_date = to_date("received_at")
    source_system = or_unknown("source_system")
    return (
        with_type_ids(lines_df, code_spellings_df)
        .groupBy(
            received_date.alias("received_date"), source_system.alias("source_system")
        )
        .agg(
            count("*").alias("line_count"),
            count_if(any_of(missing_required().values())).alias("missing_required"),
            count_if(any_of(map(misfits, DATE_COLUMNS))).alias("invalid_dates"),
            count_if(any_of(map(is_unmapped, CODE_COLUMNS))).alias("unmapped_codes"),
        )
    )


def emergency_volume(events_df: DataFrame, admission_types_df: DataFrame) -> DataFrame:
    """Count emergency admissions per department over a seven-day window that slides daily.

    Windows are built from dates rather than with ``window()``, whose timestamps would depend on the time zone.
    """
    emergencies_df = enrich_events(
        events_df, admission_types=admission_types_df
    ).filter("is_emergency")
    week_start = explode(sequence(date_sub("admit_date", WEEK_DAYS - 1), "admit_date"))
    return (
        emergencies_df.select(
            or_unknown("department").alias("department"), week_start.alias("week_start")
        )
        .groupBy("department", "week_start")
        .agg(count("*").alias("emergency_count"))
    )


def upsert_stream_counts(
    counts_df: DataFrame,
    warehouse: Warehouse,
    table: TableSpec,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregation. Each micro-batch holds its groups' updated totals, so replays are idempotent."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.start_run(f"{table.name}-stream-{batch_id}").loading(
            table
        ) as load:
            load.upsert(batch_df)

    counts_df = with_state_partitions(counts_df, at_most=STATE_PARTITIONS)
    return start_stream(
        counts_df,
        warehouse,
        table,
        upsert_batch,
        trigger_interval,
        output_mode="update",
    )
