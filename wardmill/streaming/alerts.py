"""Emit one quality review alert per early readmission as soon as both stays have arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    date_add,
    expr,
    flatten,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from wardmill.functions.dates import in_months, month_of
from wardmill.operators.lookup import lookup
from wardmill.plans.readmissions import REVIEW_DAYS, new_readmissions
from wardmill.sources.schemas import (
    LOAD_TIMESTAMP,
    MEDICAL_EVENTS,
    READMISSION_ANALYSIS,
)
from wardmill.sources.spec import TableSpec
from wardmill.sources.warehouse import Warehouse
from wardmill.streaming.runner import start_stream

PROCESSED_STAYS = TableSpec(
    "staging",
    "alerted_stays",
    MEDICAL_EVENTS.pick("event_id", "patient_id", "admit_date", "discharge_date"),
    key=("event_id",),
    cluster_by=("admit_date", "event_id"),
)
READMISSION_ALERTS = TableSpec(
    "analytics",
    "readmission_alerts",
    READMISSION_ANALYSIS.pick(
        *READMISSION_ANALYSIS.key,
        "patient_id",
        "initial_discharge",
        "readmit_date",
        "days_to_readmit",
        LOAD_TIMESTAMP.name,
    ),
    key=READMISSION_ANALYSIS.key,
)


def _find_candidate_stays(
    processed: DataFrame, incoming: DataFrame, window_days: int
) -> DataFrame:
    """Return the incoming patients' processed stays in nearby months. The date filter enables Parquet data skipping."""

    def collect_window_months(
        date_col: str, start_offset: int, end_offset: int
    ) -> Column:
        bounds = (
            month_of(date_add(date_col, days)) for days in (start_offset, end_offset)
        )
        return array_distinct(
            flatten(collect_set(sequence(*bounds, expr("INTERVAL 1 MONTH"))))
        )

    discharge_months, admit_months = incoming.agg(
        collect_window_months("admit_date", -window_days, -1),
        collect_window_months("discharge_date", 1, window_days),
    ).first()
    in_window = in_months("discharge_date", discharge_months) | in_months(
        "admit_date", admit_months
    )
    return lookup(
        processed.filter(in_window),
        incoming.select("patient_id").distinct(),
        "patient_id",
        how="left_semi",
    )


def raise_readmission_alerts(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    window_days: int = REVIEW_DAYS,
) -> StreamingQuery:
    """Append one alert per readmission pair, regardless of arrival order. The input must have no duplicate events.

    Both tables commit their batch position with their rows, so a replayed batch is skipped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run = warehouse.start_run(f"{READMISSION_ALERTS.name}-stream-{batch_id}")
        incoming = batch.select(PROCESSED_STAYS.columns)
        position = batch_id + 1
        if warehouse.table(READMISSION_ALERTS).version().position < position:
            with run.loading(READMISSION_ALERTS, position) as load:
                candidates = _find_candidate_stays(
                    warehouse.read(PROCESSED_STAYS), incoming, window_days
                )
                load.append(
                    new_readmissions(incoming, candidates, window_days), keyed=True
                )
        if warehouse.table(PROCESSED_STAYS).version().position < position:
            with run.loading(PROCESSED_STAYS, position) as load:
                load.append(incoming, keyed=True)

    return start_stream(events, warehouse, READMISSION_ALERTS, process_batch, interval)
