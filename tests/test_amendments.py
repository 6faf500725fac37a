"""Tests for lookup changes, merges, reports and audits on an existing warehouse. All personal data is synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import (
    Outage,
    assert_equals_full_refresh,
    make_change,
    make_event,
    outage_before_publishing,
    physician,
    rows,
    create_sources,
    table,
    values,
    write_tables,
)
from wardmill.identity.merges import merge_registrations
from wardmill.plans.incremental import analytics_follower
from wardmill.plans.refresh import refresh_all
from wardmill.quality.staleness import run_reconciliation
from wardmill.quality.warehouse_audit import run_warehouse_audit
from wardmill.sources import schemas
from wardmill.sources.schemas import ANALYTICS_TABLES, EVENT_CHANGES, MEDICAL_ENCOUNTERS

EVENTS = [
    make_event(1, 1, 0, 2, 10, physician_id=1),
    make_event(2, 2, 10, 12, 20, physician_id=2),
    make_event(3, 3, 40, 41, 30, physician_id=3),
    make_event(4, 4, 40, 41, 40, physician_id=2),
]
PATIENTS = [
    {"patient_id": 1, "mrn": "A", "date_of_birth": date(1950, 1, 1)},
    {"patient_id": 2, "mrn": " a", "date_of_birth": date(2015, 1, 1)},
]
RECORDS = {
    "medical_events": EVENTS,
    "patients": PATIENTS,
    "physicians": [physician(1, "Surgery"), physician(2)],
}


@pytest.fixture
def sources(spark, warehouse):
    sources = create_sources(spark, **RECORDS)
    refresh_all(sources, warehouse.start_run())
    return sources


def test_patient_merge_is_idempotent_and_applies_to_later_events(
    spark, warehouse, sources
):
    with outage_before_publishing(warehouse, schemas.FIRST_VISITS), pytest.raises(
        Outage
    ):
        merge_registrations(warehouse.start_run(), sources)
    merge_registrations(warehouse.start_run(), sources)
    merged_rows = [rows(warehouse.table(spec).read()) for spec in ANALYTICS_TABLES]
    merge_registrations(warehouse.start_run(), sources)
    assert [
        rows(warehouse.table(spec).read()) for spec in ANALYTICS_TABLES
    ] == merged_rows

    new_event = make_event(5, 2, 20)
    analytics_follower(sources, warehouse).apply(
        table(spark, EVENT_CHANGES, [make_change(1, new_event)])
    )
    remapped = [
        {**event, "patient_id": 1} if event["patient_id"] == 2 else event
        for event in (*EVENTS, new_event)
    ]
    assert_equals_full_refresh(
        warehouse, create_sources(spark, **RECORDS | {"medical_events": remapped})
    )


def test_audit_detects_missing_and_modified_rows_without_writing_to_target(
    spark, warehouse, sources, tmp_path
):
    tampered_df = (
        warehouse.read(MEDICAL_ENCOUNTERS)
        .filter("event_id != 1")
        .fillna({"patient_age": 0})
    )
    warehouse.start_run().overwrite(MEDICAL_ENCOUNTERS, tampered_df)
    doubled_cost_df = warehouse.read(schemas.COST_SUMMARY).withColumn(
        "total_cost", col("total_cost") * 2
    )
    warehouse.start_run().overwrite(schemas.COST_SUMMARY, doubled_cost_df)

    source_dir = write_tables(tmp_path / "in", RECORDS)
    files_before = set(Path(warehouse.root).rglob("*"))
    assert rows(
        run_warehouse_audit(spark, source_dir, warehouse.root).filter("NOT in_sync")
    ) == [
        ("cost_summary", 3, 3, 0, 0, 3, False),
        ("medical_encounters", 3, 4, 1, 0, 2, False),
    ]
    assert values(
        run_reconciliation(spark, source_dir, warehouse.root), "in_balance"
    ) == [False, False]
    assert set(Path(warehouse.root).rglob("*")) == files_before
