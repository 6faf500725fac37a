"""Test the tables that staging jobs write as side effects. All malformed values are synthetic."""

from __future__ import annotations

import json

import pytest

from tests.support import (
    day,
    make_event,
    timestamp_at_hour,
    make_staged_line,
    rows,
    table,
    values,
)
from wardmill.sources.schemas import (
    CODE_SPELLINGS,
    MEDICAL_EVENTS,
    PATIENT_FEED,
    PATIENTS,
    STAGED_EVENTS,
)
from wardmill.staging.deliveries import (
    ACCEPTED_LINES,
    REJECTED_LINES,
    validate_deliveries,
)
from wardmill.staging.lines import clean_dates
from wardmill.staging.merge import merge_events


def create_patient_feed(spark, *messages):
    records = [
        {
            "message_id": key,
            "received_at": timestamp_at_hour(key),
            "patient_id": patient_id,
            "payload": json.dumps(payload),
        }
        for key, patient_id, payload in messages
    ]
    return table(spark, PATIENT_FEED, records)


def test_default_replaces_unparseable_dates_but_not_nulls(spark):
    staged_df = table(spark, STAGED_EVENTS, [make_staged_line(1, admit_date="soon")])
    assert rows(clean_dates(staged_df, default=day(9))) == [
        (1, 1, day(9), None, "invalid_admit")
    ]


def test_invalid_line_quarantines_entire_delivery(spark, warehouse):
    records = [
        make_staged_line(1, delivery_id=1),
        make_staged_line(2, delivery_id=2, event_id=1),
        make_staged_line(3, delivery_id=2, total_cost="n/a"),
        make_staged_line(4, delivery_id=3, event_id=99),
    ]
    stored_df = table(spark, MEDICAL_EVENTS, [make_event(99)])
    validate_deliveries(
        warehouse.start_run(), table(spark, STAGED_EVENTS, records), stored_df
    )
    assert values(warehouse.read(ACCEPTED_LINES), "line_id") == [1]
    assert rows(warehouse.read(REJECTED_LINES), "line_id", "reason") == [
        (2, "invalid_total_cost"),
        (3, "invalid_total_cost"),
        (4, "event_id_already_stored"),
    ]


def test_merge_applies_only_newer_versions_and_is_idempotent(spark, warehouse):
    def create_event_versions(admit, created_hour, updated_hour_by_id):
        records = [
            make_event(
                key,
                admit=admit,
                created_at=timestamp_at_hour(created_hour),
                updated_at=timestamp_at_hour(hour),
            )
            for key, hour in updated_hour_by_id.items()
        ]
        return table(spark, MEDICAL_EVENTS, records)

    warehouse.start_run().overwrite(
        MEDICAL_EVENTS, create_event_versions(0, None, {1: 5, 2: 5, 3: None, 4: None})
    )
    incoming_df = create_event_versions(40, 9, {1: 6, 2: 5, 3: 1, 4: None, 5: None})
    assert merge_events(warehouse.start_run(), incoming_df) == {
        "inserted": 1,
        "updated": 2,
        "ignored": 2,
    }
    assert merge_events(warehouse.start_run(), incoming_df) == {
        "inserted": 0,
        "updated": 0,
        "ignored": 5,
    }
    assert rows(
        warehouse.read(MEDICAL_EVENTS), "event_id", "admit_date", "created_at"
    ) == [
        (1, day(40), None),
        (2, day(0), None),
        (3, day(40), None),
        (4, day(0), None),
        (5, day(40), timestamp_at_hour(9)),
    ]
