"""Test reports on small inputs against hand-calculated results. Day offsets are relative to 1 January 2024."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support import day, make_event, rows, table
from wardmill.identity.clusters import find_hidden_readmissions
from wardmill.reports.capacity import daily_census
from wardmill.reports.chains import readmission_chains
from wardmill.reports.costs import cost_accrual, cost_change_drivers
from wardmill.reports.patients import care_episodes
from wardmill.sources.schemas import (
    DISCHARGE_TYPES,
    MEDICAL_EVENTS,
    PATIENTS,
    PHYSICIANS,
)


@pytest.fixture
def events(spark):
    return lambda *records: table(spark, MEDICAL_EVENTS, records)


def test_cost_accrual_prorates_by_night_to_the_cent(spark, events):
    events_df = events(
        make_event(1, 1, 30, 33, 100),
        make_event(2, 1, 40, 40, 5),
        make_event(3, 1, 59, 60),
    )
    assert rows(cost_accrual(events_df, PHYSICIANS.empty(spark))) == [
        (day(0), "Unknown", 1, 1, Decimal("33.33")),
        (day(31), "Unknown", 3, 3, Decimal("71.67")),
    ]


def test_daily_census_counts_overnight_occupancy(events):
    events_df = events(
        make_event(1, 1, 0, 2),
        make_event(2, 2, 1, 1),
        make_event(3, 3, 4),
        make_event(4, 4, 5, 3),
    )
    assert rows(daily_census(events_df).drop("department")) == [
        (day(0), 1, 0, 1),
        (day(1), 1, 1, 1),
        (day(2), 0, 1, 0),
        (day(4), 1, 0, 1),
        (day(5), 0, 0, 1),
    ]


def test_overlapping_stays_merge_into_one_episode(events):
    events_df = events(
        make_event(2, 1, 0, 9, 10),
        make_event(1, 1, 2, 3, 1),
        make_event(3, 1, 9, 11),
        make_event(4, 1, 12, None, 7),
    )
    assert rows(care_episodes(events_df)) == [
        (1, day(0), day(11), 3, 2, 11, False),
        (1, day(12), day(12), 1, 4, 7, True),
    ]


def test_readmission_chain_ends_when_gap_exceeds_30_days(events):
    events_df = events(
        make_event(1, 1, 0, 1, 1),
        make_event(2, 1, 31, 32, 20),
        make_event(3, 1, 33, 34, 300),
        make_event(4, 1, 65, 66, 4000),
    )
    assert rows(readmission_chains(events_df)) == [(1, 1, 3, 2, 320), (2, 1, 3, 1, 300)]


def test_finds_hidden_readmission_across_duplicate_registrations(spark, events):
    patients_df = table(
        spark,
        PATIENTS,
        [
            {"patient_id": key, "mrn": mrn}
            for key, mrn in enumerate(["A", "a ", "B"], 1)
        ],
    )
    events_df = events(
        make_event(1, 2, 0, 1),
        make_event(2, 1, 5, 6),
        make_event(3, 1, 9),
        make_event(4, 3, 2),
    )
    assert rows(find_hidden_readmissions(events_df, patients_df)) == [
        (1, 1, day(1), 2, day(5), 4)
    ]


def test_cost_change_decomposes_into_volume_mix_and_price_factors(spark, events):
    cases = [
        (-9, "A", 100),
        (-9, "B", 300),
        (0, "B", 330),
        (0, "B", 330),
        (0, "C", 220),
    ]
    events_df = events(
        *(
            make_event(key, 1, admit, None, cost, diagnosis_code=code)
            for key, (admit, code, cost) in enumerate(cases)
        )
    )
    drivers = rows(cost_change_drivers(events_df, PHYSICIANS.empty(spark)))
    assert drivers == [("Unknown", 2024, 3, 880, 2, 400, 1.5, 800 / 600, 880 / 800)]
