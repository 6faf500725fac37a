"""Edge-case tests for the business rules of the five analytics tables."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import DecimalType

from tests.support import day, make_event, physician, rows, create_sources, table
from wardmill.plans.encounters import encounters
from wardmill.plans.readmissions import readmissions
from wardmill.plans.summaries import (
    cost_summary,
    first_visits,
    run_cost_summary,
    specialty_counts,
)
from wardmill.sources.schemas import MEDICAL_EVENTS


def build_encounters(spark, events, **lookups):
    sources = create_sources(spark, medical_events=events, **lookups)
    return encounters(sources.medical_events, **sources.lookups())


def test_age_is_calendar_year_difference_and_null_age_maps_to_oldest_group(spark):
    patients = [
        {"patient_id": 1, "date_of_birth": date(2006, 12, 31)},
        {"patient_id": 2},
    ]
    encounters_df = build_encounters(
        spark, [make_event(key, patient_id=key) for key in (1, 2, 3)], patients=patients
    )
    assert rows(encounters_df, "event_id", "patient_age", "age_group") == [
        (1, 18, "18-44"),
        (2, None, "65+"),
        (3, None, "65+"),
    ]


def test_unmatched_ids_are_kept_and_inactive_physicians_match(spark):
    events = [
        make_event(1, discharge=2, physician_id=5),
        make_event(2, physician_id=404),
    ]
    encounters_df = build_encounters(
        spark, events, physicians=[physician(5, is_active=False)]
    )
    assert rows(
        encounters_df,
        "physician_id",
        "physician_name",
        "specialty",
        "length_of_stay",
        "discharge_type",
    ) == [
        (5, "Ada Vane", "Unknown", 2, "Not Discharged"),
        (404, "Unassigned", "Unknown", None, "Not Discharged"),
    ]


def test_cost_summary_filters_on_non_null_cost_regardless_of_discharge(spark):
    events = [
        make_event(1, cost="-0.01"),
        make_event(2, cost="-0.02"),
        make_event(3, discharge=5),
    ]
    summary_df = cost_summary(build_encounters(spark, events))
    assert rows(summary_df, "encounter_count", "avg_cost", "avg_length_of_stay") == [
        (2, Decimal("-0.02"), None)
    ]


def test_total_cost_overflow_fails_unless_decimal_type_is_widened(spark):
    high_cost_df = build_encounters(
        spark, [make_event(key, cost="9999999999.99") for key in range(101)]
    )
    with pytest.raises(Exception, match="total_cost holds a value that does not fit"):
        cost_summary(high_cost_df).collect()
    assert rows(cost_summary(high_cost_df, DecimalType(22, 2)), "total_cost") == [
        (Decimal("1009999999998.99"),)
    ]


def test_first_visits_break_ties_by_lowest_event_id(spark):
    events = [
        make_event(9, physician_id=90),
        make_event(8, physician_id=80),
        make_event(1, admit=1, physician_id=10),
    ]
    assert rows(
        first_visits(build_encounters(spark, events)), "first_physician_id"
    ) == [(80,)]


def test_crosstab_columns_require_exact_specialty_match(spark):
    physicians = [
        physician(1, "cardiology"),
        physician(2, "Cardiology "),
        physician(3, "Dermatology"),
    ]
    encounters_df = build_encounters(
        spark,
        [make_event(key, physician_id=key) for key in (1, 2, 3)],
        physicians=physicians,
    )
    assert rows(specialty_counts(encounters_df)) == [(day(0), *[0] * 8, 3, 3)]


def test_readmission_window_defaults_to_one_to_thirty_days_after_discharge(spark):
    later_events = [
        make_event(100 + gap, admit=2 + gap) for gap in (0, 1, 7, 8, 30, 31, 45)
    ]
    events_df = table(
        spark, MEDICAL_EVENTS, [make_event(1, discharge=2), *later_events]
    )
    columns = ("days_to_readmit", "is_30_day_readmit", "is_7_day_readmit")
    expected = [(1, True, True), (7, True, True), (8, True, False), (30, True, False)]
    assert rows(readmissions(events_df), *columns) == expected
    assert rows(readmissions(events_df, window_days=60), *columns)[4:] == [
        (31, False, False),
        (45, False, False),
    ]
    assert rows(
        readmissions(events_df, window_days=7, flag_days=[3]), "is_3_day_readmit"
    ) == [(False,), (True,)]


def test_stay_with_discharge_before_admission_is_its_own_readmission(spark):
    events_df = table(spark, MEDICAL_EVENTS, [make_event(1, admit=5, discharge=3)])
    assert rows(
        readmissions(events_df),
        "initial_event_id",
        "readmit_event_id",
        "days_to_readmit",
    ) == [(1, 1, 2)]


def test_cost_summary_pushes_down_filter_prunes_columns_and_shuffles_once(
    spark, data_root
):
    plan = (
        run_cost_summary(spark, str(data_root / "sf0.001"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "PushedFilters: [IsNotNull(total_cost)]" in plan
    assert "diagnosis_code" not in plan
    assert "patient_id" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
