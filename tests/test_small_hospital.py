"""Test reports on sixteen synthetic encounters against hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.support import make_event, physician, rows, create_sources, values
from wardmill.plans.refresh import control_totals, refresh_all
from wardmill.plans.source_layer import load_source_layer
from wardmill.sources import schemas
from wardmill.sources.inputs import Sources
from wardmill.sources.warehouse import Warehouse

# Lookup values in ID order. IDs start at 1, 1, 101 and 1001, respectively.
ADMISSION_TYPES = [
    "Emergency Room",
    "Urgent Care",
    "Elective/Scheduled",
    "Observation",
    "Transfer from Another Facility",
    "Newborn",
]
DISCHARGE_TYPES = [
    "Discharged to Home",
    "Skilled Nursing Facility",
    "Rehabilitation Facility",
    "Left Against Medical Advice",
    "Transferred to Another Hospital",
    "Expired",
    "Hospice Care",
]
SPECIALTIES = [
    "Cardiology",
    "Orthopedics",
    "Neurology",
    "Internal Medicine",
    "Emergency Medicine",
    "Oncology",
    "Surgery",
    "Pediatrics",
    "Cardiology",
    "Internal Medicine",
]
BIRTH_YEARS = [1955, 1968, 1945, 1978, 1982, 1990, 1938, 2015, 1972, 1960]

# Fields: patient, physician, admit and discharge dates (2024), admission type, discharge type, cost, diagnosis.
EVENTS = [
    (1001, 101, "01-15", "01-18", 1, 1, 15000, "I21.0"),
    (1001, 101, "01-20", "01-22", 1, 1, 8500, "I21.0"),
    (1001, 104, "06-10", "06-12", 3, 1, 4200, "J18.9"),
    (1002, 107, "02-20", "02-24", 3, 1, 32000, "K80.2"),
    (1003, 103, "03-05", "03-15", 1, 2, 45000, "I63.9"),
    (1003, 101, "07-20", "07-25", 3, 1, 18000, "I25.1"),
    (1004, 104, "01-30", "01-31", 4, 1, 2100, "R10.9"),
    (1004, 102, "04-15", "04-18", 3, 1, 28000, "M17.1"),
    (1005, 105, "02-14", "02-14", 1, 1, 3500, "S52.5"),
    (1005, 105, "08-22", "08-23", 1, 1, 4800, "K35.8"),
    (1006, 104, "05-10", "05-11", 4, 1, 1800, "J06.9"),
    (1007, 106, "03-01", "03-10", 3, 1, 52000, "C34.9"),
    (1007, 106, "03-15", "03-20", 1, 7, 28000, "C34.9"),
    (1008, 108, "04-05", "04-06", 1, 1, 2800, "J21.0"),
    (1009, None, "06-15", "06-17", 1, 1, 6500, "N39.0"),
    (1010, 103, "09-01", None, 1, None, None, "G45.9"),
]


def parse_month_day(month_and_day):
    return month_and_day and date.fromisoformat(f"2024-{month_and_day}")


def row_to_event(
    event_id,
    patient_id,
    physician_id,
    admit,
    discharge,
    admission_type_id,
    discharge_type_id,
    cost,
    diagnosis,
):
    foreign_keys = {
        "physician_id": physician_id,
        "admission_type_id": admission_type_id,
        "discharge_type_id": discharge_type_id,
    }
    return make_event(
        event_id,
        patient_id,
        parse_month_day(admit),
        parse_month_day(discharge),
        cost,
        diagnosis_code=diagnosis,
        **foreign_keys,
    )


@pytest.fixture(scope="module")
def hospital(spark):
    sources = create_sources(
        spark,
        medical_events=[
            row_to_event(key, *record) for key, record in enumerate(EVENTS, 1)
        ],
        patients=[
            {"patient_id": key, "date_of_birth": date(year, 12, 31)}
            for key, year in enumerate(BIRTH_YEARS, 1001)
        ],
        physicians=[
            physician(key, specialty, "Doctor", str(key))
            for key, specialty in enumerate(SPECIALTIES, 101)
        ],
        admission_types=[
            {
                "admission_type_id": key,
                "admission_type_code": str(key),
                "admission_type_desc": name,
                "is_emergency": key <= 2,
            }
            for key, name in enumerate(ADMISSION_TYPES, 1)
        ],
        discharge_types=[
            {
                "discharge_type_id": key,
                "discharge_type_code": str(key),
                "discharge_type_desc": name,
            }
            for key, name in enumerate(DISCHARGE_TYPES, 1)
        ],
    )
    warehouse = Warehouse(spark)
    load_source_layer(sources, warehouse)
    refresh_all(Sources.in_warehouse(warehouse), warehouse.start_run())
    return warehouse


def test_control_totals(hospital):
    assert rows(control_totals(hospital)) == [
        (
            "cost_summary",
            14,
            parse_month_day("01-01"),
            parse_month_day("08-01"),
            252_200,
        ),
        ("first_visits", 10, parse_month_day("01-15"), parse_month_day("09-01"), 9),
        (
            "medical_encounters",
            16,
            parse_month_day("01-15"),
            parse_month_day("09-01"),
            252_200,
        ),
        (
            "readmission_analysis",
            2,
            parse_month_day("01-20"),
            parse_month_day("03-15"),
            7,
        ),
        ("specialty_counts", 9, parse_month_day("01-01"), parse_month_day("09-01"), 16),
    ]


def test_encounters(hospital):
    encounters_by_id = {
        row.event_id: row for row in hospital.read(schemas.MEDICAL_ENCOUNTERS).collect()
    }
    assert (encounters_by_id[1].physician_name, encounters_by_id[1].length_of_stay) == (
        "Doctor 101",
        3,
    )
    assert (encounters_by_id[12].patient_age, encounters_by_id[12].age_group) == (
        86,
        "65+",
    )
    assert (encounters_by_id[15].physician_name, encounters_by_id[15].specialty) == (
        "Unassigned",
        "Unknown",
    )
    assert (
        encounters_by_id[16].discharge_type,
        encounters_by_id[16].length_of_stay,
    ) == ("Not Discharged", None)
    assert sum(row.is_emergency for row in encounters_by_id.values()) == 9


def test_cost_summary(hospital):
    summary = rows(hospital.read(schemas.COST_SUMMARY))
    assert summary[0] == (
        1,
        parse_month_day("01-01"),
        "Emergency Room",
        "Cardiology",
        2,
        23500,
        11750,
        8500,
        15000,
        Decimal("2.5"),
    )
    assert summary[11] == (
        12,
        parse_month_day("06-01"),
        "Emergency Room",
        "Unknown",
        1,
        6500,
        6500,
        6500,
        6500,
        2,
    )
    assert [row[0] for row in summary] == list(range(1, 15))


def test_first_visits(hospital):
    first_events = [
        EVENTS[event_id - 1] for event_id in (1, 4, 5, 7, 9, 11, 12, 14, 15, 16)
    ]
    actual_rows = rows(
        hospital.read(schemas.FIRST_VISITS),
        "patient_id",
        "first_visit_date",
        "first_diagnosis",
    )
    assert actual_rows == [
        (patient_id, parse_month_day(admit), None)
        for patient_id, _, admit, *_ in first_events
    ]


def test_readmissions(hospital):
    readmissions_df = hospital.read(schemas.READMISSION_ANALYSIS)
    assert values(readmissions_df, "readmission_id") == [1, 2]
    assert rows(readmissions_df.drop("readmission_id")) == [
        (
            1001,
            1,
            parse_month_day("01-15"),
            parse_month_day("01-18"),
            "I21.0",
            2,
            parse_month_day("01-20"),
            "I21.0",
            2,
            True,
            True,
        ),
        (
            1007,
            12,
            parse_month_day("03-01"),
            parse_month_day("03-10"),
            "C34.9",
            13,
            parse_month_day("03-15"),
            "C34.9",
            5,
            True,
            True,
        ),
    ]


def test_specialty_counts(hospital):
    assert rows(hospital.read(schemas.SPECIALTY_COUNTS)) == [
        (parse_month_day("01-01"), 2, 0, 0, 0, 1, 0, 0, 0, 0, 3),
        (parse_month_day("02-01"), 0, 0, 0, 0, 0, 1, 1, 0, 0, 2),
        (parse_month_day("03-01"), 0, 0, 1, 2, 0, 0, 0, 0, 0, 3),
        (parse_month_day("04-01"), 0, 1, 0, 0, 0, 0, 0, 1, 0, 2),
        (parse_month_day("05-01"), 0, 0, 0, 0, 1, 0, 0, 0, 0, 1),
        (parse_month_day("06-01"), 0, 0, 0, 0, 1, 0, 0, 0, 1, 2),
        (parse_month_day("07-01"), 1, 0, 0, 0, 0, 0, 0, 0, 0, 1),
        (parse_month_day("08-01"), 0, 0, 0, 0, 0, 1, 0, 0, 0, 1),
        (parse_month_day("09-01"), 0, 0, 1, 0, 0, 0, 0, 0, 0, 1),
    ]
