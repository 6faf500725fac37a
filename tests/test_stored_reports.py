"""Compare reports from an incrementally updated warehouse with reports built from sources. All data is synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    make_change,
    day,
    make_event,
    physician,
    rows,
    side_by_side,
    create_sources,
    table,
    values,
    write_tables,
)
from wardmill.cli import jobs, main
from wardmill.plans.incremental import analytics_follower
from wardmill.plans.refresh import refreshed
from wardmill.reports.specialties import specialty_pivot
from wardmill.reports.stored import ENCOUNTER_REPORTS, build_report_from_warehouse
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import EVENT_CHANGES

LOOKUPS = {
    "physicians": [physician(1, "Surgery"), physician(2, "Oncology")],
    "patients": [{"patient_id": 1, "date_of_birth": date(2000, 1, 1)}],
    "admission_types": [
        {
            "admission_type_id": 1,
            "admission_type_code": "E",
            "admission_type_desc": "Emergency",
            "is_emergency": True,
        }
    ],
    "discharge_types": [
        {
            "discharge_type_id": 1,
            "discharge_type_code": "H",
            "discharge_type_desc": "Home",
        }
    ],
}
URGENT_FIELDS = {
    "admission_type_id": 1,
    "discharge_type_id": 1,
    "diagnosis_code": "Q47.3",
}
UNCHANGED_EVENTS = [
    make_event(
        key,
        1,
        4 * key - 6,
        4 * key - 5,
        10 * key,
        physician_id=key % 3,
        **URGENT_FIELDS,
    )
    for key in range(1, 6)
]
OUTDATED_EVENTS = [make_event(6, 2, 20, 21, 5), make_event(7, 3, 40)]
UPDATED_EVENTS = [
    make_event(6, 2, 20, 70, 500, physician_id=2, **URGENT_FIELDS),
    make_event(8, 2, 75, physician_id=9),
]


@pytest.fixture(scope="module")
def changed(spark):
    sources = create_sources(
        spark, medical_events=UNCHANGED_EVENTS + OUTDATED_EVENTS, **LOOKUPS
    )
    warehouse = refreshed(spark, sources, None, tables=())
    changes = [
        make_change(1, UPDATED_EVENTS[0]),
        make_change(2, UPDATED_EVENTS[1]),
        make_change(3, OUTDATED_EVENTS[1], deleted=True),
    ]
    analytics_follower(sources, warehouse, tables=()).apply(
        table(spark, EVENT_CHANGES, changes)
    )
    return warehouse


@pytest.fixture(scope="module")
def both_ways(request, spark, changed, tmp_path_factory):
    source_dir = write_tables(
        tmp_path_factory.mktemp("now"),
        {"medical_events": UNCHANGED_EVENTS + UPDATED_EVENTS, **LOOKUPS},
    )
    current_sources = Sources.in_folder(spark, source_dir)
    # Override the specialty_pivot job, which stores the pivot but returns it unpivoted (one row per cell).
    source_jobs = jobs() | {
        "specialty_pivot": lambda *_: specialty_pivot(
            current_sources.medical_events, current_sources.physicians
        )
    }

    def collect_reports(name):
        reports = build_report_from_warehouse(changed, name), source_jobs[name](
            spark, source_dir
        )
        return [(report.dtypes, rows(report)) for report in reports]

    with side_by_side(request, "name", collect_reports) as get_result:
        yield get_result


@pytest.mark.parametrize("name", ENCOUNTER_REPORTS)
def test_warehouse_report_reflects_applied_changes(both_ways, name):
    (actual_dtypes, actual_rows), (expected_dtypes, expected_rows) = both_ways(name)
    assert actual_dtypes == expected_dtypes and expected_rows
    assert actual_rows == [
        tuple(pytest.approx(cell) if isinstance(cell, float) else cell for cell in row)
        for row in expected_rows
    ]


def test_admit_date_filter_prunes_month_partitions(spark, changed, tmp_path):
    recent_df = build_report_from_warehouse(changed, "care_episodes", since=day(60))
    assert values(recent_df, "first_event_id") == [8]
    assert all("admit_month=2024-03-01" in file for file in recent_df.inputFiles())

    output_path = str(tmp_path / "out")
    assert (
        main(
            [
                "report",
                "care_episodes",
                "--target",
                changed.root,
                "--until",
                "2024-01-03",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(output_path), "first_event_id") == [1, 2]


def test_report_raises_if_warehouse_was_never_loaded(warehouse):
    with pytest.raises(LookupError):
        build_report_from_warehouse(warehouse, "cost_trend")
