from __future__ import annotations

from random import Random

import pytest

from tests.support import (
    Outage,
    assert_equals_full_refresh,
    make_change,
    day,
    make_event,
    outage_before_publishing,
    physician,
    rows,
    create_sources,
    table,
    values,
)
from wardmill.plans.incremental import analytics_follower
from wardmill.plans.readmissions import numbered_readmissions, readmissions
from wardmill.plans.refresh import control_totals, encounter_layout, refresh_all
from wardmill.sources.constraints import LoadRejected
from wardmill.sources.schemas import (
    ANALYTICS_TABLES,
    COST_SUMMARY,
    EVENT_CHANGES,
    MEDICAL_ENCOUNTERS,
    READMISSION_ANALYSIS,
    SPECIALTY_COUNTS,
)
from wardmill.sources.warehouse import Warehouse

EVENTS = [make_event(1, 1, 0, 2, 100), make_event(2, 1, 5, 6, 50), make_event(3, 2, 40)]


def test_refresh_is_idempotent_except_for_load_timestamp(spark, warehouse):
    sources = create_sources(spark, medical_events=EVENTS)
    refresh_all(sources, warehouse.start_run())
    initial_totals = rows(control_totals(warehouse))
    run = warehouse.start_run()
    refresh_all(sources, run)

    assert rows(control_totals(warehouse)) == initial_totals
    for spec in ANALYTICS_TABLES:
        assert set(values(warehouse.table(spec).read(), "load_timestamp")) == {
            run.load_time
        }
    assert rows(encounter_layout(warehouse), "row_count", "file_count") == [
        (1, 1),
        (2, 1),
    ]


@pytest.mark.parametrize(
    ("broken", "complaint"),
    [
        (
            {"medical_events": [*EVENTS, make_event(1)]},
            "medical_events: repeated key event_id",
        ),
        (
            {"medical_events": [make_event(1, admit=None)]},
            "medical_events: null in required column admit_date",
        ),
        (
            {"physicians": [physician(7), physician(7)]},
            "physicians: repeated key physician_id",
        ),
    ],
)
def test_invalid_sources_leave_published_table_unchanged(
    spark, warehouse, broken, complaint
):
    refresh_all(
        create_sources(spark, medical_events=EVENTS),
        warehouse.start_run(),
        [MEDICAL_ENCOUNTERS],
    )
    published_version = warehouse.table(MEDICAL_ENCOUNTERS).version()
    with pytest.raises(LoadRejected, match=complaint):
        refresh_all(create_sources(spark, **broken), warehouse.start_run())
    assert warehouse.table(MEDICAL_ENCOUNTERS).version() == published_version
    assert rows(warehouse.audit.read(), "table_name", "status") == [
        ("medical_encounters", "failed"),
        ("medical_encounters", "loaded"),
    ]


def test_avg_length_of_stay_overflow_fails_only_cost_summary(spark, warehouse):
    sources = create_sources(
        spark, medical_events=[make_event(1, discharge=10_000, cost=1)]
    )
    with pytest.raises(
        Exception, match="avg_length_of_stay holds a value that does not fit"
    ):
        refresh_all(sources, warehouse.start_run())
    assert values(warehouse.audit.read().filter("status = 'failed'"), "table_name") == [
        "cost_summary"
    ]
    assert warehouse.read(SPECIALTY_COUNTS).count() == 1


def test_resumed_refresh_skips_loaded_tables(spark, warehouse):
    sources = create_sources(spark, medical_events=EVENTS)
    warehouse.create_tables(ANALYTICS_TABLES)
    with outage_before_publishing(warehouse, READMISSION_ANALYSIS), pytest.raises(
        Outage
    ):
        refresh_all(sources, warehouse.resume_run("monday"), one_by_one=True)
    assert warehouse.read(READMISSION_ANALYSIS).isEmpty()

    restarted = Warehouse(spark, warehouse.root)
    refresh_all(sources, restarted.resume_run("monday"))
    assert rows(
        restarted.audit.read(), "attempt", "table_name", "status", "row_count"
    ) == [
        (1, "cost_summary", "loaded", 1),
        (1, "first_visits", "loaded", 2),
        (1, "medical_encounters", "loaded", 3),
        (1, "readmission_analysis", "failed", 0),
        (2, "readmission_analysis", "loaded", 1),
        (2, "specialty_counts", "loaded", 2),
    ]


def test_only_specialty_counts_retains_months_removed_from_sources(spark, warehouse):
    tables = [MEDICAL_ENCOUNTERS, COST_SUMMARY, SPECIALTY_COUNTS]
    for admit in (0, 31):
        sources = create_sources(
            spark, medical_events=[make_event(1, admit=admit, cost=1)]
        )
        refresh_all(sources, warehouse.start_run(), tables)
    assert values(warehouse.read(COST_SUMMARY), "summary_period") == [day(31)]
    assert values(warehouse.read(SPECIALTY_COUNTS), "report_period") == [
        day(0),
        day(31),
    ]


def test_resumed_refresh_uses_original_snapshot_when_sources_change(spark, warehouse):
    original_sources = create_sources(
        spark, medical_events=[{**event, "diagnosis_code": "OLD"} for event in EVENTS]
    )
    warehouse.create_tables(ANALYTICS_TABLES)
    with outage_before_publishing(warehouse, READMISSION_ANALYSIS), pytest.raises(
        Outage
    ):
        refresh_all(original_sources, warehouse.resume_run("monday"))
    changed_sources = create_sources(
        spark, medical_events=[{**EVENTS[0], "diagnosis_code": "NEW"}]
    )
    refresh_all(changed_sources, warehouse.resume_run("monday"))
    assert rows(
        warehouse.read(READMISSION_ANALYSIS), "initial_diagnosis", "readmit_diagnosis"
    ) == [("OLD", "OLD")]
    assert_equals_full_refresh(warehouse, original_sources)


def test_readmission_ids_are_contiguous_without_materializing_pairs(spark, any_plan):
    rng = Random(1)
    stays = [
        make_event(
            key, min(key % 9, 3), rng.randrange(90), rng.choice([None, *range(90)])
        )
        for key in range(150)
    ]
    stays = create_sources(spark, medical_events=stays).medical_events
    numbered_df = numbered_readmissions(stays)
    expected_df = readmissions(stays)
    assert rows(numbered_df, *expected_df.columns) == rows(expected_df)
    assert values(numbered_df, "readmission_id") == list(
        range(1, expected_df.count() + 1)
    )
    assert (
        spark.read.parquet(*numbered_df.inputFiles()).count() < expected_df.count() / 4
    )


def test_widened_total_cost_precision_prevents_overflow_and_persists(spark, warehouse):
    sources = create_sources(
        spark, medical_events=[make_event(key, cost=8 * 10**9) for key in range(125)]
    )
    tables = [MEDICAL_ENCOUNTERS, COST_SUMMARY]
    with pytest.raises(Exception, match="total_cost holds a value that does not fit"):
        refresh_all(sources, warehouse.start_run(), tables)
    refresh_all(sources, warehouse.start_run(), tables, total_digits=22)
    assert values(warehouse.read(COST_SUMMARY), "total_cost") == [10**12]

    reopened = Warehouse(spark, warehouse.root)
    analytics_follower(sources, reopened, tables).apply(
        table(spark, EVENT_CHANGES, [make_change(1, make_event(999, cost=1))])
    )
    assert values(reopened.read(COST_SUMMARY), "total_cost") == [10**12 + 1]
