from __future__ import annotations

import pytest

from tests.support import (
    Outage,
    assert_equals_full_refresh,
    assert_matches_sql,
    make_change,
    day,
    make_event,
    outage_before_publishing,
    physician,
    rows,
    settings,
    create_sources,
    table,
    values,
)
from wardmill.plans import equivalent_sql as sql
from wardmill.plans.changes import split_into_arrival_batches
from wardmill.plans.incremental import (
    ANALYTICS_JOURNAL,
    analytics_follower,
    cost_summary_follower,
)
from wardmill.plans.refresh import load_cost_summary, refresh_all
from wardmill.plans.summaries import with_summary_labels
from wardmill.sources import schemas
from wardmill.sources.constraints import LoadRejected
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import EVENT_CHANGES, MEDICAL_ENCOUNTERS
from wardmill.sources.warehouse import Warehouse

EVENTS = [
    make_event(1, admit=0, cost=1),
    make_event(2, admit=1, cost=2),
    make_event(3, admit=40),
    make_event(4, admit=70),
]

FULL_REFRESH_SQL = {
    MEDICAL_ENCOUNTERS: sql.CURRENT_ENCOUNTERS,
    schemas.COST_SUMMARY: sql.CURRENT_COST_SUMMARY,
    schemas.FIRST_VISITS: sql.first_visits(sql.CURRENT_EVENTS),
    schemas.READMISSION_ANALYSIS: sql.CURRENT_READMISSIONS,
    schemas.SPECIALTY_COUNTS: sql.specialty_crosstab(sql.CURRENT_EVENTS),
}


@pytest.fixture
def apply(spark, warehouse):
    """Return a function that applies a change batch to a fact table seeded with EVENTS."""
    sources = create_sources(spark, medical_events=EVENTS)
    refresh_all(sources, warehouse.start_run(), [MEDICAL_ENCOUNTERS])
    follower = analytics_follower(sources, warehouse, [MEDICAL_ENCOUNTERS])
    return lambda *changes, name=None: follower.apply(
        table(spark, EVENT_CHANGES, changes), name
    )


def test_out_of_order_batches_with_crash_match_full_refresh(
    spark, warehouse, awkward_dir
):
    sources = Sources.in_folder(spark, awkward_dir)
    refresh_all(sources, warehouse.start_run())
    earlier_batch, later_batch = split_into_arrival_batches(sources.event_changes, 2)
    with outage_before_publishing(
        warehouse, schemas.READMISSION_ANALYSIS
    ), pytest.raises(Outage):
        analytics_follower(sources, warehouse).apply(later_batch)

    restarted_warehouse = Warehouse(spark, warehouse.root)
    analytics_follower(sources, restarted_warehouse).apply(earlier_batch)
    for spec, expected_sql in FULL_REFRESH_SQL.items():
        assert_matches_sql(
            restarted_warehouse.read(spec).drop("summary_id", "readmission_id"),
            expected_sql,
            awkward_dir,
        )
    for spec in (schemas.COST_SUMMARY, schemas.READMISSION_ANALYSIS):
        ids = values(restarted_warehouse.read(spec), spec.surrogate_id)
        assert len(ids) == len(set(ids))


def test_batch_modifies_only_affected_rows_and_partitions(warehouse, apply):
    fact_table = warehouse.table(MEDICAL_ENCOUNTERS)
    (loaded_at,), march_partition = (
        set(values(fact_table.read(), "load_timestamp")),
        fact_table.version().folders[-1],
    )
    apply(
        make_change(1, make_event(2, admit=1, cost=20)),
        make_change(2, make_event(3, admit=40), deleted=True),
        make_change(3, make_event(5, admit=2)),
        make_change(4, make_event(404), deleted=True),
        name="tuesday",
    )

    unchanged_flags = [
        (key, ts == loaded_at)
        for key, ts in rows(fact_table.read(), "event_id", "load_timestamp")
    ]
    assert unchanged_flags == [(1, True), (2, False), (4, True), (5, False)]
    assert fact_table.partitions() == [day(0), day(60)]
    assert march_partition in fact_table.version().folders
    audit_row = (
        warehouse.audit.read()
        .filter("run_id = 'tuesday' AND table_name = 'medical_encounters'")
        .first()
    )
    assert audit_row.counts == {"inserted": 1, "updated": 1, "deleted": 1}
    assert set(values(warehouse.read(ANALYTICS_JOURNAL), "batch_id")) == {"tuesday"}


def test_stale_and_replayed_changes_are_ignored(warehouse, apply):
    fact_table = warehouse.table(MEDICAL_ENCOUNTERS)
    newer_changes = (
        make_change(10, make_event(1, cost=10)),
        make_change(11, make_event(2), deleted=True),
        make_change(12, make_event(9), deleted=True),
    )
    apply(*newer_changes)
    partition_dirs = fact_table.version().folders
    warehouse.compact(ANALYTICS_JOURNAL)
    apply(
        *newer_changes,
        make_change(1, make_event(1, cost=99)),
        make_change(2, make_event(2)),
        make_change(3, make_event(9)),
    )
    assert fact_table.version().folders == partition_dirs

    apply(make_change(13, make_event(2, cost=22)))
    assert rows(fact_table.read(), "event_id", "total_cost") == [
        (1, 10),
        (2, 22),
        (3, None),
        (4, None),
    ]


@pytest.mark.parametrize(
    "lost", [ANALYTICS_JOURNAL, MEDICAL_ENCOUNTERS], ids=lambda spec: spec.name
)
def test_interrupted_batch_can_be_retried(warehouse, apply, lost):
    admit_date_change = make_change(1, make_event(1, admit=70))
    with outage_before_publishing(warehouse, lost), pytest.raises(Outage):
        apply(admit_date_change)
    apply(admit_date_change)
    assert rows(
        warehouse.read(MEDICAL_ENCOUNTERS).filter("event_id = 1"), "admit_date"
    ) == [(day(70),)]


def test_partition_change_after_interrupted_batch_does_not_duplicate_event(
    warehouse, apply
):
    apply(make_change(1, make_event(1, admit=40)))
    with outage_before_publishing(warehouse, MEDICAL_ENCOUNTERS), pytest.raises(Outage):
        apply(
            make_change(2, make_event(1, admit=70)),
            make_change(3, make_event(2), deleted=True),
        )
    apply(make_change(4, make_event(1, admit=100)))
    actual = rows(warehouse.read(MEDICAL_ENCOUNTERS), "event_id", "admit_date")
    assert actual == [(1, day(100)), (3, day(40)), (4, day(70))]


def test_report_without_fact_table_recovers_from_failed_first_batch(spark, warehouse):
    sources = create_sources(spark, medical_events=[make_event(1, admit=0, cost=1)])
    with warehouse.start_run().loading(schemas.COST_SUMMARY) as load:
        load_cost_summary(load, with_summary_labels(sources.medical_events, sources))
    follower = cost_summary_follower(sources, warehouse)
    changes_df = table(
        spark, EVENT_CHANGES, [make_change(1, make_event(1, admit=70, cost=1))]
    )
    with outage_before_publishing(warehouse, schemas.COST_SUMMARY), pytest.raises(
        Outage
    ):
        follower.apply(changes_df)
    follower.apply(changes_df)
    assert values(warehouse.read(schemas.COST_SUMMARY), "summary_period") == [day(60)]


def test_lagging_report_catches_up_in_one_batch(spark, warehouse):
    weekly_events = [
        make_event(key, 1, 7 * key, 7 * key, diagnosis_code="old") for key in range(4)
    ]
    sources = create_sources(spark, medical_events=weekly_events)
    tables = [MEDICAL_ENCOUNTERS, schemas.READMISSION_ANALYSIS]
    refresh_all(sources, warehouse.start_run(), tables)
    readmissions = warehouse.table(schemas.READMISSION_ANALYSIS)
    unaffected_rows = rows(readmissions.read().filter("readmit_event_id = 1"))

    first_batch = [
        make_change(1, make_event(2, 1, 15, 15, diagnosis_code="passing")),
        make_change(2, make_event(3), deleted=True),
    ]
    analytics_follower(sources, warehouse, [MEDICAL_ENCOUNTERS]).apply(
        table(spark, EVENT_CHANGES, first_batch)
    )
    second_batch = [make_change(3, make_event(2, 1, 35, 35, diagnosis_code="new"))]
    analytics_follower(sources, warehouse, tables).apply(
        table(spark, EVENT_CHANGES, second_batch)
    )

    assert rows(readmissions.read(), *readmissions.spec.key, "readmit_diagnosis") == [
        (0, 1, "old"),
        (1, 2, "new"),
    ]
    assert rows(readmissions.read().filter("readmit_event_id = 1")) == unaffected_rows


def test_next_batch_can_correct_change_that_failed_report_update(spark, warehouse):
    sources = create_sources(spark, medical_events=EVENTS)
    tables = [MEDICAL_ENCOUNTERS, schemas.COST_SUMMARY]
    refresh_all(sources, warehouse.start_run(), tables)
    follower = analytics_follower(sources, warehouse, tables)
    with pytest.raises(
        Exception, match="avg_length_of_stay holds a value that does not fit"
    ):
        follower.apply(
            table(
                spark, EVENT_CHANGES, [make_change(1, make_event(1, 1, 40, 40_000, 1))]
            )
        )
    follower.apply(
        table(spark, EVENT_CHANGES, [make_change(2, make_event(1, 1, 40, 44, 1))])
    )
    summary = rows(
        warehouse.read(schemas.COST_SUMMARY),
        "summary_period",
        "total_cost",
        "avg_length_of_stay",
    )
    assert summary == [(day(0), 2, None), (day(31), 1, 4)]


def test_incremental_load_requires_full_refresh_and_unique_lookup_keys(
    spark, warehouse
):
    with pytest.raises(LookupError, match="needs a full refresh"):
        analytics_follower(create_sources(spark), warehouse)
    refresh_all(create_sources(spark), warehouse.start_run(), [MEDICAL_ENCOUNTERS])
    with pytest.raises(LoadRejected, match="physicians: repeated key"):
        analytics_follower(
            create_sources(spark, physicians=[physician(1), physician(1)]), warehouse
        )


def test_newer_changes_take_precedence_after_full_refresh_from_stale_sources(
    spark, warehouse, apply
):
    apply(make_change(5, make_event(1, admit=70, cost=5)))
    stale_sources = create_sources(
        spark, medical_events=[make_event(1, admit=40, cost=4)]
    )
    refresh_all(
        stale_sources, warehouse.start_run(), [MEDICAL_ENCOUNTERS], through_change=2
    )
    apply(make_change(3, make_event(1, admit=0, cost=3)))
    assert rows(warehouse.read(MEDICAL_ENCOUNTERS), "admit_date", "total_cost") == [
        (day(70), 5)
    ]


@pytest.mark.parametrize(
    ("through_change", "second_cost", "journalled"), [(None, 98, []), (5, 7, [7])]
)
def test_full_refresh_prunes_journal_changes_included_in_sources(
    spark, warehouse, apply, through_change, second_cost, journalled
):
    apply(make_change(5, make_event(1, cost=5)), make_change(7, make_event(2, cost=7)))
    sources = create_sources(
        spark, medical_events=[make_event(1, cost=99), make_event(2, cost=98)]
    )
    refresh_all(
        sources,
        warehouse.start_run(),
        [MEDICAL_ENCOUNTERS],
        through_change=through_change,
    )
    assert rows(warehouse.read(MEDICAL_ENCOUNTERS), "event_id", "total_cost") == [
        (1, 99),
        (2, second_cost),
    ]
    assert values(warehouse.read(ANALYTICS_JOURNAL), "change_id") == journalled

    apply(
        make_change(8, make_event(3, cost=8)),
        make_change(3, make_event(1, cost=3)),
        make_change(6, make_event(2, cost=6)),
    )
    assert rows(warehouse.read(MEDICAL_ENCOUNTERS), "event_id", "total_cost") == [
        (1, 99),
        (2, second_cost),
        (3, 8),
    ]


def test_batch_rewrites_only_files_with_stale_rows(spark, warehouse):
    events = {
        key: make_event(key, key // 2, 5 * (key % 2) + 1, 5 * (key % 2) + 2, cost=1)
        for key in range(200)
    }
    sources = create_sources(spark, medical_events=events.values())
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        refresh_all(sources, warehouse.start_run())
    large_tables = (
        MEDICAL_ENCOUNTERS,
        schemas.FIRST_VISITS,
        schemas.READMISSION_ANALYSIS,
    )
    assert all(len(warehouse.read(spec).inputFiles()) >= 10 for spec in large_tables)

    def upsert_and_count_rewritten_files(change_id, event):
        files_before = {
            spec: set(warehouse.read(spec).inputFiles()) for spec in large_tables
        }
        events[event["event_id"]] = event
        analytics_follower(sources, warehouse).apply(
            table(spark, EVENT_CHANGES, [make_change(change_id, event)])
        )
        return [
            len(files_before[spec] - set(warehouse.read(spec).inputFiles()))
            for spec in large_tables
        ]

    assert upsert_and_count_rewritten_files(1, make_event(1000, 7, 20, 21, cost=3)) == [
        0,
        0,
        0,
    ]
    assert upsert_and_count_rewritten_files(2, make_event(100, 50, 0, 3, cost=2)) == [
        1,
        1,
        1,
    ]
    assert_equals_full_refresh(
        warehouse, create_sources(spark, medical_events=events.values())
    )
