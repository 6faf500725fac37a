"""Test how many rows each load shuffles when its tables are too large to broadcast."""

from __future__ import annotations

from shutil import copytree

import pytest

from tests.shuffles import moved, collect_shuffles, shuffles_of_writes
from tests.support import (
    make_change,
    day,
    make_event,
    create_df,
    make_staged_line,
    physician,
    rows,
    settings,
    table,
    values,
    write_tables,
)
from wardmill.identity.merges import _reassign_encounters
from wardmill.operators import lookup, sieve, skew
from wardmill.plans.changes import current_events
from wardmill.plans.encounters import encounters
from wardmill.plans.incremental import analytics_follower, run_event_upsert
from wardmill.plans.readmissions import numbered_readmissions, readmissions
from wardmill.plans.refresh import load_first_visits, refreshed
from wardmill.plans.summaries import first_visits
from wardmill.quality.warehouse_audit import audit_warehouse, apply_source_changes
from wardmill.reports.patients import care_episodes
from wardmill.session import HEAVY_KEY_ROWS
from wardmill.sources import schemas
from wardmill.sources.inputs import Sources
from wardmill.sources.warehouse import Warehouse
from wardmill.staging.merge import merge_decisions, run_staged_event_merge

EVENTS, PATIENTS = 2000, 200
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "2",
}


def stay(key, later=0):
    admit = key // PATIENTS * 12 + later
    return make_event(
        key,
        key % PATIENTS,
        admit,
        admit + 2,
        cost=key,
        physician_id=key % 50,
        diagnosis_code=f"A{key % 7}",
    )


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    """Write synthetic source tables with ten stays per patient, one duplicate registration and a few changes."""
    patients = [
        {"patient_id": key, "mrn": str(key or 1), "date_of_birth": day(-99 * key)}
        for key in range(PATIENTS)
    ]
    records = {
        "medical_events": [stay(key) for key in range(EVENTS)],
        "patients": patients,
        "physicians": [physician(key, "Surgery") for key in range(50)],
        "event_changes": [
            make_change(1, stay(5, later=9)),
            make_change(2, stay(906), deleted=True),
            make_change(3, stay(EVENTS + 7)),
        ],
        "physician_changes": [make_change(1, physician(8, "Oncology"))],
        "staged_events": [make_staged_line(5), make_staged_line(EVENTS)],
    }
    return write_tables(tmp_path_factory.mktemp("volume"), records)


@pytest.fixture(scope="module")
def sources(spark, source_dir):
    return Sources.in_folder(spark, source_dir)


@pytest.fixture(scope="module")
def refreshed_root(spark, sources, tmp_path_factory):
    return refreshed(spark, sources, str(tmp_path_factory.mktemp("refreshed"))).root


@pytest.fixture
def loaded(spark, refreshed_root, tmp_path):
    return Warehouse(spark, str(copytree(refreshed_root, tmp_path / "copy")))


@pytest.fixture(autouse=True)
def unbroadcast(spark):
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_lookup_matches_join_and_shuffles_few_rows(spark, how):
    large_df = spark.range(20_000).selectExpr("id", "int(nullif(id % 15000, 9)) AS key")
    lookup_df = spark.range(-9, 27_000, 9).selectExpr(
        "nullif(id, 0) AS key", "-id AS value"
    )
    result_df = lookup.sparse_lookup(large_df, lookup_df, "key", how=how)
    assert rows(result_df) == rows(large_df.join(lookup_df, "key", how))
    assert moved(collect_shuffles(result_df), "id") < 3000


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_BLOCKS", 2)
    keys_df = spark.range(50_000)
    assert keys_df.filter(~sieve.BloomFilter.of(keys_df).may_hold("id")).isEmpty()


def test_audit_shuffles_each_side_once(spark, sources, loaded):
    tables_before = spark.catalog.listTables()
    pair_count = loaded.read(schemas.READMISSION_ANALYSIS).count()
    with shuffles_of_writes() as shuffles:
        audit_df = audit_warehouse(loaded, apply_source_changes(sources))
    shuffles += collect_shuffles(audit_df)
    assert moved(shuffles, "patient_age") == EVENTS
    assert moved(shuffles, "readmit_date") == pair_count
    assert moved(shuffles, "first_visit_date") == PATIENTS
    assert rows(audit_df)[1:4] == [
        ("first_visits", PATIENTS, PATIENTS, 0, 0, 5, False),
        ("medical_encounters", EVENTS, EVENTS, 1, 1, 41, False),
        ("readmission_analysis", pair_count, pair_count - 1, 3, 4, 2, False),
    ]
    assert spark.catalog.listTables() == tables_before


def test_large_id_set_lookup_shuffles_few_unmatched_rows(spark):
    stored_df = spark.range(20_000).selectExpr("id AS event_id", "-id AS value")
    ids_df = spark.range(0, 20_000, 20)
    matched_df = lookup.IdSet(ids_df, 1000).rows_in(stored_df, "event_id")
    assert rows(matched_df, "event_id") == rows(ids_df)
    assert moved(collect_shuffles(matched_df), "value") < 1300


def test_incremental_batch_shuffles_only_affected_visits_and_readmissions(
    sources, loaded, monkeypatch
):
    analytics_follower(sources, loaded, []).apply(sources.event_changes)
    monkeypatch.setattr(lookup, "LISTED_IDS", 0)
    report_builders = {
        schemas.FIRST_VISITS: first_visits,
        schemas.READMISSION_ANALYSIS: readmissions,
    }
    with shuffles_of_writes() as shuffles:
        analytics_follower(sources, loaded, report_builders).catch_up(
            loaded.start_run()
        )
    assert max(shuffle.rows for shuffle in shuffles) <= PATIENTS
    for spec, build_report in report_builders.items():
        expected_df = build_report(loaded.table(schemas.MEDICAL_ENCOUNTERS).read())
        assert rows(loaded.read(spec), *expected_df.columns) == rows(expected_df)


def test_patient_merge_shuffles_only_encounters_of_duplicate_registrations(
    spark, sources, loaded
):
    with shuffles_of_writes() as shuffles:
        _reassign_encounters(
            loaded.start_run(),
            create_df(spark, patient_id=[1], master_patient_id=[0]),
            sources.patients,
        )
    assert moved(shuffles, "total_cost") < EVENTS / 10
    expected_rows = [
        (key, 0 if key % PATIENTS == 1 else key % PATIENTS) for key in range(EVENTS)
    ]
    assert (
        sorted(rows(loaded.read(schemas.MEDICAL_ENCOUNTERS), "event_id", "patient_id"))
        == expected_rows
    )


def test_numbering_readmissions_shuffles_each_stay_once(sources, monkeypatch):
    monkeypatch.setattr(skew, "TASK_BYTES", 200_000)
    with shuffles_of_writes() as shuffles:
        numbered_df = numbered_readmissions(sources.medical_events)
    shuffles += collect_shuffles(numbered_df)
    assert moved(shuffles, "admit_date") == EVENTS
    assert moved(shuffles) == EVENTS + 2 * (EVENTS - PATIENTS)
    assert sorted(values(numbered_df, "readmission_id")) == list(
        range(1, 17 * PATIENTS + 1)
    )


def test_readmission_ids_are_contiguous_across_skewed_and_regular_keys(spark):
    hot_key_events = [
        make_event(-key, -1, key, key + key % 5 - 2) for key in range(1, 60)
    ]
    events_df = table(
        spark,
        schemas.MEDICAL_EVENTS,
        [*hot_key_events, *map(stay, range(0, EVENTS, 20))],
    )
    with settings(spark, {HEAVY_KEY_ROWS: "20"}):
        numbered_df = numbered_readmissions(events_df)
        expected_df = readmissions(events_df)
    assert rows(numbered_df, *expected_df.columns) == rows(expected_df)
    assert sorted(values(numbered_df, "readmission_id")) == list(
        range(1, expected_df.count() + 1)
    )


def test_staged_event_merge_avoids_shuffling_untouched_events(
    spark, sources, source_dir
):
    merged_df = run_staged_event_merge(spark, source_dir)
    assert moved(collect_shuffles(merged_df)) < EVENTS / 10
    assert rows(merged_df.groupBy("merge_action").count()) == [
        ("ignored", 1),
        ("inserted", 1),
        ("untouched", EVENTS - 1),
    ]
    incoming_df = table(spark, schemas.MEDICAL_EVENTS, [stay(5), stay(EVENTS)])
    assert (
        moved(collect_shuffles(merge_decisions(sources.medical_events, incoming_df)))
        < EVENTS / 10
    )


def test_incremental_batch_copies_unchanged_encounters_without_shuffle(sources, loaded):
    with shuffles_of_writes() as shuffles:
        analytics_follower(sources, loaded, []).apply(sources.event_changes)
    assert moved(shuffles, "total_cost") < EVENTS / 10
    expected_df = encounters(
        current_events(sources.medical_events, sources.event_changes),
        **sources.lookups(),
    )
    assert rows(loaded.read(schemas.MEDICAL_ENCOUNTERS)) == rows(expected_df)


@pytest.mark.parametrize("registered", [PATIENTS - 9, 100_000])
def test_fact_table_shuffles_once_without_dimension_attributes(
    spark, sources, registered, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_BYTES", 4000)
    patients_df = spark.range(registered).selectExpr(
        "id AS patient_id", "DATE'2000-01-01' - int(id) AS date_of_birth"
    )
    # Assign half of the events to one patient so that this hot key spans several range partitions.
    events_df = sources.medical_events.replace(list(range(50, 150)), 99, "patient_id")
    skewed_sources = sources.replacing(patients=patients_df, medical_events=events_df)
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}
    ), shuffles_of_writes() as shuffles:
        warehouse = refreshed(spark, skewed_sources, None, [])
    (shuffle,) = (shuffle for shuffle in shuffles if "total_cost" in shuffle.columns)
    assert shuffle.partitions > 2 and not shuffle.columns & {
        "physician_name",
        "admission_type",
        "age_group",
    }
    assert rows(warehouse.read(schemas.MEDICAL_ENCOUNTERS)) == rows(
        encounters(events_df, **skewed_sources.lookups())
    )


def test_first_visits_shuffles_attributes_only_for_earliest_visit_dates(loaded):
    fact_df = loaded.read(schemas.MEDICAL_ENCOUNTERS)
    with shuffles_of_writes() as shuffles, loaded.start_run().loading(
        schemas.FIRST_VISITS
    ) as load:
        load_first_visits(load, fact_df)
    assert (
        sum(shuffle.rows for shuffle in shuffles if len(shuffle.columns) > 2)
        < 1.1 * PATIENTS
    )
    assert rows(loaded.read(schemas.FIRST_VISITS)) == rows(first_visits(fact_df))


def test_care_episodes_shuffles_once_and_scales_partitions_with_input_size(
    sources, monkeypatch
):
    monkeypatch.setattr(
        skew, "TASK_BYTES", skew.input_bytes(sources.medical_events) // 40
    )
    (shuffle,) = collect_shuffles(care_episodes(sources.medical_events))
    assert shuffle.rows == EVENTS and shuffle.partitions >= 40


def test_upsert_shuffles_only_changed_events_to_join_latest_change(spark, source_dir):
    upserted_df = run_event_upsert(spark, source_dir)
    assert moved(collect_shuffles(upserted_df)) < EVENTS / 10
    last_change_ids = dict(rows(upserted_df, "event_id", "last_change_id"))
    assert last_change_ids == dict.fromkeys(set(range(EVENTS)) - {906}) | {
        5: 1,
        EVENTS + 7: 3,
    }
