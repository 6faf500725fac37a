from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import day, make_event, create_df, physician, rows, table, values
from wardmill.sources.constraints import LoadRejected
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import (
    MEDICAL_EVENTS,
    PATIENTS,
    PHYSICIANS,
    SPECIALTY_COUNTS,
)
from wardmill.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_scope,
    get_shared_root,
)
from wardmill.sources.warehouse import Warehouse


def append(warehouse, spec, new_rows):
    run = warehouse.start_run()
    with run.loading(spec) as load:
        load.append(
            table(warehouse.spark, spec, new_rows)
            if isinstance(new_rows, list)
            else new_rows
        )
    return run


def local_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_append_fills_defaults_for_omitted_columns_and_preserves_explicit_nulls(
    spark, warehouse
):
    run = append(
        warehouse,
        PATIENTS,
        create_df(spark, date_of_birth=["1990-01-12"], patient_id=["1"]),
    )
    append(warehouse, PATIENTS, [{"patient_id": 2, "created_at": None}])
    assert rows(
        warehouse.read(PATIENTS), "patient_id", "date_of_birth", "mrn", "created_at"
    ) == [
        (1, date(1990, 1, 12), None, run.load_time),
        (2, None, None, None),
    ]


@pytest.mark.parametrize(
    ("offered", "complaint"),
    [
        ([physician(2), physician(2)], "physicians: repeated key physician_id"),
        ([physician(1)], "physicians: repeated key physician_id"),
        (
            [physician(2), physician(3, last_name=None)],
            "null in required column last_name",
        ),
        ([physician(2, "é" * 101)], "text too long for column specialty"),
    ],
)
def test_constraint_violation_rejects_entire_append(warehouse, offered, complaint):
    append(warehouse, PHYSICIANS, [physician(1, "é" * 100)])
    with pytest.raises(LoadRejected, match=complaint):
        append(warehouse, PHYSICIANS, offered)

    assert values(warehouse.read(PHYSICIANS), "physician_id") == [1]
    assert warehouse.table(PHYSICIANS).superseded_folders() == []
    failure = warehouse.audit.read().filter("status = 'failed'").first()
    assert (failure.table_name, failure.row_count) == ("physicians", 1)
    assert complaint in failure.error_message


def test_task_failure_during_overwrite_preserves_existing_rows(spark, warehouse):
    append(warehouse, PATIENTS, [{"patient_id": -1}])
    failing_col = when(col("id") == 99, raise_error("disk on fire")).otherwise(
        col("id")
    )
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.start_run().overwrite(
            PATIENTS, spark.range(0, 100, 1, 4).select(failing_col.alias("patient_id"))
        )
    assert values(Warehouse(spark, warehouse.root).read(PATIENTS), "patient_id") == [-1]


def test_reader_snapshot_is_isolated_from_overwrite(spark, warehouse):
    append(warehouse, PATIENTS, [{"patient_id": 1}])
    reader_warehouse = Warehouse(spark, warehouse.root)
    snapshot_df = reader_warehouse.read(PATIENTS)
    warehouse.start_run().overwrite(PATIENTS, create_df(spark, patient_id=[2]))

    assert values(snapshot_df, "patient_id") == [1]
    assert values(reader_warehouse.read(PATIENTS), "patient_id") == [2]
    assert warehouse.table(PATIENTS).superseded_folders() == [
        str(local_files(snapshot_df)[0].parent)
    ]


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.start_run().loading(
        PATIENTS
    ) as stale_load:
        append(Warehouse(spark, warehouse.root), PATIENTS, [{"patient_id": 1}])
        stale_load.append(create_df(spark, patient_id=[2]))
    assert values(warehouse.read(PATIENTS), "patient_id") == [1]


def test_upsert_preserves_unmatched_rows_and_their_load_timestamp(spark, warehouse):
    def upsert_periods(periods, total):
        run = warehouse.start_run()
        with run.loading(SPECIALTY_COUNTS) as load:
            load.upsert(
                create_df(
                    spark,
                    report_period=periods,
                    total_encounters=[total] * len(periods),
                )
            )
        return run.load_time

    first_load_time = upsert_periods([day(0), day(31)], 1)
    second_load_time = upsert_periods([day(31), day(60)], 2)
    stored_df = warehouse.table(SPECIALTY_COUNTS).read()
    assert rows(
        stored_df, "report_period", "total_encounters", "surgery", "load_timestamp"
    ) == [
        (day(0), 1, 0, first_load_time),
        (day(31), 2, 0, second_load_time),
        (day(60), 2, 0, second_load_time),
    ]


def test_events_are_partitioned_by_month_and_sorted_by_patient(warehouse, as_if_large):
    append(
        warehouse,
        MEDICAL_EVENTS,
        [make_event(key, patient_id=key % 7, admit=key % 90) for key in range(270)],
    )
    february_df = warehouse.table(MEDICAL_EVENTS).read_between(
        date(2024, 2, 10), date(2024, 2, 11)
    )
    assert (
        values(february_df, "admit_date")
        == [date(2024, 2, 10)] * 3 + [date(2024, 2, 11)] * 3
    )

    files = sorted(local_files(february_df))
    assert {file.parent.name for file in files} == {"admit_month=2024-02-01"}
    patient_ids = [
        key
        for file in files
        for key in pq.ParquetFile(file).read()["patient_id"].to_pylist()
    ]
    assert patient_ids == sorted(patient_ids)


def test_compaction_merges_files_and_preserves_rows(warehouse):
    for key in range(3):
        append(warehouse, PATIENTS, [{"patient_id": key}])
    rows_before = rows(warehouse.read(PATIENTS))
    warehouse.compact(PATIENTS)
    assert len(warehouse.read(PATIENTS).inputFiles()) == 1
    assert rows(warehouse.read(PATIENTS)) == rows_before


def test_compaction_skips_single_file_partitions_and_large_files(warehouse):
    append(warehouse, MEDICAL_EVENTS, [make_event(1, admit=0), make_event(2, admit=40)])
    append(warehouse, MEDICAL_EVENTS, [make_event(3, admit=41)])
    events_table = warehouse.table(MEDICAL_EVENTS)
    rows_before = rows(events_table.read())
    january_files = events_table.read_partitions([day(0)]).inputFiles()
    assert warehouse.compact(MEDICAL_EVENTS, small_bytes=1) == 0
    assert [warehouse.compact(MEDICAL_EVENTS) for _ in range(2)] == [2, 0]
    assert events_table.read_partitions([day(0)]).inputFiles() == january_files
    assert (
        rows(events_table.read()) == rows_before
        and len(events_table.read().inputFiles()) == 2
    )
    assert warehouse.audit.latest().select("row_count", "counts").collect() == [
        (2, {"merged_files": 2})
    ]


def test_sources_can_be_catalog_tables(spark):
    physicians_df = table(spark, PHYSICIANS, [physician(1)]).withColumn("extra", lit(0))
    physicians_df.select(sorted(physicians_df.columns)).createOrReplaceGlobalTempView(
        "physicians"
    )
    assert rows(Sources.in_catalog(spark, "global_temp").physicians) == rows(
        physicians_df.drop("extra")
    )


def test_scratch_files_use_shared_root_and_are_deleted_on_scope_exit(spark):
    unscoped_files = local_files(materialize(spark.range(3)))
    with scratch_scope():
        scoped_files = local_files(materialize(spark.range(3)))
        assert all(
            file.exists() and file.is_relative_to(urlparse(get_shared_root(spark)).path)
            for file in scoped_files
        )
    assert not any(file.exists() for file in scoped_files)
    assert all(file.exists() for file in unscoped_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_DIR: "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
