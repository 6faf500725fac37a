from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support import (
    create_arrow_table,
    make_change,
    make_event,
    rows,
    write_tables,
)
from wardmill.cli import main
from wardmill.sources.schemas import EVENT_CHANGES


def test_daily_load_workflow_end_to_end(spark, tmp_path, capsys):
    records = {
        "medical_events": [make_event(1, cost=5)],
        "event_changes": [make_change(1, make_event(2, cost=7))],
    }
    source_dir = write_tables(tmp_path / "in", records)
    target_args = ["--target", str(tmp_path / "warehouse")]
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    pq.write_table(
        create_arrow_table(EVENT_CHANGES, [make_change(2, make_event(1, cost=30))]),
        inbox / "changes.parquet",
    )

    assert main(["load-sources", "--source", source_dir, *target_args]) == 0
    assert main(["refresh", *target_args, "--run-id", "monday"]) == 0
    assert (
        main(
            [
                "apply-changes",
                *target_args,
                "--changes",
                f"{source_dir}/event_changes.parquet",
            ]
        )
        == 0
    )
    assert "inserted -> 1" in capsys.readouterr().out
    assert main(["compact", *target_args]) == 0
    assert "merged_files -> 2" in capsys.readouterr().out
    assert main(["stream-changes", *target_args, "--inbox", str(inbox)]) == 0
    assert "updated -> 1" in capsys.readouterr().out
    assert main(["sql", *target_args, "SELECT sum(total_cost) FROM cost_summary"]) == 0
    assert "37.00" in capsys.readouterr().out

    assert (
        main(["refresh", *target_args, "--run-id", "tuesday", "--total-digits", "22"])
        == 0
    )
    assert (
        main(
            [
                "apply-lookup-changes",
                *target_args,
                "--patients",
                f"{source_dir}/patient_feed.parquet",
            ]
        )
        == 0
    )
    assert (
        main(["merge-patients", *target_args])
        == main(["publish-reports", *target_args])
        == 0
    )
    assert main(["audit", *target_args, "--output", str(tmp_path / "audit")]) == 0
    assert rows(spark.read.parquet(str(tmp_path / "audit")))[2] == (
        "medical_encounters",
        2,
        1,
        0,
        1,
        1,
        False,
    )
    capsys.readouterr()
    assert (
        main(["sql", *target_args, "SELECT sum(total_cost) FROM cohort_activity"]) == 0
    )
    assert "37.00" in capsys.readouterr().out

    assert main(["load-sources", "--source", source_dir, *target_args]) == 1
    assert (
        "Load rejected. medical_events: repeated key event_id"
        in capsys.readouterr().err
    )


def test_job_command_writes_output(spark, tmp_path):
    source_dir = write_tables(
        tmp_path / "in", {"medical_events": [make_event(1), make_event(2)]}
    )
    output_dir = str(tmp_path / "out")
    assert (
        main(["job", "double_entries", "--source", source_dir, "--output", output_dir])
        == 0
    )
    assert rows(spark.read.parquet(output_dir), "event_id", "original_event_id") == [
        (2, 1)
    ]


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert "daily_census" in capsys.readouterr().out
