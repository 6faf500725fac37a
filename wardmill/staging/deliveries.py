"""All-or-nothing delivery validation: a delivery is rejected if any of its lines violates a table constraint."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull, lit, when

from wardmill.functions.columns import any_of, names_where
from wardmill.operators.lookup import lookup
from wardmill.session import run_concurrently
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import BIGINT, LOAD_TIMESTAMP, STAGED_EVENTS, TEXT
from wardmill.sources.spec import Field, TableSpec
from wardmill.sources.warehouse import Run, Warehouse
from wardmill.staging.cleansing import REASON, UNUSABLE_LINES
from wardmill.staging.lines import TYPED_COLUMNS, misfits, missing_required

ACCEPTED = "accepted"
REJECTED = "rejected"

DELIVERY_VERDICTS = TableSpec(
    "staging",
    "delivery_verdicts",
    (
        STAGED_EVENTS.field("delivery_id"),
        Field("line_count", BIGINT),
        Field("bad_lines", BIGINT),
        Field("first_bad_line_id", BIGINT),
        Field("status", TEXT),
        REASON,
        LOAD_TIMESTAMP,
    ),
    key=("delivery_id",),
)
ACCEPTED_LINES = replace(
    STAGED_EVENTS, layer="staging", name="accepted_lines", key=("line_id",)
)
REJECTED_LINES = replace(UNUSABLE_LINES, name="rejected_lines")


def delivery_verdicts(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per delivery with its total and bad line counts, ``status`` and all violations in ``reason``.

    A line is bad if it lacks a required value, has a type or length violation, or has an ``event_id`` that
    exists in ``events`` or is duplicated within its delivery. Deliveries are validated independently.
    """
    row_violations = {
        f"missing_{name}": is_missing for name, is_missing in missing_required().items()
    }
    row_violations |= {f"invalid_{name}": misfits(name) for name in TYPED_COLUMNS}
    has_row_violation = any_of(col(name) for name in row_violations)
    event_stats = (
        lines.withColumns(row_violations)
        .groupBy("delivery_id", "event_id")
        .agg(
            count("*").alias("lines"),
            F.min("line_id").alias("first_line"),
            count_if(has_row_violation).alias("faulty_lines"),
            F.min(when(has_row_violation, col("line_id"))).alias("first_faulty_line"),
            *[bool_or(name).alias(name) for name in row_violations],
        )
    )
    matched_events = events.join(
        lines.select("event_id").distinct(), "event_id", "left_semi"
    )
    existing_keys = matched_events.select("event_id", lit(True).alias("is_stored"))
    flagged_events = lookup(
        event_stats, existing_keys, "event_id", spread_by="delivery_id", keys_like=lines
    )

    key_violations = {
        "event_id_already_stored": isnotnull("is_stored"),
        "event_id_repeated": isnotnull("event_id") & (col("lines") > 1),
    }
    has_key_violation = any_of(key_violations.values())
    bad_line_count = F.sum(
        when(has_key_violation, col("lines")).otherwise(col("faulty_lines"))
    )
    first_bad_line = F.min(
        when(has_key_violation, col("first_line")).otherwise(col("first_faulty_line"))
    )
    violations = {name: col(name) for name in row_violations} | key_violations
    return flagged_events.groupBy("delivery_id").agg(
        F.sum("lines").alias("line_count"),
        bad_line_count.alias("bad_lines"),
        first_bad_line.alias("first_bad_line_id"),
        when(bad_line_count == 0, ACCEPTED).otherwise(REJECTED).alias("status"),
        names_where(
            {name: bool_or(condition) for name, condition in violations.items()}
        ).alias(REASON.name),
    )


def validate_deliveries(run: Run, lines: DataFrame, events: DataFrame) -> None:
    """Store each delivery's validation result, and append its lines to the accepted or rejected table."""
    run.overwrite(DELIVERY_VERDICTS, delivery_verdicts(lines, events))
    verdicts = run.warehouse.read(DELIVERY_VERDICTS)

    def route_lines(status: str, destination: TableSpec) -> None:
        deliveries = verdicts.filter(col("status") == status).select(
            "delivery_id", REASON.name
        )
        routed_lines = lookup(
            lines, deliveries, "delivery_id", how="inner", spread_by="line_id"
        )
        run.append_unseen(destination, routed_lines)

    run_concurrently(
        run.warehouse.spark,
        [
            lambda: route_lines(ACCEPTED, ACCEPTED_LINES),
            lambda: route_lines(REJECTED, REJECTED_LINES),
        ],
    )


def run_delivery_validation(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Accept or reject each staged delivery, and return the validation results."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    validate_deliveries(
        warehouse.start_run(), sources.staged_events, sources.medical_events
    )
    return warehouse.read(DELIVERY_VERDICTS).drop(REASON.name)
