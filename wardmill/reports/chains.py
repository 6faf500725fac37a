"""Chains of consecutive readmissions, for identifying repeatedly readmitted patients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    collect_set,
    concat,
    get,
    inline,
    sort_array,
    struct,
)

from wardmill.functions.dates import is_discharged_before_admission
from wardmill.functions.money import MONEY_TOTAL, as_total, or_zero
from wardmill.operators.lookup import lookup
from wardmill.plans.readmissions import is_readmitted, with_next_admission
from wardmill.sources.inputs import Sources
from wardmill.sources.scratch import materialize

_CHAIN_SUMMARIES_TYPE = (
    "array<struct<discharge_date: date, final_event_id: bigint, readmissions_ahead: int, "
    f"cost_ahead: {MONEY_TOTAL.simpleString()}>>"
)


def readmission_chains(events: DataFrame) -> DataFrame:
    """For each stay followed by a readmission, return its chain's final stay and remaining readmissions and cost.

    A patient's stays with the same discharge date share the same next admission, so chains are traversed by
    date rather than by stay. Dates per patient are bounded by the calendar regardless of event volume, and
    links only point forward in time, so a single reverse pass resolves chains of any length.
    """
    next_stay = struct("event_id", "discharge_date", "total_cost")
    linked_stays = materialize(
        with_next_admission(
            events.filter(~is_discharged_before_admission()), next_stay=next_stay
        )
        .filter(is_readmitted())
        .select("event_id", "patient_id", "discharge_date", "next_stay")
    )
    discharges_by_patient = linked_stays.groupBy("patient_id").agg(
        sort_array(collect_set(struct("discharge_date", "next_stay")), asc=False).alias(
            "latest_first"
        )
    )
    summary_array = aggregate(
        "latest_first", array().cast(_CHAIN_SUMMARIES_TYPE), _append_chain_summary
    )
    chain_summaries = discharges_by_patient.select("patient_id", inline(summary_array))
    return lookup(
        linked_stays, chain_summaries, ["patient_id", "discharge_date"]
    ).select(
        "event_id", "patient_id", "final_event_id", "readmissions_ahead", "cost_ahead"
    )


def _append_chain_summary(later_days: Column, day: Column) -> Column:
    """Prepend the chain summary for ``day``: its next stay plus the summary for that stay's discharge date, if any."""
    next_stay = day["next_stay"]
    position = array_position(later_days["discharge_date"], next_stay["discharge_date"])
    next_summary = get(later_days, position.cast("int") - 1)
    summary = struct(
        day["discharge_date"].alias("discharge_date"),
        coalesce(next_summary["final_event_id"], next_stay["event_id"]).alias(
            "final_event_id"
        ),
        (or_zero(next_summary["readmissions_ahead"]) + 1).alias("readmissions_ahead"),
        as_total(
            or_zero(next_summary["cost_ahead"]) + or_zero(next_stay["total_cost"])
        ).alias("cost_ahead"),
    )
    return concat(array(summary), later_days)


def run_readmission_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the final stay of each readmission chain and the remaining cost after each of its stays."""
    return readmission_chains(Sources.in_folder(spark, source_dir).medical_events)
