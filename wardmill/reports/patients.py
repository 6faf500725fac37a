"""Reports with one row per patient, visit or episode.

Windows over a skewed patient id either run on daily aggregates or use ``with_running_aggregates``. This bounds the
window cost by the number of calendar days, even for a placeholder id that accounts for a large share of all events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from wardmill.functions.dates import days_between, nights
from wardmill.functions.money import as_total, cost_total, or_zero
from wardmill.operators.ordered import with_running_aggregates
from wardmill.operators.skew import find_heavy_keys, task_count
from wardmill.operators.temporal import daily_window, with_day_number
from wardmill.plans.encounters import enrich_events
from wardmill.plans.readmissions import is_readmitted, with_next_admission
from wardmill.sources.inputs import Sources

FREQUENT_VISITS = 4
FREQUENT_WINDOW_DAYS = 365


def visit_sequence(events: DataFrame) -> DataFrame:
    """Number each patient's visits by admission date and event id, adding the previous visit and running cost."""
    visits = with_running_aggregates(
        events.select(
            "event_id", "patient_id", "admit_date", "discharge_date", "total_cost"
        ),
        ["patient_id"],
        ["admit_date", "event_id"],
        sums={"visit_rank": lit(1), "running_cost": col("total_cost")},
        previous={"previous": struct("event_id", "discharge_date")},
    )
    return visits.select(
        "event_id",
        "patient_id",
        "admit_date",
        "visit_rank",
        col("previous.event_id").alias("previous_event_id"),
        days_between("previous.discharge_date", "admit_date").alias(
            "days_since_previous_discharge"
        ),
        as_total("running_cost").alias("running_cost"),
    )


def utilization_summary(
    events: DataFrame, patients: DataFrame, admission_types: DataFrame
) -> DataFrame:
    """Summarize visits, nights, cost, readmissions and latest diagnosis per patient who is registered or has events."""
    stays = enrich_events(
        with_next_admission(events), admission_types=admission_types, keys_like=events
    )
    metrics = {
        "encounter_count": count("*"),
        "emergency_count": count_if("is_emergency"),
        "open_stays": count_if(isnull("discharge_date")),
        "total_nights": F.sum(nights()),
        "total_cost": cost_total(),
        "readmitted_count": count_if(is_readmitted()),
    }
    utilization = stays.groupBy("patient_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()],
        F.max(struct("admit_date", "event_id", "diagnosis_code")).alias("latest"),
    )
    registered_patients = patients.select(
        "patient_id", lit(True).alias("is_registered")
    )
    return registered_patients.join(utilization, "patient_id", "full").select(
        "patient_id",
        isnotnull("is_registered").alias("is_registered"),
        *[or_zero(name).alias(name) for name in metrics],
        col("latest.admit_date").alias("last_visit_date"),
        col("latest.diagnosis_code").alias("last_diagnosis"),
    )


def frequent_emergency_patients(
    events: DataFrame,
    admission_types: DataFrame | None = None,
    min_visits: int = FREQUENT_VISITS,
    window_days: int = FREQUENT_WINDOW_DAYS,
) -> DataFrame:
    """Return patients with at least ``min_visits`` emergency admissions in any rolling ``window_days`` window."""
    emergencies = enrich_events(events, admission_types=admission_types).filter(
        "is_emergency"
    )
    daily_visits = emergencies.groupBy("patient_id", "admit_date").agg(
        count("*").alias("visits")
    )
    rolling_window = daily_window("patient_id").rangeBetween(1 - window_days, 0)
    meets_threshold = col("recent_visits") >= min_visits
    return (
        with_day_number(daily_visits, "admit_date")
        .withColumn("recent_visits", F.sum("visits").over(rolling_window))
        .groupBy("patient_id")
        .agg(
            F.min(when(meets_threshold, col("admit_date"))).alias(
                "first_qualifying_date"
            ),
            F.max("recent_visits").alias("peak_visits"),
            F.sum("visits").alias("emergency_visits"),
        )
        .filter(col("peak_visits") >= min_visits)
    )


def care_episodes(events: DataFrame) -> DataFrame:
    """Merge each patient's stays that share a day into episodes, so a transfer counts as one hospitalization.

    A stay whose discharge date is null or precedes its admission covers only the admission day.
    """
    stays = events.select(
        "patient_id",
        "admit_date",
        greatest("admit_date", "discharge_date").alias("covered_until"),
        lit(1).alias("encounters"),
        col("event_id").alias("first_event_id"),
        "total_cost",
        isnull("discharge_date").alias("has_open_stay"),
    )
    # Most patients have at most one stay per day, so only skewed keys benefit from daily pre-aggregation.
    if heavy_keys := find_heavy_keys(events, ["patient_id"]):
        is_heavy = heavy_keys.contain(["patient_id"])
        daily_stays = (
            stays.filter(is_heavy)
            .groupBy("patient_id", "admit_date")
            .agg(
                F.max("covered_until"),
                count("*"),
                F.min("first_event_id"),
                F.sum("total_cost"),
                bool_or("has_open_stay"),
            )
        )
        stays = stays.filter(~is_heavy).union(daily_stays)
    patient_window = Window.partitionBy("patient_id").orderBy("admit_date")
    prior_max_end = F.max("covered_until").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps_prior = coalesce(col("admit_date") <= prior_max_end, lit(False))
    daily_min_id = F.min("first_event_id").over(
        patient_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        stays.repartition(task_count(events), "patient_id")
        .withColumns(
            {
                "starts_episode": when(~overlaps_prior, col("admit_date")),
                "first_event_id": daily_min_id,
            }
        )
        .withColumn("episode_start", F.max("starts_episode").over(patient_window))
        .groupBy("patient_id", "episode_start")
        .agg(
            F.max("covered_until").alias("episode_end"),
            F.sum("encounters").alias("encounter_count"),
            min_by("first_event_id", "admit_date").alias("first_event_id"),
            cost_total().alias("total_cost"),
            bool_or("has_open_stay").alias("has_open_stay"),
        )
    )


def run_visit_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number each patient's visits chronologically and link each to the previous visit."""
    return visit_sequence(Sources.in_folder(spark, source_dir).medical_events)


def run_utilization_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize hospital utilization with one row per patient."""
    sources = Sources.in_folder(spark, source_dir)
    return utilization_summary(
        sources.medical_events, sources.patients, sources.admission_types
    )


def run_frequent_emergency_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find patients with four or more emergency admissions within a year, for care management."""
    sources = Sources.in_folder(spark, source_dir)
    return frequent_emergency_patients(sources.medical_events, sources.admission_types)


def run_care_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge overlapping and same-day consecutive stays into episodes."""
    return care_episodes(Sources.in_folder(spark, source_dir).medical_events)
