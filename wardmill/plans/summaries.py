"""The three summaries of the encounter table: monthly costs, first visits and the specialty crosstab."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit
from pyspark.sql.types import DataType

from wardmill.functions.columns import checked_cast
from wardmill.functions.dates import month_of
from wardmill.functions.money import exact_mean, mean_cost
from wardmill.operators.crosstab import crosstab
from wardmill.operators.groups import first_per_key
from wardmill.operators.sieve import BloomFilter
from wardmill.operators.skew import fits_in_memory
from wardmill.plans.encounters import enrich_events
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import COST_SUMMARY, NAMED_SPECIALTIES, TEXT
from wardmill.sources.scratch import materialize

_TOTAL_TYPE = COST_SUMMARY.field("total_cost").type
_MEAN_STAY_TYPE = COST_SUMMARY.field("avg_length_of_stay").type

# Maps encounter column names to first_visits column names.
_FIRST_VISIT_COLUMNS = {
    "admit_date": "first_visit_date",
    "physician_id": "first_physician_id",
    "physician_name": "first_physician",
    "specialty": "first_specialty",
    "admission_type": "first_admission_type",
    "diagnosis_code": "first_diagnosis",
}


def cost_summary(
    encounters: DataFrame, total_type: DataType = _TOTAL_TYPE
) -> DataFrame:
    """Aggregate cost and length of stay by admission month, admission type and specialty, skipping null costs.

    Open stays with a cost are counted but excluded from the average length of stay. A result that overflows
    its column type fails the job; pass a wider ``total_type`` if a group's total may reach a trillion.
    """
    return (
        encounters.filter(isnotnull("total_cost"))
        .groupBy(
            month_of("admit_date").alias("summary_period"),
            "admission_type",
            "specialty",
        )
        .agg(
            count("*").alias("encounter_count"),
            checked_cast(F.sum("total_cost"), total_type, "total_cost"),
            mean_cost().alias("avg_cost"),
            F.min("total_cost").alias("min_cost"),
            F.max("total_cost").alias("max_cost"),
            checked_cast(
                exact_mean("length_of_stay", 1), _MEAN_STAY_TYPE, "avg_length_of_stay"
            ),
        )
    )


def first_visits(encounters: DataFrame) -> DataFrame:
    """Return each patient's earliest encounter, breaking ties by lowest ``event_id``.

    The fact table has no diagnoses, so ``first_diagnosis`` is null. Use ``diagnosed_first_visits`` to populate it.
    """
    earliest_stays = _select_earliest_stays(
        encounters, "physician_name", "specialty", "admission_type"
    )
    return _as_first_visits(
        earliest_stays.withColumn("diagnosis_code", lit(None).cast(TEXT))
    )


def first_day_candidates(encounters: DataFrame) -> DataFrame:
    """Prefilter stored encounters to a superset of those on each patient's first admission date.

    The ``first_visits`` result is unchanged. Only patient IDs and dates are shuffled, which avoids
    shuffling the dimension attributes of all later encounters.
    """
    if fits_in_memory(encounters):
        return encounters
    first_dates = materialize(
        encounters.groupBy("patient_id").agg(F.min("admit_date").alias("admit_date"))
    )
    return encounters.filter(BloomFilter.of(first_dates).may_hold(*first_dates.columns))


def diagnosed_first_visits(
    events: DataFrame, physicians: DataFrame, admission_types: DataFrame
) -> DataFrame:
    """Compute first visits with diagnoses directly from the events, enriching only the selected rows."""
    earliest_stays = _select_earliest_stays(
        events, "discharge_date", "admission_type_id", "diagnosis_code"
    )
    return _as_first_visits(
        enrich_events(
            earliest_stays,
            physicians=physicians,
            admission_types=admission_types,
            keys_like=events,
        )
    )


def _select_earliest_stays(stays: DataFrame, *extra_columns: str) -> DataFrame:
    candidates = stays.select(
        "patient_id", "event_id", "admit_date", "physician_id", *extra_columns
    )
    return first_per_key(candidates, "patient_id", ["admit_date", "event_id"])


def _as_first_visits(stays: DataFrame) -> DataFrame:
    return stays.select(
        "patient_id",
        *[col(old).alias(new) for old, new in _FIRST_VISIT_COLUMNS.items()],
    )


def specialty_counts(encounters: DataFrame) -> DataFrame:
    """Pivot encounter counts by admission month: one column per named specialty, one for all others, and a total."""
    with_month = encounters.withColumn("report_period", month_of("admit_date"))
    return crosstab(
        with_month,
        "report_period",
        "specialty",
        NAMED_SPECIALTIES,
        total="total_encounters",
    )


def with_summary_labels(events: DataFrame, sources: Sources) -> DataFrame:
    """Enrich events with only the attributes these summaries need, for jobs that do not store a fact table."""
    return enrich_events(
        events, physicians=sources.physicians, admission_types=sources.admission_types
    )


def run_cost_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the monthly cost summary without storing it."""
    sources = Sources.in_folder(spark, source_dir)
    return cost_summary(with_summary_labels(sources.medical_events, sources))


def run_first_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each patient's first visit and its diagnosis without storing the result."""
    sources = Sources.in_folder(spark, source_dir)
    return diagnosed_first_visits(
        sources.medical_events, sources.physicians, sources.admission_types
    )


def run_specialty_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the month-by-specialty crosstab without storing it."""
    sources = Sources.in_folder(spark, source_dir)
    return specialty_counts(
        enrich_events(sources.medical_events, physicians=sources.physicians)
    )
