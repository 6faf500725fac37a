"""The encounter fact table: every event enriched with the dimension attributes that reports group by."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from wardmill.functions.dates import length_of_stay, years_between
from wardmill.functions.labels import (
    NOT_DISCHARGED,
    UNASSIGNED,
    age_group,
    full_name,
    or_unknown,
)
from wardmill.operators.lookup import lookup
from wardmill.operators.ordered import (
    repartition_by_range_like,
    range_partitioned_lookup,
)
from wardmill.operators.skew import fits_in_memory
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import MEDICAL_ENCOUNTERS

ENCOUNTER_COLUMNS = MEDICAL_ENCOUNTERS.public_columns


def encounters(
    events: DataFrame,
    physicians: DataFrame,
    patients: DataFrame,
    admission_types: DataFrame,
    discharge_types: DataFrame,
) -> DataFrame:
    """Return one enriched row per event. Events with no lookup match are kept so that their cost is still counted."""
    return enrich_events(
        events,
        physicians=physicians,
        patients=patients,
        admission_types=admission_types,
        discharge_types=discharge_types,
    ).select(ENCOUNTER_COLUMNS)


def enrich_events(
    events: DataFrame,
    *,
    physicians: DataFrame | None = None,
    patients: DataFrame | None = None,
    admission_types: DataFrame | None = None,
    discharge_types: DataFrame | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``length_of_stay`` and attributes from the given lookups, so that a report runs only the joins it needs.

    physicians adds ``physician_name`` and ``specialty``; patients adds ``patient_age`` and ``age_group``;
    admission_types adds ``admission_type`` and ``is_emergency``; discharge_types adds ``discharge_type``. Inactive
    lookup rows still match. Pass the source events as ``keys_like`` if ``events`` is derived.
    """
    source_df = events if keys_like is None else keys_like
    df = events

    # Run the lookups that may need a shuffle first, while the rows are still narrow.
    if patients is not None:
        birth_dates_df = patients.select("patient_id", "date_of_birth")
        df = lookup(df, birth_dates_df, "patient_id", keys_like=source_df)
        df = df.withColumns(age_labels()).drop("date_of_birth")
    if physicians is not None:
        df = lookup(
            df, physician_labels(physicians), "physician_id", keys_like=source_df
        )
        df = with_physician_defaults(df)
    if admission_types is not None:
        df = lookup(
            df,
            _admission_labels(admission_types),
            "admission_type_id",
            keys_like=source_df,
        )
        df = df.withColumn("admission_type", or_unknown("admission_type")).fillna(
            {"is_emergency": False}
        )
    if discharge_types is not None:
        df = lookup(
            df,
            _discharge_labels(discharge_types),
            "discharge_type_id",
            keys_like=source_df,
        )
        df = df.fillna({"discharge_type": NOT_DISCHARGED})
    return df.withColumn("length_of_stay", length_of_stay())


def build_partitioned_encounters(
    events: DataFrame, lookups: Mapping[str, DataFrame], keys_like: DataFrame
) -> DataFrame:
    """Return enriched events, partitioned so that tasks hold disjoint patient ranges within each month.

    If the birth dates can be broadcast, range-partition by month first, which produces the fewest files. Otherwise
    range-partition by patient, so that a single shuffle both partitions the events and joins the birth dates.
    """
    birth_dates_df = lookups["patients"].select("patient_id", "date_of_birth")
    partitioning = MEDICAL_ENCOUNTERS.partitioning

    def partition_by_month(df: DataFrame) -> DataFrame:
        df, reference_df = (
            input_df.withColumn(partitioning.name, partitioning.expression())
            for input_df in (df, keys_like)
        )
        partitioned_df = repartition_by_range_like(
            df, reference_df, [partitioning.name, *MEDICAL_ENCOUNTERS.cluster_by]
        )
        return enrich_events(
            partitioned_df.drop(partitioning.name), patients=birth_dates_df
        )

    def partition_by_patient(df: DataFrame) -> DataFrame:
        joined_df = range_partitioned_lookup(
            df, birth_dates_df, keys_like, *MEDICAL_ENCOUNTERS.cluster_by
        )
        return joined_df.withColumns(age_labels()).drop("date_of_birth")

    return enrich_around_shuffle(
        partition_by_month if fits_in_memory(birth_dates_df) else partition_by_patient,
        events,
        lookups,
        keys_like,
    )


def enrich_around_shuffle(
    shuffle: Callable[[DataFrame], DataFrame],
    events: DataFrame,
    lookups: Mapping[str, DataFrame],
    keys_like: DataFrame,
) -> DataFrame:
    """Return enriched events partitioned by ``shuffle``, which must also add the patient age columns.

    Lookup attributes nearly double the row size, so all broadcastable lookups are joined after the shuffle.
    """
    projections = {
        "physicians": physician_labels,
        "admission_types": _admission_labels,
        "discharge_types": _discharge_labels,
    }
    post_shuffle = {
        name: lookups[name]
        for name, project in projections.items()
        if fits_in_memory(project(lookups[name]))
    }
    pre_shuffle = {
        name: lookups[name] for name in projections if name not in post_shuffle
    }
    return enrich_events(
        shuffle(enrich_events(events, **pre_shuffle, keys_like=keys_like)),
        **post_shuffle,
    )


def _admission_labels(types: DataFrame) -> DataFrame:
    return types.select(
        "admission_type_id",
        col("admission_type_desc").alias("admission_type"),
        "is_emergency",
    )


def _discharge_labels(types: DataFrame) -> DataFrame:
    return types.select(
        "discharge_type_id", col("discharge_type_desc").alias("discharge_type")
    )


def age_labels() -> dict[str, Column]:
    """Return expressions for the patient's age and age group at admission, derived from ``date_of_birth``."""
    age = years_between("date_of_birth", "admit_date")
    return {"patient_age": age, "age_group": age_group(age)}


def physician_labels(physicians: DataFrame) -> DataFrame:
    """Select the physician attributes included in an encounter."""
    return physicians.select(
        "physician_id",
        full_name("first_name", "last_name").alias("physician_name"),
        or_unknown("specialty").alias("specialty"),
    )


def with_physician_defaults(df: DataFrame) -> DataFrame:
    """Fill in the default name and specialty for rows with no match in ``physician_labels``."""
    return df.withColumns(
        {
            "physician_name": coalesce("physician_name", lit(UNASSIGNED)),
            "specialty": or_unknown("specialty"),
        }
    )


def run_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the enriched encounters without writing them."""
    sources = Sources.in_folder(spark, source_dir)
    return encounters(sources.medical_events, **sources.lookups())
