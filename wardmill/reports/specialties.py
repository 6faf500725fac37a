"""Specialty reports: dynamic and distinct-patient crosstabs, and physician rosters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    map_from_arrays,
    sort_array,
)
from pyspark.sql.types import MapType

from wardmill.functions.dates import month_of
from wardmill.functions.labels import or_unknown
from wardmill.functions.money import or_zero
from wardmill.functions.text import to_identifier
from wardmill.operators.crosstab import crosstab, dynamic_crosstab
from wardmill.plans.encounters import enrich_events, physician_labels
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import (
    BIGINT,
    LOAD_TIMESTAMP,
    NAMED_SPECIALTIES,
    SPECIALTY_COUNTS,
    TEXT,
)
from wardmill.sources.spec import Field, TableSpec
from wardmill.sources.warehouse import Run, Warehouse

_COUNT_PREFIX = "n_"


def specialty_pivot(
    events: DataFrame, physicians: DataFrame | None = None
) -> DataFrame:
    """Pivot monthly encounter counts into one column per specialty in the data, such as ``n_internal_medicine``.

    Specialty names that differ only in case, spacing or punctuation are normalized to the same column.
    """
    counts = (
        enrich_events(events, physicians=physicians)
        .groupBy(month_of("admit_date").alias("report_period"), "specialty")
        .count()
    )
    normalized = counts.withColumn(
        "name",
        concat(lit(_COUNT_PREFIX), to_identifier("specialty", fallback="unknown")),
    )
    return dynamic_crosstab(normalized, "report_period", "name", weight="count")


def write_specialty_pivot(run: Run, pivot: DataFrame) -> None:
    run.overwrite(_build_pivot_spec(pivot.columns), pivot)


def read_specialty_pivot(warehouse: Warehouse) -> DataFrame:
    """Read the ``specialty_pivot`` table using the schema of its latest load."""
    return warehouse.read(
        _build_pivot_spec(warehouse.table(_build_pivot_spec([])).version().columns)
    )


def _build_pivot_spec(columns: Iterable[str]) -> TableSpec:
    count_fields = (
        Field(name, BIGINT, default=0)
        for name in columns
        if name.startswith(_COUNT_PREFIX)
    )
    period = SPECIALTY_COUNTS.field("report_period")
    return TableSpec(
        "analytics",
        "specialty_pivot",
        (period, *count_fields, LOAD_TIMESTAMP),
        key=(period.name,),
    )


def patient_pivot(events: DataFrame, physicians: DataFrame | None = None) -> DataFrame:
    """Build the fixed-column month-by-specialty crosstab, counting distinct patients rather than encounters."""
    stays = enrich_events(events, physicians=physicians).withColumn(
        "report_period", month_of("admit_date")
    )
    return crosstab(
        stays,
        "report_period",
        "specialty",
        NAMED_SPECIALTIES,
        total="total_patients",
        distinct="patient_id",
    )


def specialty_roster(events: DataFrame, physicians: DataFrame) -> DataFrame:
    """List every physician with their specialty and encounter count.

    Events with a null or unmatched physician are grouped into one extra row with an unknown specialty and a null id.
    """
    volumes = events.groupBy(col("physician_id").alias("treating_id")).count()
    joined = physician_labels(physicians).join(
        volumes, col("physician_id") == col("treating_id"), "full"
    )
    return joined.groupBy(
        or_unknown("specialty").alias("specialty"), "physician_id", "physician_name"
    ).agg(or_zero(F.sum("count")).alias("encounter_count"))


def specialty_distribution(events: DataFrame, physicians: DataFrame) -> DataFrame:
    """Aggregate the roster to one row per specialty, with a sorted array of physician ids.

    The array must fit in a single row, which allows for millions of physicians; beyond that, use ``specialty_roster``.
    """
    return (
        specialty_roster(events, physicians)
        .groupBy("specialty")
        .agg(
            F.sum("encounter_count").alias("encounter_count"),
            count("physician_id").alias("physician_count"),
            sort_array(collect_list("physician_id")).alias("physician_ids"),
        )
    )


def run_specialty_pivot(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write the specialty pivot, then read it back and unpivot it to one row per month and specialty column."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    write_specialty_pivot(
        warehouse.start_run(),
        specialty_pivot(sources.medical_events, sources.physicians),
    )
    stored_pivot = read_specialty_pivot(warehouse)
    count_cols = stored_pivot.columns[1:]
    counts_by_column = map_from_arrays(lit(count_cols), array(*count_cols)).cast(
        MapType(TEXT, BIGINT)
    )
    return stored_pivot.select(
        "report_period",
        explode(counts_by_column).alias("column_name", "encounter_count"),
    )


def run_patient_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count distinct patients by month and specialty."""
    sources = Sources.in_folder(spark, source_dir)
    return patient_pivot(sources.medical_events, sources.physicians)


def run_specialty_roster(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each specialty's physicians and their encounter counts, one row per physician."""
    sources = Sources.in_folder(spark, source_dir)
    return specialty_roster(sources.medical_events, sources.physicians)


def run_specialty_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each specialty's encounter count and physician ids."""
    sources = Sources.in_folder(spark, source_dir)
    return specialty_distribution(sources.medical_events, sources.physicians)
