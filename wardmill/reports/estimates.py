"""Dashboard metrics computed from sketches whose size is bounded regardless of data volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    create_map,
    date_format,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    posexplode,
    struct,
    year,
)
from pyspark.sql.types import BinaryType

from wardmill.functions.dates import month_of
from wardmill.functions.money import MONEY, from_units, to_cents
from wardmill.operators.lookup import hint_build_side
from wardmill.plans.encounters import enrich_events
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import BIGINT, DATE, LOAD_TIMESTAMP, TEXT
from wardmill.sources.scratch import materialize
from wardmill.sources.spec import Field, TableSpec
from wardmill.sources.warehouse import Warehouse

# A HyperLogLog sketch of 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

PERCENTILES = (50, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# An id is a heavy hitter if it appears in at least 1 / HEAVY_ID_ONE_IN of all events.
HEAVY_ID_ONE_IN = 10_000
_COUNTERS_PER_HEAVY_ID = 10

PATIENT_SKETCHES = TableSpec(
    "analytics",
    "patient_sketches",
    (
        Field("specialty", TEXT, required=True),
        Field("admit_month", DATE, required=True),
        Field("encounter_count", BIGINT),
        Field("patients", BinaryType()),
        LOAD_TIMESTAMP,
    ),
    key=("specialty", "admit_month"),
)


def patient_sketches(events: DataFrame, physicians: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of patient ids for each specialty and month."""
    return (
        enrich_events(events, physicians=physicians)
        .groupBy("specialty", month_of("admit_date").alias("admit_month"))
        .agg(
            count("*").alias("encounter_count"),
            hll_sketch_agg("patient_id", SKETCH_BITS).alias("patients"),
        )
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per specialty by month, by year and overall, without rescanning the events."""
    period_labels = create_map(
        *(lit("month"), date_format("admit_month", "yyyy-MM")),
        *(lit("year"), date_format("admit_month", "yyyy")),
        *(lit("all"), lit("all")),
    )
    return (
        sketches.select("*", explode(period_labels).alias("grain", "period_label"))
        .groupBy("specialty", "grain", "period_label")
        .agg(
            F.sum("encounter_count").alias("encounter_count"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("patient_estimate"),
        )
    )


def cost_and_stay_quantiles(
    events: DataFrame,
    physicians: DataFrame | None = None,
    percent_points: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate quantiles of cost and length of stay per specialty and year; each is an observed value."""
    probabilities = [percentile / 100 for percentile in percent_points]
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("value_count"),
            percentile_approx(
                to_cents(measure), probabilities, QUANTILE_ACCURACY
            ).alias("hundredths"),
        )
        for measure in ("total_cost", "length_of_stay")
    ]
    return (
        enrich_events(events, physicians=physicians)
        .groupBy("specialty", year("admit_date").alias("admit_year"))
        .agg(array(*summaries).alias("summaries"))
        .select("specialty", "admit_year", inline("summaries"))
        .select("*", posexplode("hundredths").alias("index", "quantile"))
        .select(
            "specialty",
            "admit_year",
            "measure",
            get(lit(list(percent_points)), "index").alias("percent_point"),
            "value_count",
            from_units("quantile").cast(MONEY).alias("estimate"),
        )
    )


def heavy_ids(
    events: DataFrame,
    columns: Sequence[str] = ("patient_id", "physician_id"),
    one_in: int = HEAVY_ID_ONE_IN,
) -> DataFrame:
    """Find heavy hitters (ids in at least ``1 / one_in`` of all events) without shuffling every distinct id.

    The first pass hashes ids into a fixed number of buckets. A heavy hitter's bucket always meets the threshold, and
    at most ``one_in`` buckets per column can meet it, so the second pass counts only the ids in those buckets.
    """
    total_rows = events.count()
    is_heavy = col("count") * one_in >= total_rows
    bucketed_ids = (
        events.select(posexplode(array(*columns)).alias("column", "id_value"))
        .filter(isnotnull("id_value"))
        .withColumn(
            "counter", pmod(F.hash("id_value"), lit(one_in * _COUNTERS_PER_HEAVY_ID))
        )
    )
    heavy_buckets = bucketed_ids.groupBy("column", "counter").count().filter(is_heavy)
    candidate_ids = bucketed_ids.join(
        hint_build_side(materialize(heavy_buckets)), ["column", "counter"], "left_semi"
    )
    return (
        candidate_ids.groupBy("column", "id_value")
        .count()
        .filter(is_heavy)
        .select(
            get(lit(list(columns)), "column").alias("column_name"),
            "id_value",
            col("count").alias("estimated_count"),
            lit(total_rows).cast(BIGINT).alias("total_rows"),
        )
    )


def run_distinct_patient_estimates(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write a patient sketch per month and specialty, then estimate distinct patients from the stored sketches."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    sketches = patient_sketches(sources.medical_events, sources.physicians)
    warehouse.start_run().overwrite(PATIENT_SKETCHES, sketches)
    return estimate_distinct_patients(warehouse.read(PATIENT_SKETCHES))


def run_cost_and_stay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of cost and length of stay per specialty and year."""
    sources = Sources.in_folder(spark, source_dir)
    return cost_and_stay_quantiles(sources.medical_events, sources.physicians)


def run_heavy_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find patient and physician ids frequent enough to skew the reports, such as shared or placeholder ids."""
    return heavy_ids(Sources.in_folder(spark, source_dir).medical_events)
