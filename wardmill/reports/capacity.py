"""Bed occupancy and length-of-stay reports for capacity planning and utilization review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_sub, explode, lead, sequence, when

from wardmill.functions.dates import is_discharged_before_admission, length_of_stay
from wardmill.functions.labels import diagnosis_category, or_unknown
from wardmill.operators.lookup import lookup
from wardmill.operators.quantiles import exact_percentiles
from wardmill.operators.temporal import daily_window, daily_occupancy
from wardmill.plans.readmissions import latest_admission_date
from wardmill.sources.inputs import Sources

# Tukey's fence: a stay is an outlier if it exceeds the upper quartile by more than this multiple of the IQR.
OUTLIER_FENCE = 1.5


def daily_census(events: DataFrame) -> DataFrame:
    """Count admissions, discharges and beds occupied overnight per department and day, up to the latest admission.

    Stays discharged before admission are excluded, and open stays continue to occupy a bed.
    Days on which all three counts are 0 are omitted.
    """
    stays = events.filter(~is_discharged_before_admission()).withColumn(
        "department", or_unknown("department")
    )
    occupancy = daily_occupancy(stays, "department", "admit_date", "discharge_date")
    activity_days = occupancy.withColumn("as_of", latest_admission_date(events)).filter(
        col("day") <= col("as_of")
    )

    next_activity_day = lead("day").over(daily_window("department"))
    interval_end = coalesce(date_sub(next_activity_day, 1), "as_of")
    intervals = activity_days.withColumn(
        "until", when(col("present") > 0, interval_end).otherwise(col("day"))
    )

    def zero_fill_gaps(count_column: str) -> Column:
        return when(col("census_date") == col("day"), col(count_column)).otherwise(0)

    return intervals.withColumn(
        "census_date", explode(sequence("day", "until"))
    ).select(
        "department",
        "census_date",
        zero_fill_gaps("arrivals").alias("admissions"),
        zero_fill_gaps("departures").alias("discharges"),
        col("present").alias("occupied_beds"),
    )


def long_stay_outliers(events: DataFrame, fence: float = OUTLIER_FENCE) -> DataFrame:
    """Return completed stays longer than the upper Tukey fence for their diagnosis category, using exact quartiles."""
    stays = events.filter(length_of_stay() >= 0).select(
        "event_id",
        diagnosis_category().alias("category"),
        length_of_stay().alias("length_of_stay"),
        "total_cost",
    )
    percentiles = {"lower_quartile": 25, "upper_quartile": 75}
    quartiles = exact_percentiles(stays, "category", "length_of_stay", percentiles)
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    return (
        lookup(stays, quartiles, "category")
        .filter(col("length_of_stay") > q3 + fence * (q3 - q1))
        .select("event_id", "category", "length_of_stay", *percentiles, "total_cost")
    )


def run_daily_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count admissions, discharges and occupied beds per department and day."""
    return daily_census(Sources.in_folder(spark, source_dir).medical_events)


def run_long_stay_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find stays that are unusually long for their diagnosis category."""
    return long_stay_outliers(Sources.in_folder(spark, source_dir).medical_events)
