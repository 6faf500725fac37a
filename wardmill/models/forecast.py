"""Forecast daily admissions per specialty several weeks ahead, for resource planning.

A forecast is the product of three factors: the hospital-wide calendar pattern (trend, annual seasonality and weekday),
the specialty's recent level relative to that pattern, and a specialty-specific weekday effect. Small specialties, with
too few admissions to estimate their own pattern, therefore rely on the hospital-wide one.
"""

from __future__ import annotations

import json
import math
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_date,
    date_add,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    sequence,
    when,
)

from wardmill.functions.dates import days_between
from wardmill.functions.money import or_zero
from wardmill.models.registry import record_model
from wardmill.plans.encounters import enrich_events
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import BIGINT, DATE, DOUBLE, LOAD_TIMESTAMP, TEXT
from wardmill.sources.scratch import materialize
from wardmill.sources.spec import Field, TableSpec
from wardmill.sources.warehouse import Warehouse

HORIZON_DAYS = 28

ADMISSION_FORECAST = TableSpec(
    "analytics",
    "admission_forecast",
    (
        Field("specialty", TEXT, required=True),
        Field("forecast_date", DATE, required=True),
        Field("actual_admissions", BIGINT),
        Field("forecast_admissions", DOUBLE, required=True),
        LOAD_TIMESTAMP,
    ),
    key=("specialty", "forecast_date"),
)

_DAYS_PER_YEAR = 365.25
_WEEKDAYS = range(7)
_SEASONAL_HARMONICS = 3

# The trend applies for this many years before and after the last day of history, and is flat outside that range.
TREND_YEARS = 10

# Daily noise and the prior scale of each pattern component, in log space. Their ratio sets how strongly a component is
# shrunk towards 0, so a short history gives a nearly flat pattern that gains detail as the history grows.
_DAILY_NOISE_SCALE = 0.1
_WEEKDAY_PRIOR_SCALE = 1.0
_GROWTH_PRIOR_SCALE = 0.2
_SEASONALITY_PRIOR_SCALE = 0.1

# Exponential decay half-lives, in days, for the three forecast factors.
_PATTERN_HALF_LIFE = 730
_LEVEL_HALF_LIFE = 28
_WEEKDAY_EFFECT_HALF_LIFE = 180
# Pseudocount of admissions that shrinks a specialty's weekday effect towards the hospital-wide pattern.
_WEEKDAY_EFFECT_SHRINKAGE = 200.0


def daily_admissions(events: DataFrame, physicians: DataFrame) -> DataFrame:
    """Count ``admissions`` per ``specialty`` and ``day``. Days with no admissions are omitted."""
    return (
        enrich_events(events, physicians=physicians)
        .groupBy("specialty", col("admit_date").alias("day"))
        .agg(F.count("*").alias("admissions"))
    )


def forecast_admissions(
    daily_counts: DataFrame,
    start: date,
    days: int = HORIZON_DAYS,
    trend_years: float = TREND_YEARS,
) -> DataFrame:
    """Forecast admissions per specialty for ``days`` days from ``start``, using only earlier ``daily_admissions``.

    The same model is used regardless of history length. ``trend_years`` limits the leverage that outlier dates, such
    as one with a mistyped century, have on the trend.
    """
    history = daily_counts.filter(col("day") < start)
    if history.isEmpty():
        return ADMISSION_FORECAST.empty(daily_counts.sparkSession).drop(
            "actual_admissions", LOAD_TIMESTAMP.name
        )

    end = start + timedelta(days - 1)
    pattern = _fit_calendar_pattern(history, end, trend_years)
    pattern_sums = (
        pattern.filter(col("day") < start).agg(*_decayed_sums("pattern", start)).first()
    )
    weekday_shares = [
        weekday_sum / sum(pattern_sums["by_weekday"])
        for weekday_sum in pattern_sums["by_weekday"]
    ]

    horizon = explode(sequence(lit(start), lit(end)))
    specialty_sums = history.groupBy("specialty").agg(
        *_decayed_sums("admissions", start)
    )
    weekday = F.weekday("day")
    expected_admissions = sum(col("by_weekday")[day] for day in _WEEKDAYS) * get(
        lit(weekday_shares), weekday
    )
    weekday_effect = (get("by_weekday", weekday) + _WEEKDAY_EFFECT_SHRINKAGE) / (
        expected_admissions + _WEEKDAY_EFFECT_SHRINKAGE
    )
    level = col("recent") / pattern_sums["recent"]
    return (
        specialty_sums.withColumn("day", horizon)
        .join(pattern, "day")
        .select(
            "specialty",
            col("day").alias("forecast_date"),
            (col("pattern") * level * weekday_effect).alias("forecast_admissions"),
        )
    )


def _apply_decay(value_col: str, as_of_date: date, half_life: int) -> Column:
    return col(value_col) * F.pow(
        lit(0.5), days_between("day", lit(as_of_date)) / half_life
    )


def _decayed_sums(value_col: str, start: date) -> list[Column]:
    """Return exponentially decayed sum aggregates: ``recent`` for the level, and the longer-term ``by_weekday``."""
    decayed_value = _apply_decay(value_col, start, _WEEKDAY_EFFECT_HALF_LIFE)
    by_weekday = [
        F.sum(when(F.weekday("day") == day, decayed_value).otherwise(0.0))
        for day in _WEEKDAYS
    ]
    recent = F.sum(_apply_decay(value_col, start, _LEVEL_HALF_LIFE))
    return [recent.alias("recent"), array(*by_weekday).alias("by_weekday")]


def _fit_calendar_pattern(
    history: DataFrame, end: date, trend_years: float
) -> DataFrame:
    """Return expected hospital-wide admissions (``pattern``) for each day from the start of history through ``end``.

    Fits a ridge regression to log daily totals. Days are weighted by admission count, so a few admissions with a
    mistyped year do not distort the trend.
    """
    daily_totals = sorted(history.groupBy("day").agg(F.sum("admissions")).collect())
    first_day = daily_totals[0][0]
    last_day = daily_totals[-1][0]
    ordinals, admissions = np.array(
        [(day.toordinal(), count) for day, count in daily_totals], float
    ).T
    harmonics = np.arange(1, _SEASONAL_HARMONICS + 1)
    prior_scales = [
        math.inf,
        *[_WEEKDAY_PRIOR_SCALE] * len(_WEEKDAYS),
        _GROWTH_PRIOR_SCALE,
        *np.tile(_SEASONALITY_PRIOR_SCALE / harmonics, 2),
    ]

    def build_design_matrix(days: np.ndarray) -> np.ndarray:
        years = (days - last_day.toordinal()) / _DAYS_PER_YEAR
        angles = 2 * math.pi * np.outer(years, harmonics)
        weekday_indicators = days[:, None] % len(_WEEKDAYS) == _WEEKDAYS
        trend = years.clip(-trend_years, trend_years)
        return np.column_stack(
            [
                np.ones(len(days)),
                weekday_indicators,
                trend,
                np.sin(angles),
                np.cos(angles),
            ]
        )

    weighted_mean_admissions = np.average(admissions, weights=admissions)
    sample_weights = (
        admissions
        / weighted_mean_admissions
        * 0.5 ** ((last_day.toordinal() - ordinals) / _PATTERN_HALF_LIFE)
    )
    weighted_features = build_design_matrix(ordinals).T * sample_weights
    penalty = np.diag((_DAILY_NOISE_SCALE / np.array(prior_scales)) ** 2)
    coefficients = np.linalg.solve(
        weighted_features @ build_design_matrix(ordinals) + penalty,
        weighted_features @ np.log(admissions),
    )

    pattern = np.exp(
        build_design_matrix(np.arange(first_day.toordinal(), end.toordinal() + 1))
        @ coefficients
    )
    exploded_pattern = posexplode(
        from_json(lit(json.dumps(pattern.tolist())), "array<double>")
    ).alias("offset", "pattern")
    calendar = history.sparkSession.range(1, numPartitions=1).select(exploded_pattern)
    return calendar.select(
        date_add(lit(first_day), col("offset")).alias("day"), "pattern"
    )


def backtest(
    daily_counts: DataFrame, start: date, days: int = HORIZON_DAYS
) -> DataFrame:
    """Join the forecast from ``start`` with actuals and a seasonal naive baseline that repeats the preceding week."""

    def select_admissions(date_alias: str, count_alias: str) -> DataFrame:
        return daily_counts.select(
            "specialty",
            col("day").alias(date_alias),
            col("admissions").alias(count_alias),
        )

    baseline_date = date_add(
        lit(start), days_between(lit(start), "forecast_date") % 7 - 7
    )
    return (
        forecast_admissions(daily_counts, start, days)
        .withColumn("week_before", baseline_date)
        .join(
            select_admissions("forecast_date", "actual_admissions"),
            ["specialty", "forecast_date"],
            "left",
        )
        .join(
            select_admissions("week_before", "repeated_admissions"),
            ["specialty", "week_before"],
            "left",
        )
        .withColumns(
            {
                name: or_zero(name)
                for name in ("actual_admissions", "repeated_admissions")
            }
        )
        .drop("week_before")
    )


def run_admission_forecast(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Backtest on the latest four weeks, write the forecast and record its error metrics."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    daily_counts = materialize(
        daily_admissions(sources.medical_events, sources.physicians)
    )
    last_day = daily_counts.agg(coalesce(F.max("day"), current_date())).first()[0]
    backtest_results = materialize(
        backtest(daily_counts, last_day - timedelta(HORIZON_DAYS - 1))
    )

    actual = col("actual_admissions")
    metrics = backtest_results.agg(
        F.sum(actual).alias("admissions"),
        F.sum((actual - col("forecast_admissions")) ** 2).alias("squared_error"),
        F.sum((actual - col("repeated_admissions")) ** 2).alias(
            "squared_error_of_repeating"
        ),
    )
    run = warehouse.start_run()
    run.overwrite(ADMISSION_FORECAST, backtest_results)
    record_model(run, ADMISSION_FORECAST.name, metrics.first().asDict())
    return warehouse.read(ADMISSION_FORECAST)
