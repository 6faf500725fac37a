"""Cost estimates for completed stays that have a null cost and are therefore missing from the cost summary."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, isnotnull, isnull, log, when, year

from wardmill.functions.columns import clamp
from wardmill.functions.money import MONEY
from wardmill.models.registry import record_model
from wardmill.models.regression import (
    DEFAULT_SETTINGS,
    FitSettings,
    FittedModel,
    log_bucket,
    category,
    evaluate_against_median_baseline,
    fit_linear,
)
from wardmill.models.stay_length import ADMISSION_FEATURES, build_admission_examples
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import DOUBLE, LOAD_TIMESTAMP, MEDICAL_EVENTS, TEXT
from wardmill.sources.spec import Field, TableSpec
from wardmill.sources.warehouse import Warehouse

MISSING = "missing"
HOLDOUT = "holdout"

ESTIMATED_COSTS = TableSpec(
    "analytics",
    "estimated_costs",
    (
        MEDICAL_EVENTS.field("event_id"),
        Field("row_kind", TEXT, required=True),
        MEDICAL_EVENTS.field("total_cost"),
        Field("estimated_cost", DOUBLE, required=True),
        LOAD_TIMESTAMP,
    ),
    key=("event_id",),
)

# stay_scale and price_year are numeric so the model can extrapolate to longer stays and later years.
COST_FEATURES = (*ADMISSION_FEATURES, "stay_band", "stay_scale", "price_year")
_BASE_PRICE_YEAR = 2020

# Bound estimates to the precision and scale of the cost column.
_MIN_LOG_COST = -MONEY.scale * math.log(10)
_MAX_LOG_COST = (MONEY.precision - MONEY.scale) * math.log(10)


def build_completed_stay_examples(
    events: DataFrame,
    patients: DataFrame,
    physicians: DataFrame,
    admission_types: DataFrame,
) -> DataFrame:
    """Return stays discharged on or after their admission date, with the cost model's features."""
    stays = build_admission_examples(events, patients, physicians, admission_types)
    stay_bucket = log_bucket("length_of_stay", per_doubling=4)
    return stays.filter(col("length_of_stay") >= 0).withColumns(
        {
            "stay_band": category(stay_bucket),
            "stay_scale": stay_bucket,
            "price_year": year("admit_date") - _BASE_PRICE_YEAR,
        }
    )


def fit_cost_model(
    examples: DataFrame, settings: FitSettings = DEFAULT_SETTINGS
) -> FittedModel:
    """Fit a linear regression on log cost, since feature effects on cost are multiplicative."""
    return fit_linear(
        examples.filter(col("total_cost") > 0),
        COST_FEATURES,
        log("total_cost"),
        settings,
    )


def estimate_costs(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add an ``estimated_cost`` column to the examples."""
    log_cost = clamp("prediction", _MIN_LOG_COST, _MAX_LOG_COST)
    return model.transform(examples).select(
        *examples.columns, exp(log_cost).alias("estimated_cost")
    )


def run_missing_cost_estimate(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    holdout_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Estimate missing costs, and evaluate the model on known costs from ``holdout_from`` onward."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    examples = build_completed_stay_examples(
        sources.medical_events,
        sources.patients,
        sources.physicians,
        sources.admission_types,
    )
    has_cost = col("total_cost") > 0
    in_holdout_period = col("admit_date") >= holdout_from
    train_df = examples.filter(has_cost & ~in_holdout_period)
    model = fit_cost_model(train_df)

    run = warehouse.start_run()
    row_kind = when(isnull("total_cost"), MISSING).when(
        has_cost & in_holdout_period, HOLDOUT
    )
    scoring_df = examples.withColumn("row_kind", row_kind).filter(isnotnull("row_kind"))
    run.overwrite(ESTIMATED_COSTS, estimate_costs(model, scoring_df))
    estimates = warehouse.read(ESTIMATED_COSTS)
    holdout_df = estimates.filter(col("row_kind") == HOLDOUT)
    metrics = evaluate_against_median_baseline(
        holdout_df, train_df, "total_cost", "estimated_cost"
    )
    record_model(run, ESTIMATED_COSTS.name, metrics, model)
    return estimates
