"""Predict length of stay from the data available at admission, for bed planning."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expm1, greatest, lit, log1p

from wardmill.functions.labels import diagnosis_category
from wardmill.models.registry import record_model
from wardmill.models.regression import (
    DEFAULT_SETTINGS,
    FitSettings,
    FittedModel,
    age_decade,
    evaluate_against_median_baseline,
    fit_linear,
)
from wardmill.plans.encounters import enrich_events
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import DOUBLE, LOAD_TIMESTAMP, MEDICAL_ENCOUNTERS
from wardmill.sources.spec import Field, TableSpec
from wardmill.sources.warehouse import Warehouse

PREDICTED_STAYS = TableSpec(
    "analytics",
    "predicted_stays",
    (
        *MEDICAL_ENCOUNTERS.pick("event_id", "length_of_stay"),
        Field("predicted_stay", DOUBLE, required=True),
        LOAD_TIMESTAMP,
    ),
    key=("event_id",),
)

ADMISSION_FEATURES = ("category", "admission_type", "age_decade", "specialty")


def build_admission_examples(
    events: DataFrame,
    patients: DataFrame,
    physicians: DataFrame,
    admission_types: DataFrame,
) -> DataFrame:
    """Return all events with the features available at admission."""
    stays = enrich_events(
        events,
        patients=patients,
        physicians=physicians,
        admission_types=admission_types,
    )
    return stays.withColumns(
        {"category": diagnosis_category(), "age_decade": age_decade()}
    )


def fit_stay_model(
    examples: DataFrame, settings: FitSettings = DEFAULT_SETTINGS
) -> FittedModel:
    """Fit a regression on log length of stay to handle its long tail. It predicts a typical stay, not the mean."""
    completed_stays = examples.filter(col("length_of_stay") >= 0)
    return fit_linear(
        completed_stays, ADMISSION_FEATURES, log1p("length_of_stay"), settings
    )


def predict_stays(model: PipelineModel, examples: DataFrame) -> DataFrame:
    days = expm1(greatest("prediction", lit(0.0)))
    return model.transform(examples).select(
        "event_id", "length_of_stay", days.alias("predicted_stay")
    )


def run_stay_prediction(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    cutoff: date = date(2024, 1, 1),
) -> DataFrame:
    """Train on stays discharged before ``cutoff``, save the model, and score stays admitted from then on."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    examples = build_admission_examples(
        sources.medical_events,
        sources.patients,
        sources.physicians,
        sources.admission_types,
    )
    is_completed = col("length_of_stay") >= 0
    train_df = examples.filter((col("discharge_date") < cutoff) & is_completed)
    model = fit_stay_model(train_df)

    run = warehouse.start_run()
    run.overwrite(
        PREDICTED_STAYS,
        predict_stays(model, examples.filter(col("admit_date") >= cutoff)),
    )
    predictions = warehouse.read(PREDICTED_STAYS)
    metrics = evaluate_against_median_baseline(
        predictions.filter(is_completed), train_df, "length_of_stay", "predicted_stay"
    )
    record_model(run, PREDICTED_STAYS.name, metrics, model)
    return predictions
