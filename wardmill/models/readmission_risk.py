"""Predict the probability of 30-day readmission from the data available at discharge."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    isnotnull,
    least,
    posexplode,
)

from wardmill.functions.labels import diagnosis_category
from wardmill.functions.money import or_zero
from wardmill.models.registry import record_model
from wardmill.models.regression import (
    DEFAULT_SETTINGS,
    FitSettings,
    FittedModel,
    age_decade,
    log_bucket,
    category,
    fit_logistic,
    predicted_probability,
)
from wardmill.operators.lookup import lookup
from wardmill.operators.temporal import daily_window, with_day_number
from wardmill.plans.encounters import enrich_events
from wardmill.plans.readmissions import (
    READMISSION_DAYS,
    is_readmitted,
    latest_admission_date,
    with_next_admission,
)
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import DOUBLE, FLAG, LOAD_TIMESTAMP, MEDICAL_EVENTS
from wardmill.sources.scratch import materialize
from wardmill.sources.spec import Field, TableSpec
from wardmill.sources.warehouse import Warehouse

READMISSION_RISKS = TableSpec(
    "analytics",
    "readmission_risks",
    (
        MEDICAL_EVENTS.field("event_id"),
        Field("readmitted", FLAG),
        Field("risk", DOUBLE, required=True),
        LOAD_TIMESTAMP,
    ),
    key=("event_id",),
)

# Risk factors present on admission, as opposed to those influenced by the physician's care.
CASE_MIX_FEATURES = (
    "category",
    "age_decade",
    "admission_type",
    "past_month",
    "past_year",
)
RISK_FEATURES = (*CASE_MIX_FEATURES, "discharge_type", "stay_band")


def build_discharge_examples(
    events: DataFrame,
    patients: DataFrame,
    admission_types: DataFrame,
    discharge_types: DataFrame,
) -> DataFrame:
    """Return discharged stays with features, the ``readmitted`` label and ``is_followed_up`` (complete follow-up)."""
    stays = (
        with_next_admission(events)
        .filter(isnotnull("discharge_date"))
        .withColumn("day", _history_cutoff_date())
    )
    events_with_cutoff = events.withColumn("day", _history_cutoff_date())
    stays = lookup(
        stays,
        _count_prior_admissions(events),
        ["patient_id", "day"],
        keys_like=events_with_cutoff,
    )
    stays = enrich_events(
        stays,
        patients=patients,
        admission_types=admission_types,
        discharge_types=discharge_types,
        keys_like=events,
    )
    return stays.withColumns(
        {
            "readmitted": is_readmitted(),
            "is_followed_up": date_add("discharge_date", READMISSION_DAYS)
            <= latest_admission_date(events),
            "category": diagnosis_category(),
            "age_decade": age_decade(),
            "stay_band": category(log_bucket("length_of_stay")),
        }
    )


def _history_cutoff_date() -> Column:
    """Return a stay's exclusive history cutoff. The earlier date avoids leakage if discharge precedes admission."""
    return least("admit_date", "discharge_date")


def _count_prior_admissions(events: DataFrame) -> DataFrame:
    """Return bucketed admission counts for the prior 30 and 365 days, per patient and cutoff date."""
    event_days = events.select(
        "patient_id",
        posexplode(array(_history_cutoff_date(), "admit_date")).alias(
            "admitted", "day"
        ),
    )
    daily_counts = event_days.groupBy("patient_id", "day").agg(
        F.sum("admitted").alias("admissions")
    )

    def bucket_admissions(lookback_days: int) -> Column:
        count = F.sum("admissions").over(
            daily_window("patient_id").rangeBetween(-lookback_days, -1)
        )
        return category(log_bucket(or_zero(count), per_doubling=2))

    return with_day_number(daily_counts).select(
        "patient_id",
        "day",
        bucket_admissions(30).alias("past_month"),
        bucket_admissions(365).alias("past_year"),
    )


def fit_risk_model(
    examples: DataFrame, settings: FitSettings = DEFAULT_SETTINGS
) -> FittedModel:
    return fit_logistic(examples, RISK_FEATURES, "readmitted", settings)


def score_discharges(model: PipelineModel, examples: DataFrame) -> DataFrame:
    return model.transform(examples).select(
        "event_id", "readmitted", predicted_probability().alias("risk")
    )


def evaluate_risk_scores(scores: DataFrame) -> dict[str, float | None]:
    """Compute discrimination (ROC AUC) and calibration metrics for the risk scores."""
    scores = scores.withColumn("label", col("readmitted").cast(DOUBLE))
    metrics = scores.agg(
        F.count("*").alias("discharges"),
        avg("label").alias("readmitted_share"),
        avg("risk").alias("mean_risk"),
        avg((col("risk") - col("label")) ** 2).alias("brier_score"),
    ).first()
    has_both_classes = 0 < (metrics["readmitted_share"] or 0) < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(scores)
        if has_both_classes
        else None
    )
    return {**metrics.asDict(), "area_under_roc": auc}


def run_readmission_risk(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    train_before: date = date(2023, 12, 1),
    score_from: date = date(2024, 1, 1),
) -> DataFrame:
    """Train on earlier discharges, save the model, and score later discharges that have complete follow-up.

    The gap between ``train_before`` and ``score_from`` keeps the training outcomes out of the scoring period.
    """
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    examples = build_discharge_examples(
        sources.medical_events,
        sources.patients,
        sources.admission_types,
        sources.discharge_types,
    )
    examples = materialize(
        examples.select(
            "event_id", "discharge_date", "is_followed_up", "readmitted", *RISK_FEATURES
        )
    )
    model = fit_risk_model(examples.filter(col("discharge_date") < train_before))

    run = warehouse.start_run()
    scoring_df = examples.filter(
        (col("discharge_date") >= score_from) & col("is_followed_up")
    )
    run.overwrite(READMISSION_RISKS, score_discharges(model, scoring_df))
    scores = warehouse.read(READMISSION_RISKS)
    record_model(run, READMISSION_RISKS.name, evaluate_risk_scores(scores), model)
    return scores
