"""Tests for model accuracy on holdout data and for data leakage."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal
from functools import partial
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import (
    day,
    make_event,
    create_df,
    rows,
    run_sql,
    create_sources,
    values,
)
from wardmill.models import (
    forecast,
    missing_costs,
    readmission_risk,
    segments,
    standardized_rates,
    stay_length,
)
from wardmill.models.registry import MODEL_RUNS, load_latest_model
from wardmill.models.regression import FitSettings, ConvergenceError, fit_linear
from wardmill.reports.equivalent_sql import STAYS, READMISSION_INTERVALS
from wardmill.session import run_concurrently
from wardmill.sources.inputs import Sources
from wardmill.sources.warehouse import Warehouse

# Maps each model job to its prediction column.
PREDICTION_COLUMNS = {
    readmission_risk.run_readmission_risk: "risk",
    standardized_rates.run_standardized_rates: "standardized_rate",
    stay_length.run_stay_prediction: "predicted_stay",
    missing_costs.run_missing_cost_estimate: "estimated_cost",
    segments.run_patient_segments: "segment",
    forecast.run_admission_forecast: "forecast_admissions",
}


@pytest.fixture(scope="module")
def source_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def fitted(spark, source_dir):
    """Run each model job on the sample data and return (result, warehouse) pairs keyed by prediction column."""

    def run_job(job):
        warehouse = Warehouse(spark)
        return job(spark, source_dir, warehouse.root), warehouse

    return dict(
        zip(
            PREDICTION_COLUMNS.values(),
            run_concurrently(
                spark, [partial(run_job, job) for job in PREDICTION_COLUMNS]
            ),
            strict=True,
        )
    )


def read_model_quality(warehouse):
    return warehouse.read(MODEL_RUNS).first().quality


def error_ratio(actual, predicted, training_median):
    actual = actual.astype(float)
    return (actual - predicted).abs().mean() / (
        actual - float(training_median)
    ).abs().mean()


def test_readmission_risk_meets_auc_and_calibration_thresholds(fitted, source_dir):
    result_df, warehouse = fitted["risk"]
    _, expected_labels = run_sql(
        f"""SELECT event_id, (wait <= 30) IS TRUE FROM {READMISSION_INTERVALS}
        WHERE discharge_date BETWEEN '2024-01-01' AND (SELECT max(admit_date) - 30 FROM medical_events)""",
        source_dir,
    )
    assert rows(result_df, "event_id", "readmitted") == expected_labels

    scores = result_df.toPandas()
    num_readmitted = scores.readmitted.sum()
    auc = (scores.risk.rank()[scores.readmitted].mean() - (num_readmitted + 1) / 2) / (
        len(scores) - num_readmitted
    )
    assert auc > 0.7
    assert scores.risk.between(0, 1).all()
    assert scores.risk.mean() == pytest.approx(scores.readmitted.mean(), abs=0.02)
    assert read_model_quality(warehouse)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_risk_features_do_not_leak_post_discharge_admissions(spark):
    def build_features(*future_events):
        stays = [
            make_event(1, 1, 0, 1),
            make_event(2, 1, 10, 12),
            make_event(3, 1, 25, 12),
            *future_events,
        ]
        sources = create_sources(spark, medical_events=stays)
        examples_df = readmission_risk.build_discharge_examples(
            sources.medical_events,
            sources.patients,
            sources.admission_types,
            sources.discharge_types,
        )
        return rows(examples_df, "event_id", *readmission_risk.RISK_FEATURES)

    assert build_features() == build_features(
        make_event(4, 1, 13), make_event(5, 1, 20)
    )


def test_stay_predictions_beat_median_baseline_and_match_reloaded_model(
    spark, fitted, source_dir
):
    result_df, warehouse = fitted["predicted_stay"]
    _, expected = run_sql(
        f"SELECT event_id, length_of_stay FROM {STAYS} WHERE year(admit_date) >= 2024",
        source_dir,
    )
    assert rows(result_df, "event_id", "length_of_stay") == expected

    training_clause = (
        f"FROM {STAYS} WHERE length_of_stay >= 0 AND year(discharge_date) < 2024"
    )
    _, [(median,)] = run_sql(
        f"SELECT median(length_of_stay) {training_clause}", source_dir
    )
    completed_stays = result_df.where("length_of_stay >= 0").toPandas()
    assert (
        error_ratio(
            completed_stays.length_of_stay, completed_stays.predicted_stay, median
        )
        < 0.85
    )

    sources = Sources.in_folder(spark, source_dir)
    post_admission_columns = (
        "discharge_date",
        "discharge_type_id",
        "total_cost",
        "department",
    )
    at_admission_df = sources.medical_events.where(
        "year(admit_date) >= 2024"
    ).withColumns(
        {name: when(lit(False), col(name)) for name in post_admission_columns}
    )
    examples_df = stay_length.build_admission_examples(
        at_admission_df, sources.patients, sources.physicians, sources.admission_types
    )
    rescored_df = stay_length.predict_stays(
        load_latest_model(warehouse, "predicted_stays"), examples_df
    )
    assert rows(rescored_df, "event_id", "predicted_stay") == rows(
        result_df, "event_id", "predicted_stay"
    )


def test_cost_estimates_beat_median_baseline(fitted, source_dir):
    result_df, warehouse = fitted["estimated_cost"]
    completed_stays_clause = f"FROM {STAYS} WHERE length_of_stay >= 0"
    _, expected = run_sql(
        f"""SELECT event_id, if(total_cost IS NULL, 'missing', 'holdout'), total_cost {completed_stays_clause}
        AND (total_cost IS NULL OR total_cost > 0 AND year(admit_date) >= 2024)""",
        source_dir,
    )
    assert (
        rows(result_df.where("estimated_cost > 0").drop("estimated_cost")) == expected
    )

    training_clause = (
        f"{completed_stays_clause} AND total_cost > 0 AND year(admit_date) < 2024"
    )
    _, [(median,)] = run_sql(f"SELECT median(total_cost) {training_clause}", source_dir)
    holdout = result_df.where("row_kind = 'holdout'").toPandas()
    metrics = read_model_quality(warehouse)
    mae_ratio = error_ratio(holdout.total_cost, holdout.estimated_cost, median)
    assert mae_ratio < 0.55
    assert metrics["mean_absolute_error"] / metrics[
        "mean_absolute_error_of_median"
    ] == pytest.approx(mae_ratio, 0.01)


def test_segments_have_low_inertia_and_profiles_are_persisted(fitted):
    result_df, warehouse = fitted["segment"]
    patients = result_df.toPandas()
    features = np.log1p(patients[list(segments.MEASURES)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(patients.segment).mean().to_numpy()
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)

    assert (
        squared_distances[np.arange(len(features)), patients.segment].sum()
        < 0.25 * (features**2).to_numpy().sum()
    )
    assert (squared_distances.argmin(axis=1) == patients.segment).mean() > 0.99
    profiles = rows(
        warehouse.read(segments.SEGMENT_PROFILES), "segment", "patient_count", "centre"
    )
    assert profiles == [
        (key, (patients.segment == key).sum(), pytest.approx(centroids[key]))
        for key in range(5)
    ]


def test_patients_with_identical_features_share_a_segment(spark):
    sources = create_sources(
        spark,
        medical_events=[
            make_event(key, patient_id=key, cost="0.10") for key in range(9)
        ],
    )
    utilization_df = segments.patient_utilization(
        sources.medical_events, sources.admission_types
    )
    assert values(segments.segment_patients(utilization_df), "segment") == [0] * 9


def test_two_dense_clusters_of_distinct_patients_leave_no_segment_empty(spark):
    costs = [
        Decimal(100 if key % 2 else 20_000) + Decimal(key) / 100 for key in range(600)
    ]
    sources = create_sources(
        spark,
        medical_events=[
            make_event(key, key, cost=cost) for key, cost in enumerate(costs)
        ],
    )
    segmented_df = segments.segment_patients(
        segments.patient_utilization(sources.medical_events, sources.admission_types)
    )
    labels, scores = np.array(rows(segmented_df, "segment", "total_cost_score")).T
    centroids = np.array([scores[labels == key].mean() for key in range(5)])
    assert set(labels) == set(range(5))
    assert (np.abs(scores[:, None] - centroids).argmin(axis=1) == labels).mean() >= 0.95


def test_regressions_converge_or_raise_convergence_error(spark, fitted):
    for name in ("risk", "predicted_stay", "estimated_cost"):
        assert (
            0
            < read_model_quality(fitted[name][1])["iterations"]
            < FitSettings().max_iterations
        )
    examples_df = create_df(
        spark, kind=list("aabbbcd"), size=[1.0, 2.0, 9.0, 8.0, 7.0, 30.0, 4.0]
    )
    with pytest.raises(ConvergenceError, match="after 1 iterations"):
        fit_linear(examples_df, ["kind"], col("size"), FitSettings(max_iterations=1))


def test_seasonal_forecast_is_stable_with_one_extra_day_of_history(spark):
    series = {
        offset: round(200 + 80 * math.sin(2 * math.pi * offset / 365.25))
        for offset in range(-500, 28)
    }
    actual, baseline = (
        np.array([series[offset] for offset in days])
        for days in (range(28), [*range(-7, 0)] * 4)
    )

    def run_forecast(history_days):
        offsets = range(-history_days, 0)
        daily_df = create_df(
            spark,
            specialty=["a"] * history_days,
            day=[*map(day, offsets)],
            admissions=[*map(series.get, offsets)],
        )
        forecast_rows = rows(
            forecast.forecast_admissions(daily_df, day(0)),
            "forecast_date",
            "forecast_admissions",
        )
        return np.array([admissions for _, admissions in forecast_rows])

    original_pred = run_forecast(499)
    extended_pred = run_forecast(500)
    assert original_pred == pytest.approx(extended_pred, rel=1e-3)
    assert all(
        ((pred - actual) ** 2).sum() < 0.8 * ((baseline - actual) ** 2).sum()
        for pred in (original_pred, extended_pred)
    )


def test_forecast_beats_seasonal_naive_baseline(fitted, source_dir):
    result_df, warehouse = fitted["forecast_admissions"]
    predictions = result_df.toPandas()
    _, daily_rows = run_sql(
        f"SELECT specialty, admit_date, count(*) FROM {STAYS} GROUP BY ALL", source_dir
    )
    counts = {
        (specialty, admit_date.toordinal()): count
        for specialty, admit_date, count in daily_rows
    }
    start = max(ordinal for _, ordinal in counts) - 27
    keys = list(
        zip(
            predictions.specialty,
            map(date.toordinal, predictions.forecast_date),
            strict=True,
        )
    )
    assert set(keys) == {
        (name, start + offset)
        for name, ordinal in counts
        if ordinal < start
        for offset in range(28)
    }
    assert list(predictions.actual_admissions) == [counts.get(key, 0) for key in keys]

    baseline = [
        counts.get((name, start - 7 + (ordinal - start) % 7), 0)
        for name, ordinal in keys
    ]
    model_sse = (
        (predictions.actual_admissions - predictions.forecast_admissions) ** 2
    ).sum()
    baseline_sse = ((predictions.actual_admissions - baseline) ** 2).sum()
    assert model_sse < 0.7 * baseline_sse
    assert read_model_quality(warehouse)["squared_error_of_repeating"] == baseline_sse


@pytest.mark.parametrize("history", [1, 28])
def test_short_constant_history_produces_flat_forecast(spark, history):
    days = [day(offset) for offset in range(-history, 1)]
    daily_df = create_df(
        spark, specialty=["a"] * len(days), day=days, admissions=[10] * history + [9999]
    )
    assert values(
        forecast.forecast_admissions(daily_df, day(0), 7), "forecast_admissions"
    ) == pytest.approx([10] * 7, rel=0.01)


def test_standardized_rates_detect_outliers_and_shrink_small_caseload_estimates(
    spark, any_plan
):
    rng = Random(3)
    # physician_id -> (number of stays, expected risk from case mix, true readmission probability)
    caseloads = {key: (300, 0.2, 0.2) for key in range(20)}
    caseloads |= {
        20: (300, 0.2, 0.4),
        21: (300, 0.2, 0.07),
        22: (300, 0.5, 0.5),
        23: (2, 0.2, 1.0),
    }
    stays = [
        (key, risk, rng.random() < true_rate)
        for key, (n, risk, true_rate) in caseloads.items()
        for _ in range(n)
    ]
    keys, risks, outcomes = zip(*stays, strict=True)
    scored_df = create_df(
        spark,
        event_id=range(len(stays)),
        physician_id=keys,
        risk=risks,
        readmitted=outcomes,
    )
    rates = {
        row.physician_id: row
        for row in standardized_rates.standardized_rates(scored_df).collect()
    }

    assert [rates[key].performance for key in (20, 21, 22, 23)] == [
        "worse",
        "better",
        "no_different",
        "no_different",
    ]
    assert [key for key, row in rates.items() if row.is_small_caseload] == [23]
    assert sum(rates[key].performance != "no_different" for key in range(20)) <= 2
    assert (
        rates[23].overall_rate
        < rates[23].standardized_rate
        < rates[20].standardized_rate
    )
    assert all(
        row.lower_bound < row.standardized_rate < row.upper_bound
        for row in rates.values()
    )


def test_total_expected_readmissions_match_observed(fitted):
    rates = fitted["standardized_rate"][0].toPandas()
    assert rates.physician_id.is_unique
    # The sample's low between-physician variance must not collapse the intervals to zero width. Individual
    # intervals may still be narrow, since the physician effect is limited when readmission risk is close to 1.
    widths = rates.upper_bound - rates.lower_bound
    assert widths.min() > 0
    assert widths.median() > 0.02
    assert rates.expected.sum() == pytest.approx(rates.observed.sum(), rel=0.02)
    assert rates.standardized_rate.std() < rates.observed_rate.std() / 2


def run_all_models(spark, source_dir):
    results = run_concurrently(
        spark,
        [
            lambda job=job: job(spark, source_dir).toPandas()
            for job in PREDICTION_COLUMNS
        ],
    )
    return dict(zip(PREDICTION_COLUMNS.values(), results, strict=True))


def test_empty_input_returns_no_predictions(spark, empty_dir):
    assert [
        name for name, result in run_all_models(spark, empty_dir).items() if len(result)
    ] == []


def test_edge_case_rows_with_minimal_history_get_valid_predictions(
    spark, as_if_large, awkward_dir
):
    results = run_all_models(spark, awkward_dir)
    for name, result in results.items():
        assert len(result), name
        assert result[name].between(0, 1e10).all(), name
    _, [(admissions_since_cutoff, num_patients)] = run_sql(
        "SELECT count(*) FILTER (year(admit_date) >= 2024), count(DISTINCT patient_id) FROM medical_events",
        awkward_dir,
    )
    assert (len(results["predicted_stay"]), len(results["segment"])) == (
        admissions_since_cutoff,
        num_patients,
    )
