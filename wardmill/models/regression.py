"""Linear and logistic regression on hashed features, using Spark ML.

Feature hashing needs no vocabulary, so it handles any number of diagnoses and an unseen value has no effect.
Examples with identical features are aggregated into one weighted row. This yields the same model, and bounds
the optimizer's input by the number of feature combinations rather than the number of stays.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log2,
    percentile_approx,
    when,
)

from wardmill.functions.columns import ColumnOrName, as_column
from wardmill.sources.scratch import materialize

logger = logging.getLogger(__name__)

# L2 (ridge) penalty, expressed as the number of zero-effect pseudo-observations per feature value.
LINEAR_REGULARIZATION = 3.0
LOGISTIC_REGULARIZATION = 10.0

# Every fit includes dummy rows of negligible weight, so it produces a model even with no training data.
_DUMMY_ROW_WEIGHT = 1e-6


@dataclass(frozen=True)
class FitSettings:
    """Feature hashing and optimizer settings.

    Colliding feature values share a coefficient, so set ``hashed_features`` well above the number of distinct values.
    A fit converges when a step improves it by less than ``tolerance``, and fails if it reaches ``max_iterations``.
    """

    hashed_features: int = 2**15
    tolerance: float = 1e-4
    max_iterations: int = 1000


DEFAULT_SETTINGS = FitSettings()


class ConvergenceError(Exception):
    """Raised when the optimizer reaches the iteration limit without converging."""


class FittedModel(PipelineModel):
    """A pipeline model that records its number of training ``iterations``."""

    def __init__(self, stages: list[Transformer], iterations: int):
        super().__init__(stages)
        self.iterations = iterations


def category(column: ColumnOrName) -> Column:
    """Convert a column to a categorical feature, treating null as its own category."""
    return coalesce(as_column(column).cast("string"), lit("none"))


def log_bucket(column: ColumnOrName, per_doubling: int = 1) -> Column:
    """Map a count to an integer bucket on a log scale, or to -1 if it is negative."""
    column = as_column(column)
    return (
        when(column < 0, -1)
        .otherwise(F.round(log2(column + 1) * per_doubling))
        .cast("int")
    )


def age_decade() -> Column:
    age = col("patient_age")
    return category(when(age.between(0, 109), floor(age / 10)))


def fit_linear(
    examples: DataFrame,
    features: Sequence[str],
    target: Column,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> FittedModel:
    """Fit a least-squares regression of ``target``. The model's ``transform`` adds a ``prediction`` column."""
    weighted_df = examples.groupBy(*features).agg(
        avg(target).alias("label"), count("*").alias("weight")
    )
    return _fit(
        LinearRegression(solver="l-bfgs"),
        weighted_df,
        features,
        LINEAR_REGULARIZATION,
        settings,
        starter_labels=[0.0],
    )


def fit_logistic(
    examples: DataFrame,
    features: Sequence[str],
    outcome: ColumnOrName,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> FittedModel:
    """Fit a logistic regression of ``outcome``. Read its scores with ``predicted_probability`` after ``transform``."""
    label = as_column(outcome).cast("double").alias("label")
    weighted_df = examples.groupBy(*features, label).agg(count("*").alias("weight"))
    estimator = LogisticRegression(family="binomial")
    return _fit(
        estimator,
        weighted_df,
        features,
        LOGISTIC_REGULARIZATION,
        settings,
        starter_labels=[0.0, 1.0],
    )


def predicted_probability() -> Column:
    return vector_to_array(col("probability"))[1]


def evaluate_against_median_baseline(
    holdout_df: DataFrame, train_df: DataFrame, label_col: str, prediction_col: str
) -> dict[str, float | None]:
    """Compute the holdout mean absolute error of the model and of a baseline that predicts the training median."""
    label = col(label_col).cast("double")
    median = train_df.agg(percentile_approx(label, 0.5)).first()[0]
    metrics = holdout_df.agg(
        count("*").alias("rows"),
        avg(F.abs(label - col(prediction_col))).alias("mean_absolute_error"),
        avg(F.abs(label - lit(median))).alias("mean_absolute_error_of_median"),
    )
    return metrics.first().asDict()


def _fit(
    estimator: Estimator,
    weighted_df: DataFrame,
    features: Sequence[str],
    regularization: float,
    settings: FitSettings,
    starter_labels: list[float],
) -> FittedModel:
    dummy_df = weighted_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(starter_labels)).alias("label"),
        lit(_DUMMY_ROW_WEIGHT).alias("weight"),
    )
    train_df = materialize(weighted_df.unionByName(dummy_df, allowMissingColumns=True))
    total_weight = train_df.agg(F.sum("weight")).first()[0]
    estimator.setParams(
        weightCol="weight",
        regParam=regularization / max(total_weight, 1.0),
        standardization=False,
        maxIter=settings.max_iterations,
        tol=settings.tolerance,
    )
    hasher = FeatureHasher(
        inputCols=list(features),
        outputCol="features",
        numFeatures=settings.hashed_features,
    )
    model = Pipeline(stages=[hasher, estimator]).fit(train_df)
    iterations = model.stages[-1].summary.totalIterations
    if iterations >= settings.max_iterations:
        raise ConvergenceError(
            f"the fit on {', '.join(features)} was still improving after {iterations} iterations"
        )
    logger.info(
        "the fit on %s converged in %d iterations", ", ".join(features), iterations
    )

    # Drop the training summary, which scoring does not need. It references the session, which Spark 4.1
    # fails to serialize for tasks once the session has observed a write.
    model.stages[-1]._java_obj.setSummary(
        train_df.sparkSession._jvm.scala.Option.empty()
    )
    return FittedModel(model.stages, iterations)
