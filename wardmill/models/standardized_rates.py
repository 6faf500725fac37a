"""Risk-standardized 30-day readmission rates per physician, modelled on payers' penalty programmes.

A logistic regression on case mix gives each stay's expected risk. Each physician has a normally distributed
random effect on the log odds, whose variance is estimated following DerSimonian and Laird,
"Meta-analysis in clinical trials", 1986. This prior shrinks estimates for small caseloads towards the overall rate.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    isnotnull,
    least,
    lit,
    sqrt,
    when,
)

from wardmill.functions.dates import is_discharged_before_admission
from wardmill.functions.labels import DIED
from wardmill.functions.money import ratio
from wardmill.models.readmission_risk import CASE_MIX_FEATURES, build_discharge_examples
from wardmill.models.regression import (
    DEFAULT_SETTINGS,
    FitSettings,
    fit_logistic,
    predicted_probability,
)
from wardmill.operators.lookup import lookup
from wardmill.plans.encounters import physician_labels, with_physician_defaults
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import (
    BIGINT,
    DOUBLE,
    FLAG,
    LOAD_TIMESTAMP,
    MEDICAL_ENCOUNTERS,
    TEXT,
)
from wardmill.sources.scratch import materialize
from wardmill.sources.spec import Field, TableSpec
from wardmill.sources.warehouse import Warehouse

CONFIDENCE = 0.95
# Caseloads below this many discharges, the minimum that payers use to assess performance, are flagged as small.
SMALL_CASELOAD = 25
# Fallback between-physician variance of the log odds, used when there are fewer than two physicians to compare.
_VAGUE_PRIOR_VARIANCE = 1.0

STANDARDIZED_RATES = TableSpec(
    "analytics",
    "standardized_readmission_rates",
    (
        *MEDICAL_ENCOUNTERS.pick("physician_id", "physician_name", "specialty"),
        Field("discharges", BIGINT),
        Field("observed", BIGINT),
        Field("expected", DOUBLE),
        Field("observed_rate", DOUBLE),
        Field("overall_rate", DOUBLE),
        Field("standardized_rate", DOUBLE),
        Field("lower_bound", DOUBLE),
        Field("upper_bound", DOUBLE),
        Field("performance", TEXT),
        Field("is_small_caseload", FLAG),
        LOAD_TIMESTAMP,
    ),
    key=("physician_id",),
)


def expected_risks(
    events: DataFrame,
    patients: DataFrame,
    admission_types: DataFrame,
    discharge_types: DataFrame,
    settings: FitSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the case-mix ``risk`` of each eligible stay: complete follow-up and patient discharged alive."""
    examples = build_discharge_examples(
        events, patients, admission_types, discharge_types
    )
    fatal_types = discharge_types.filter(col("discharge_type_code") == DIED).select(
        "discharge_type_id"
    )
    followed_up = examples.filter(
        col("is_followed_up") & ~is_discharged_before_admission()
    )
    eligible_stays = lookup(
        followed_up, fatal_types, "discharge_type_id", how="left_anti", keys_like=events
    )
    output_cols = ["event_id", "physician_id", "readmitted"]
    stays = materialize(eligible_stays.select(*output_cols, *CASE_MIX_FEATURES))
    model = fit_logistic(stays, CASE_MIX_FEATURES, "readmitted", settings)
    return model.transform(stays).select(
        *output_cols, predicted_probability().alias("risk")
    )


def standardized_rates(risks: DataFrame, confidence: float = CONFIDENCE) -> DataFrame:
    """Compute each physician's standardized rate (overall rate * predicted / expected) and its interval.

    Expected readmissions come from the case mix alone; predicted ones add the physician's shrunken effect.
    The ``performance`` category depends only on the interval, regardless of caseload size.
    """
    stays = materialize(risks.filter(isnotnull("physician_id")))
    risk = col("risk")
    caseloads = materialize(
        stays.groupBy("physician_id").agg(
            count("*").alias("discharges"),
            count_if("readmitted").alias("observed"),
            F.sum(risk).alias("expected"),
            F.sum(risk * (1 - risk)).alias("information"),
        )
    )
    overall_rate, between_variance = _estimate_population_params(caseloads)

    posterior_variance = between_variance / (1 + between_variance * col("information"))
    effects = caseloads.select(
        "physician_id",
        ((col("observed") - col("expected")) * posterior_variance).alias("effect"),
        (sqrt(posterior_variance) * NormalDist().inv_cdf((1 + confidence) / 2)).alias(
            "margin"
        ),
    )

    def compute_rate(effect: Column) -> Column:
        predicted = ratio(risk, risk + (1 - risk) * exp(-effect))
        return least(overall_rate * ratio(F.sum(predicted), F.sum(risk)), lit(1.0))

    effect, margin = col("effect"), col("margin")
    rates = (
        lookup(stays, effects, "physician_id")
        .groupBy("physician_id")
        .agg(
            compute_rate(effect).alias("standardized_rate"),
            compute_rate(effect - margin).alias("lower_bound"),
            compute_rate(effect + margin).alias("upper_bound"),
        )
    )
    performance = (
        when(effect - margin > 0, "worse")
        .when(effect + margin < 0, "better")
        .otherwise("no_different")
    )
    return (
        caseloads.join(effects, "physician_id")
        .join(rates, "physician_id")
        .select(
            "physician_id",
            "discharges",
            "observed",
            "expected",
            ratio("observed", "discharges").alias("observed_rate"),
            lit(overall_rate).alias("overall_rate"),
            "standardized_rate",
            "lower_bound",
            "upper_bound",
            performance.alias("performance"),
            (col("discharges") < SMALL_CASELOAD).alias("is_small_caseload"),
        )
    )


def _estimate_population_params(caseloads: DataFrame) -> tuple[float, float]:
    """Estimate the overall rate and the between-physician variance in excess of sampling error.

    The unadjusted estimate is often 0, which would give zero-width intervals and imply identical physicians.
    A weakly informative prior keeps it about one standard error above 0, following Chung et al.,
    "Avoiding zero between-study variance estimates in random-effects meta-analysis", 2013.
    """
    information = col("information")
    overall_rate, degrees_of_freedom, q_statistic, effective_information = (
        caseloads.agg(
            ratio(F.sum("observed"), F.sum("discharges")),
            count("*") - 1,
            F.sum(ratio((col("observed") - col("expected")) ** 2, information)),
            F.sum(information) - ratio(F.sum(information**2), F.sum(information)),
        ).first()
    )
    if degrees_of_freedom < 1 or not effective_information:
        return overall_rate or 0.0, _VAGUE_PRIOR_VARIANCE
    excess = q_statistic - degrees_of_freedom
    return overall_rate, (excess + math.sqrt(excess**2 + 4 * degrees_of_freedom)) / (
        2 * effective_information
    )


def run_standardized_rates(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return each physician's risk-standardized readmission rate with a 95% interval."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    with warehouse.start_run().loading(STANDARDIZED_RATES) as load:
        rates = standardized_rates(
            expected_risks(
                sources.medical_events,
                sources.patients,
                sources.admission_types,
                sources.discharge_types,
            )
        )
        enriched_rates = rates.join(
            physician_labels(sources.physicians), "physician_id", "left"
        )
        load.overwrite(with_physician_defaults(enriched_rates), keyed=True)
    return warehouse.read(STANDARDIZED_RATES)
