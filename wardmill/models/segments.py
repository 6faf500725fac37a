"""Patient segmentation by hospital utilization, using k-means on encounters, emergencies, nights and cost.

k-means needs many restarts to avoid a poor local optimum, and each would take many passes over the patients.
Instead, one pass aggregates the patients into a grid of bounded size and the restarts run on that grid. The best
centres then warm-start k-means on the full data, which converges in a few passes. The grid is only used for
initialization: if it yields too few centres, or a cluster becomes empty, the farthest patient becomes a new centre.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
)
from pyspark.sql.types import ArrayType

from wardmill.functions.columns import clamp
from wardmill.functions.dates import nights
from wardmill.functions.money import cost_total
from wardmill.plans.encounters import enrich_events
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import BIGINT, DOUBLE, INT, LOAD_TIMESTAMP
from wardmill.sources.scratch import materialize
from wardmill.sources.spec import Field, TableSpec
from wardmill.sources.warehouse import Warehouse

DEFAULT_NUM_SEGMENTS = 5
MEASURES = ("encounter_count", "emergency_count", "total_nights", "total_cost")
_SCORE_COLUMNS = tuple(f"{name}_score" for name in MEASURES)

# Grid cells are half a standard deviation wide. Outliers are clamped to the edge cells, giving at most 17**4 cells.
_CELL_WIDTH = 0.5
_MAX_CELL_INDEX = 8
_RESTARTS = 20
# Converged when no centre moves in one pass by more than this fraction of the minimum distance between centres.
_CONVERGENCE_TOLERANCE = 0.005
_EPSILON = 1e-12

SEGMENT_PROFILES = TableSpec(
    "analytics",
    "utilization_segments",
    (
        Field("segment", INT, required=True),
        Field("patient_count", BIGINT),
        Field("centre", ArrayType(DOUBLE)),
        *(Field(f"mean_{name}", DOUBLE) for name in MEASURES),
        LOAD_TIMESTAMP,
    ),
    key=("segment",),
)


def patient_utilization(events: DataFrame, admission_types: DataFrame) -> DataFrame:
    """Compute the utilization ``MEASURES`` for each patient with at least one event."""
    return (
        enrich_events(events, admission_types=admission_types)
        .groupBy("patient_id")
        .agg(
            count("*").alias("encounter_count"),
            count_if("is_emergency").alias("emergency_count"),
            F.sum(nights()).alias("total_nights"),
            cost_total().alias("total_cost"),
        )
    )


def segment_patients(
    utilization: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add each patient's ``segment``, numbered from lowest to highest utilization, and a z-score per measure."""
    points = _with_z_scores(materialize(utilization))
    cell_indices = [
        clamp(rint(col(name) / _CELL_WIDTH), -_MAX_CELL_INDEX, _MAX_CELL_INDEX)
        for name in _SCORE_COLUMNS
    ]
    cell_means, cell_sizes = _group_means(points, cell_indices)
    if not len(cell_sizes):
        return points.withColumn("segment", lit(0))

    centres = _fit_weighted_kmeans(cell_means, cell_sizes, num_segments, seed)
    while True:
        prev_centres = _add_farthest_centres(points, centres, num_segments)
        centres, _ = _group_means(points, [_nearest_centre(prev_centres)])
        distances = [np.linalg.norm(a - b) for a, b in combinations(centres, 2)]
        if len(centres) == len(prev_centres) and np.abs(
            centres - prev_centres
        ).max() <= _CONVERGENCE_TOLERANCE * min(distances, default=1):
            break
    return points.withColumn(
        "segment", _nearest_centre(centres[np.argsort(centres.sum(axis=1))])
    )


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's patient count, centre in z-scores, and mean of each measure in its original units."""
    return segmented.groupBy("segment").agg(
        count("*").alias("patient_count"),
        array(*map(avg, _SCORE_COLUMNS)).alias("centre"),
        *[avg(col(name).cast(DOUBLE)).alias(f"mean_{name}") for name in MEASURES],
    )


def _with_z_scores(utilization: DataFrame) -> DataFrame:
    """Add a z-score per measure, log-transformed first because of the long tails. A constant measure scores 0."""
    log_measures = [
        log1p(greatest(col(name).cast(DOUBLE), lit(0.0))) for name in MEASURES
    ]
    moments = utilization.agg(
        *[array(avg(value), stddev_pop(value)) for value in log_measures]
    ).first()
    z_scores = [
        (value - mean) / stddev if (stddev or 0) > _EPSILON else lit(0.0)
        for value, (mean, stddev) in zip(log_measures, moments, strict=True)
    ]
    return utilization.withColumns(dict(zip(_SCORE_COLUMNS, z_scores, strict=True)))


def _group_means(
    points: DataFrame, group_cols: list[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the mean point and row count of each group, sorted by group key."""
    summary = points.groupBy(*group_cols).agg(*map(avg, _SCORE_COLUMNS), count("*"))
    stats = np.array(sorted(summary.collect()), dtype=float).reshape(
        -1, len(summary.columns)
    )
    return stats[:, len(group_cols) : -1], stats[:, -1]


def _squared_distances(centres: np.ndarray) -> Column:
    """Return an array column of a point's squared Euclidean distance to each centre."""
    distance_exprs = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(_SCORE_COLUMNS, centre)
        )
        for centre in centres.tolist()
    )
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centre(centres: np.ndarray) -> Column:
    distances = _squared_distances(centres)
    return (array_position(distances, array_min(distances)) - 1).cast(INT)


def _add_farthest_centres(points: DataFrame, centres: np.ndarray, k: int) -> np.ndarray:
    """Add the point farthest from its nearest centre until there are ``k`` centres or every point is a centre."""
    while len(centres) < k:
        distance, *farthest = points.agg(
            F.max(struct(array_min(_squared_distances(centres)), *_SCORE_COLUMNS))
        ).first()[0]
        if distance <= _EPSILON**2:
            break
        centres = np.vstack([centres, farthest])
    return centres


def _fit_weighted_kmeans(
    cell_means: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run weighted k-means on the grid with random restarts, and return the centres with the lowest inertia."""
    rng = np.random.default_rng(seed)

    def fit_once() -> tuple[float, np.ndarray]:
        centres = rng.choice(
            cell_means,
            min(k, len(cell_means)),
            replace=False,
            p=weights / weights.sum(),
        )
        prev_inertia = np.inf
        while True:
            distances = ((cell_means[:, None] - centres) ** 2).sum(axis=2)
            if (inertia := weights @ distances.min(axis=1)) >= prev_inertia:
                return inertia, centres
            prev_inertia = inertia
            assignments = distances.argmin(axis=1)
            for cluster in np.unique(assignments):
                centres[cluster] = np.average(
                    cell_means, axis=0, weights=weights * (assignments == cluster)
                )

    return min((fit_once() for _ in range(_RESTARTS)), key=lambda result: result[0])[1]


def run_patient_segments(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster patients into five segments, write the segment profiles, and return each patient's segment."""
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    segmented = segment_patients(
        patient_utilization(sources.medical_events, sources.admission_types)
    )
    warehouse.start_run().overwrite(SEGMENT_PROFILES, segment_profiles(segmented))
    return segmented.drop(*_SCORE_COLUMNS)
