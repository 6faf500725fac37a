"""Model registry that saves fitted models for later scoring and records their evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, isnotnull, lit, map_from_arrays, max_by
from pyspark.sql.types import MapType

from wardmill.models.regression import FittedModel
from wardmill.sources.schemas import DOUBLE, LOAD_TIMESTAMP, TEXT
from wardmill.sources.spec import Field, TableSpec
from wardmill.sources.warehouse import Run, Warehouse

logger = logging.getLogger(__name__)

MODEL_RUNS = TableSpec(
    "models",
    "model_runs",
    (
        Field("model_name", TEXT, required=True),
        Field("run_id", TEXT, required=True),
        Field("location", TEXT),
        Field("quality", MapType(TEXT, DOUBLE)),
        LOAD_TIMESTAMP,
    ),
    key=("model_name", LOAD_TIMESTAMP.name),
)


def record_model(
    run: Run,
    name: str,
    metrics: Mapping[str, float | None],
    model: FittedModel | None = None,
) -> None:
    """Record evaluation metrics and, if ``model`` is given, save it as the latest version for scoring."""
    if model is not None:
        metrics = {**metrics, "iterations": float(model.iterations)}
    logger.info("%s: %s", name, dict(metrics))
    with run.loading(MODEL_RUNS) as load:
        location = None
        if model is not None:
            location = f"{run.warehouse.location(MODEL_RUNS.layer, name)}/{run.load_time:%Y%m%dT%H%M%S%f}"
            PipelineModel(model.stages).save(location)
        metrics_map = map_from_arrays(lit(list(metrics)), lit(list(metrics.values())))
        entry = run.warehouse.spark.range(1, numPartitions=1).withColumns(
            {
                "model_name": lit(name),
                "run_id": lit(run.run_id),
                "location": lit(location),
                "quality": metrics_map,
            }
        )
        load.append(entry, keyed=True)


def load_latest_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the most recently saved model with the given name."""
    saved_runs = (
        warehouse.table(MODEL_RUNS)
        .read()
        .filter((col("model_name") == name) & isnotnull("location"))
    )
    location = saved_runs.agg(max_by("location", LOAD_TIMESTAMP.name)).first()[0]
    if location is None:
        raise LookupError(f"no model named {name} is stored in {warehouse.root}")
    return PipelineModel.load(location)
