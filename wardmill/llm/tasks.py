"""Helpers for running this package's Python code inside Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import wardmill
from wardmill.sources.files import OwnedFolder
from wardmill.sources.scratch import get_shared_root

Batches = Iterator[pa.RecordBatch]

_BATCH_ROWS = 4096
_BATCH_BYTES = 1 << 23

_ARCHIVE_NAME = "wardmill-code.zip"
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed. Only needed once per application."""
    package_dir = Path(wardmill.__file__).parent
    with _ship_lock:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
        ):
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = OwnedFolder(spark, f"{get_shared_root(spark).rstrip('/')}/wardmill")
        folder.remove_at_exit()
        folder.add_bytes(_ARCHIVE_NAME, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.location}/{_ARCHIVE_NAME}")


def make_row_udf(
    spark: SparkSession, func: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Wrap a row-wise function in an Arrow UDF.

    Values are transferred in Arrow batches and converted to Python objects one row at a time. The UDF is marked
    nondeterministic only to stop Spark from evaluating it twice, once for a filter and once for the projection.
    """
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_rowwise(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*[value.as_py() for value in row]) for row in zip(*columns)],
            arrow_type,
        )

    return arrow_udf(apply_rowwise, spark_type).asNondeterministic()


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's Arrow batches through a generator."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield rows as tuples, converting only one row to Python objects at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    """Group rows into Arrow batches bounded by both row count and total size of string and binary values."""

    def build_batch(batch_rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(batch_rows, pa.struct(schema)))

    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) for value in row if isinstance(value, bytes | str)
        )
        if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield build_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_batch(buffer)
