"""Test helpers for inspecting Spark shuffles."""

from __future__ import annotations

import os
from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


class Shuffle(NamedTuple):
    columns: set[str]
    rows: int
    partitions: int


def _seq_to_list(sequence):
    return [sequence.apply(index) for index in range(sequence.size())]


def _find_shuffles(node):
    if node.nodeName() == "Exchange":
        columns = {column.name() for column in _seq_to_list(node.output())}
        yield Shuffle(
            columns,
            node.metrics().apply("shuffleRecordsWritten").value(),
            node.numPartitions(),
        )
    for child in _seq_to_list(node.children()):
        yield from _find_shuffles(child)


def collect_shuffles(df) -> list[Shuffle]:
    """Execute the DataFrame's plan and return its shuffles. Adaptive query execution must be disabled."""
    plan = df.select("*")._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return list(_find_shuffles(plan))


@contextmanager
def shuffles_of_writes():
    """Yield a list that records the shuffles of every ``parquet`` or ``saveAsTable`` write inside the block."""
    shuffles = []

    def wrap_write(method):
        def wrapper(writer, *args, **kwargs):
            shuffles.extend(collect_shuffles(writer._df))
            return method(writer, *args, **kwargs)

        return wrapper

    methods = {
        name: wrap_write(getattr(DataFrameWriter, name))
        for name in ("parquet", "saveAsTable")
    }
    with patch.multiple(DataFrameWriter, **methods):
        yield shuffles


def moved(shuffles, *columns) -> int:
    """Return the total row count of the shuffles that include all the given columns."""
    return sum(
        shuffle.rows for shuffle in shuffles if shuffle.columns.issuperset(columns)
    )


def list_shuffle_files(spark) -> set[str]:
    """Return the names of a local session's shuffle files on disk."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    names = (
        name
        for local_dir in local_dirs
        for *_, files in os.walk(local_dir)
        for name in files
    )
    return {name for name in names if name.startswith("shuffle_")}
