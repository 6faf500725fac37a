"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardmill.sources.files import OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    if root := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardmill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the enclosing ``scratch_scope`` ends, or else at application exit."""
    folder = OwnedFolder(spark, f"{get_shared_root(spark).rstrip('/')}/wardmill")
    folder.remove_at_exit()
    if (scoped_folders := _scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in a long-running job."""
    scoped_folders: list[OwnedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage.

    Writes to Parquet instead of calling ``checkpoint()`` so that downstream steps can prune columns and
    choose a join strategy based on the actual data size.
    """
    location = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
