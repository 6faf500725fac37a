"""The warehouse, which stores tables in one folder per layer, and the runs that load them."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardmill.sources.audit import (
    FAILED,
    LOAD_AUDIT,
    LOADED,
    AuditEntry,
    AuditLog,
    utc_now,
)
from wardmill.sources.loads import Load
from wardmill.sources.scratch import create_scratch_folder, scratch_scope
from wardmill.sources.spec import TableSpec
from wardmill.sources.tables import StoredTable

SMALL_FILE_BYTES = 8 << 20


class Warehouse:
    """Stores tables under ``root``, or by default in a scratch folder that lasts as long as the application."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or create_scratch_folder(spark)).rstrip("/")
        self.audit = AuditLog(spark, self.location(LOAD_AUDIT.layer, LOAD_AUDIT.name))
        self._tables: dict[TableSpec, StoredTable] = {}

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def table(self, spec: TableSpec) -> StoredTable:
        if spec not in self._tables:
            self._tables[spec] = StoredTable(
                self.spark, spec, self.location(spec.layer, spec.name)
            )
        return self._tables[spec]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table without its load timestamp and other internal columns."""
        return (
            self.table(spec)
            .read()
            .drop(*[field.name for field in spec.fields if field.internal])
        )

    def create_tables(self, specs: Iterable[TableSpec]) -> None:
        """Create the tables that do not exist yet."""
        for spec in specs:
            self.table(spec).create()

    def register_views(self, specs: Iterable[TableSpec]) -> None:
        """Register each table's current snapshot as a temporary view of the same name for ``spark.sql``."""
        for spec in specs:
            self.table(spec).read().createOrReplaceTempView(spec.name)

    def start_run(self, run_id: str | None = None) -> Run:
        return Run(self, run_id or uuid.uuid4().hex)

    def resume_run(self, run_id: str) -> Run:
        """Start the next attempt of a run, or the first if it has never been attempted."""
        return Run(self, run_id, attempt=self.audit.attempts(run_id) + 1)

    def compact(self, spec: TableSpec, small_bytes: int = SMALL_FILE_BYTES) -> int:
        """Compact the small files created by appends, and return the number of rows rewritten.

        Larger files, and partitions with only one small file, are skipped, so the cost scales with the appended data
        rather than the size of the table. Rows, ids and load timestamps are preserved.
        """
        if not (small_files := self.table(spec).fragments(small_bytes)):
            return 0
        with self.start_run().loading(spec) as load:
            load.counts["merged_files"] = len(small_files)
            load.rewrite(
                small_files, lambda df: df if spec.cluster_by else df.hint("rebalance")
            )
        return load.rows_written


@dataclass(frozen=True)
class Run:
    """One attempt at a set of loads. They share a load timestamp, and each is logged to the audit table."""

    warehouse: Warehouse
    run_id: str
    attempt: int = 1
    load_time: datetime = field(default_factory=utc_now)

    @contextmanager
    def loading(self, spec: TableSpec, position: int | None = None) -> Iterator[Load]:
        """Wrap all the work for one table in an audited ``Load``. Errors in the block are logged and re-raised."""
        load = Load(self.warehouse.table(spec), self.run_id, self.load_time, position)
        try:
            with scratch_scope():
                yield load
        except Exception as error:
            self._record_failure(load.table, error)
            raise
        entry = AuditEntry(
            self.run_id, self.attempt, spec.name, LOADED, load.rows_written, load.counts
        )
        self.warehouse.audit.record(entry)

    def overwrite(self, spec: TableSpec, df: DataFrame) -> int:
        """Overwrite a table and return the number of rows written. The caller must guarantee unique keys."""
        with self.loading(spec) as load:
            load.overwrite(df, keyed=True)
        return load.rows_written

    def append_unseen(self, spec: TableSpec, df: DataFrame) -> int:
        """Append the rows whose key is not in the table yet, and return their count. Input keys must be unique."""
        with self.loading(spec) as load:
            load.append_unseen(df)
        return load.rows_written

    def has_loaded(self, spec: TableSpec) -> bool:
        """Return whether any attempt of this run performed the table's last full load, ignoring later changes."""
        return self.warehouse.table(spec).version().basis.get("run_id") == self.run_id

    def _record_failure(self, table: StoredTable, error: Exception) -> None:
        message = f"{type(error).__name__}: {error}".partition("\n\tat ")[0]
        try:
            published_count = table.read().count()
        except Exception as count_error:
            published_count = None
            error.add_note(
                f"Counting the rows of {table.spec.name} failed too: {count_error}"
            )
        self.warehouse.audit.record(
            AuditEntry(
                self.run_id,
                self.attempt,
                table.spec.name,
                FAILED,
                published_count,
                {},
                message,
            )
        )
