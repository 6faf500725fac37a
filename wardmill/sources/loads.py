"""Write operations for stored tables. Each one stages the rows, validates them, then publishes a new version."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, expr, lit, substring_index

from wardmill.operators.lookup import hint_build_side, sparse_lookup
from wardmill.operators.ordered import with_row_numbers
from wardmill.operators.sieve import BloomFilter
from wardmill.operators.skew import fits_in_memory
from wardmill.sources.constraints import (
    LoadRejected,
    require_keyed,
    build_row_rules,
    violations,
)
from wardmill.sources.files import OwnedFolder
from wardmill.sources.scratch import materialize
from wardmill.sources.tables import StoredTable, Version, get_parent_folder

Rewrite = Callable[[DataFrame], DataFrame]

FILE_PATH_COLUMN = "_stored_in"


def collect_file_paths(df: DataFrame) -> list[str]:
    """Return the sorted, distinct file paths from a DataFrame produced by ``Load.located``."""
    return sorted(file for (file,) in df.select(FILE_PATH_COLUMN).distinct().collect())


class Load:
    """A single change to one table. Get an instance from ``Run.loading`` and call one of its write methods.

    Not-null and length constraints are validated in the same pass that writes the rows. Checking key uniqueness
    requires a shuffle, so ``overwrite`` and ``append`` skip it when ``keyed`` indicates that the keys are unique by
    construction. The other methods assume unique keys.
    """

    def __init__(
        self,
        table: StoredTable,
        run_id: str,
        load_time: datetime,
        position: int | None = None,
    ):
        self.table = table
        self.rows_written = 0
        self.counts: dict[str, int] = {}
        self._load_time = load_time
        base_version = table.version()
        position = base_version.position if position is None else position
        self._next = replace(
            base_version,
            number=base_version.number + 1,
            run_id=run_id,
            position=position,
        )
        self.spec = table.spec.with_digits(base_version.digits)

    def widen(self, column: str, precision: int) -> None:
        """Set a decimal column's precision for this and later versions. Only an ``overwrite`` may follow."""
        self._next = replace(
            self._next, digits={**self._next.digits, column: precision}
        )
        self.spec = self.spec.with_digits(self._next.digits)

    def note_basis(self, **basis: int) -> None:
        """Mark this as a full load and record its input lineage."""
        self._next = replace(self._next, basis={"run_id": self._next.run_id, **basis})

    def with_new_ids(self, df: DataFrame) -> DataFrame:
        """Assign sequential surrogate IDs after the current maximum, if the table has a surrogate ID column."""
        if not (id_col := self.spec.surrogate_id):
            return df
        return with_row_numbers(df, id_col).withColumn(
            id_col, col(id_col) + self._next.highest_id
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, filling missing columns with defaults or this load's timestamp."""
        return self.spec.conform(df, self._load_time)

    def overwrite(
        self, df: DataFrame, *, keyed: bool = False, arranged: bool = False
    ) -> None:
        """Overwrite the table. Set ``arranged`` to skip the shuffle if ``df`` already has its range partitioning."""
        df = self.conform(df) if arranged else self._arranged(df)
        self._store(
            df, replace(self._next, folders=(), retired=(), highest_id=0), not keyed
        )

    def append(self, df: DataFrame, *, keyed: bool = False) -> None:
        """Append rows. The whole batch is rejected if a key is duplicated within it or already exists in the table."""
        self._store(self._arranged(df), self._next, check_key=not keyed)

    def append_unseen(self, df: DataFrame) -> None:
        """Append only the rows whose key does not already exist in the table."""
        self.append(
            df.join(self.table.read(), list(self.spec.key), "left_anti"), keyed=True
        )

    def upsert(self, df: DataFrame) -> None:
        """Upsert by key: replace matching rows, insert new ones and leave the rest unchanged."""
        if self._next.folders:
            updates_df = materialize(self.conform(df))
            self.replace_keys(updates_df, updates_df)
            self.counts["upserted"] = updates_df.count()
        else:
            self.overwrite(df, keyed=True)
            self.counts["upserted"] = self.rows_written

    def replace_keys(
        self,
        deletes_df: DataFrame,
        inserts_df: DataFrame,
        scan_df: DataFrame | None = None,
    ) -> None:
        """Atomically delete the rows whose key appears in ``deletes_df`` and insert ``inserts_df``."""
        key_cols = list(self.spec.key)
        keys_df = deletes_df.select(key_cols)

        def delete_and_insert(target_df: DataFrame) -> DataFrame:
            return target_df.join(
                hint_build_side(keys_df), key_cols, "left_anti"
            ).unionByName(self.conform(inserts_df))

        files = self.files_holding(
            lambda df: sparse_lookup(df, keys_df, key_cols, how="left_semi"), scan_df
        )
        self.rewrite(files, delete_and_insert, only=keys_df)

    def files_holding(
        self, row_filter: Rewrite, scan_df: DataFrame | None = None
    ) -> list[str]:
        """Return the files with rows that pass ``row_filter``. ``scan_df`` limits the search to that table scan."""
        target_df = self.table.read() if scan_df is None else scan_df
        return (
            collect_file_paths(row_filter(self.located(target_df)))
            if target_df.inputFiles()
            else []
        )

    def located(self, df: DataFrame) -> DataFrame:
        """Add each row's relative file path to a scan of the table, as ``FILE_PATH_COLUMN``."""
        path = col("_metadata.file_path") if df.inputFiles() else lit("")
        return df.withColumn(
            FILE_PATH_COLUMN,
            substring_index(path, "/", -3 if self.spec.partitioning else -2),
        )

    def rewrite(
        self,
        files: Collection[str],
        transform: Rewrite,
        *,
        only: DataFrame | None = None,
        in_place: bool = False,
    ) -> None:
        """Rewrite the given files by applying ``transform`` to their rows. All other files are unchanged.

        If the transform affects only rows matching the column values in ``only``, the others are copied without a
        shuffle. ``in_place`` skips the shuffle for all rows; the transform must then neither shuffle nor modify a
        partitioning or clustering column.
        """
        target_df = self.table.read_version(
            replace(self._next, folders=tuple(files), retired=())
        )
        if in_place:
            output_df = self.conform(transform(target_df))
        elif (
            only is None
            or not files
            or fits_in_memory(target_df if self.spec.cluster_by else only)
        ):
            output_df = self._arranged(transform(target_df))
        else:
            may_match = BloomFilter.of(only).may_hold(*only.columns)
            output_df = self._arranged(transform(target_df.filter(may_match))).union(
                target_df.filter(~may_match)
            )
        retired = (*self._next.retired, *files)
        empty_folders = {
            folder
            for folder, live_files in self.table.files_beside(retired).items()
            if not live_files
        }
        pending = replace(
            self._next,
            folders=tuple(
                folder for folder in self._next.folders if folder not in empty_folders
            ),
            retired=tuple(
                file for file in retired if get_parent_folder(file) not in empty_folders
            ),
        )
        self._store(output_df, pending, check_key=False)

    def keep(self) -> None:
        """Publish a metadata-only version to record that the table has reached this load's position."""
        self.table.publish(self._next)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and, if the table is clustered, range-partition it for writing."""
        df = self.conform(df)
        partition_cols = self._periods()
        # The sort order ends with the key, so range partitioning also splits a skewed month or patient evenly.
        return (
            df.repartitionByRange(*partition_cols.values(), *self.spec.cluster_by)
            if self.spec.cluster_by
            else df
        )

    def _periods(self) -> dict[str, Column]:
        partitioning = self.spec.partitioning
        return {partitioning.name: partitioning.expression()} if partitioning else {}

    def _store(self, df: DataFrame, pending: Version, check_key: bool) -> None:
        staging_folder = OwnedFolder(self.table.spark, self.table.data_location)
        try:
            self.rows_written, max_id = self._write(df, staging_folder.location)
            if self.spec.partitioning:
                added = [
                    f"{staging_folder.name}/{name}" for name in staging_folder.names()
                ]
            else:
                added = [staging_folder.name] if self.rows_written else []
            version = replace(
                pending,
                folders=(*pending.folders, *added),
                highest_id=max(pending.highest_id, max_id),
            )
            if check_key:
                require_keyed(
                    {self.spec: self.table.read_version(version).select(*self.spec.key)}
                )
        except Exception:
            staging_folder.remove()
            raise
        self.table.publish(version)

    def _write(self, df: DataFrame, location: str) -> tuple[int, int]:
        """Write ``df`` in the table's layout, and return the row count and the maximum surrogate ID."""
        partition_cols = self._periods()
        df = df.withColumns(partition_cols)
        sort_cols = [*partition_cols, *self.spec.cluster_by]

        rules = build_row_rules(self.spec)
        observation = Observation()
        violation_exprs = (f"count_if({predicate})" for predicate in rules.values())
        metric_exprs = [
            "count(*)",
            f"coalesce(max({self.spec.surrogate_id or 0}), 0)",
            *violation_exprs,
        ]
        df = df.observe(
            observation, expr(f"array({', '.join(metric_exprs)}) AS counts")
        )
        if sort_cols:
            df = df.sortWithinPartitions(*sort_cols)
        df.write.mode("append").partitionBy(*partition_cols).parquet(location)

        row_count, max_id, *violation_counts = observation.get["counts"]
        if row_violations := violations(self.spec, rules, violation_counts):
            raise LoadRejected(row_violations)
        return row_count, max_id
