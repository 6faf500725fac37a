"""Parquet tables with atomic commits and snapshot reads.

Rows are written to a new folder and validated there. A small pointer file then lists the folders that make up
the table, and readers follow the latest pointer. Published files are never modified or deleted, so a failed
load, a lost executor or a slow reader cannot cause a partial read. Each table supports one writer at a time.

    <table>/data/<write>/[<partition>=<date>/]part-*.parquet
    <table>/versions/<number>.json
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardmill.sources.files import Folder
from wardmill.sources.spec import TableSpec


@dataclass(frozen=True)
class Version:
    """A published snapshot of a table. Version 0 means the table does not exist yet.

    ``run_id`` identifies the run that published it, and ``position`` is its offset in an incremental input.
    Both are committed atomically with the rows, so a restarted job can skip completed work.

    ``retired`` lists the files in ``folders`` that later loads have replaced. ``digits`` gives the precision of
    widened decimal columns, and ``basis`` records the lineage of the last full load.
    """

    number: int = 0
    folders: tuple[str, ...] = ()
    run_id: str | None = None
    position: int = 0
    columns: tuple[str, ...] = ()
    retired: tuple[str, ...] = ()
    highest_id: int = 0
    digits: Mapping[str, int] = field(default_factory=dict)
    basis: Mapping[str, int | str] = field(default_factory=dict)


def get_parent_folder(file: str) -> str:
    return file.rpartition("/")[0]


def parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


class StoredTable:
    """Reads a table and publishes its versions. Rows are written through a ``Load``."""

    def __init__(self, spark: SparkSession, spec: TableSpec, location: str):
        self.spark = spark
        self.spec = spec
        self.data_location = f"{location}/data"
        self._pointers = Folder(spark, f"{location}/versions")
        self._newest = Version()
        self._listed: tuple[Version, DataFrame] | None = None
        self._listing = Lock()

    def version(self) -> Version:
        if self._newest.number and not self._pointers.has(
            _format_pointer_name(self._newest.number + 1)
        ):
            return self._newest
        if pointer_names := self._pointers.names():
            self._newest = self._read_pointer(pointer_names[-1])
        return self._newest

    def publish(self, version: Version) -> None:
        """Commit a version. Raise ``FileExistsError`` if another job has already published the same number."""
        version = replace(version, columns=tuple(self.spec.columns))
        self._pointers.add_text(
            _format_pointer_name(version.number), json.dumps(asdict(version), indent=1)
        )
        self._newest = version

    def was_loaded(self) -> bool:
        return self.version().run_id is not None

    def create(self) -> None:
        """Publish an empty table if it does not exist."""
        if not self.version().number:
            self.publish(Version(number=1))

    def partitions(self) -> list[date]:
        return sorted(
            {parse_partition_date(folder) for folder in self.version().folders}
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. The result does not change when a later version is published."""
        with self._listing:
            version = self.version()
            if self._listed is None or self._listed[0] != version:
                self._listed = (version, self.read_version(version))
            return self._listed[1]

    def read_partitions(self, partitions: Collection[date]) -> DataFrame:
        """Read the given month or year partitions without listing the files of the others."""
        return self._read_some(
            lambda folder: parse_partition_date(folder) in partitions
        )

    def read_between(self, start: date | None, end: date | None) -> DataFrame:
        """Read the rows whose partitioning date is in the inclusive range. None leaves that side unbounded."""
        partitioning = self.spec.partitioning
        earliest = partitioning.period_of(start or date.min)
        latest = end or date.max
        df = self.read_partitions(
            [period for period in self.partitions() if earliest <= period <= latest]
        )
        date_col = col(partitioning.column)
        return df.filter(date_col.between(start or date_col, end or date_col))

    def read_written_since(self, number: int) -> DataFrame:
        """Read the files added after the given version number."""
        old_folders = (
            set(self._read_pointer(_format_pointer_name(number)).folders)
            if number
            else set()
        )
        return self._read_some(lambda folder: folder not in old_folders)

    def _read_some(self, predicate: Callable[[str], bool]) -> DataFrame:
        version = self.version()
        return self.read_version(
            replace(version, folders=tuple(filter(predicate, version.folders)))
        )

    def read_version(self, version: Version) -> DataFrame:
        """Read a version, published or not. Its ``folders`` may also list individual files."""
        spec = self.spec.with_digits(version.digits)
        folders = set(version.folders)
        active_files = self.files_beside(
            file for file in version.retired if get_parent_folder(file) in folders
        )
        paths = [
            f"{self.data_location}/{path}"
            for name in version.folders
            for path in active_files.get(name, [name])
        ]
        return (
            self.spark.read.schema(spec.schema).parquet(*paths)
            if paths
            else spec.empty(self.spark)
        )

    def files_beside(self, files: Iterable[str]) -> dict[str, list[str]]:
        """Map each parent folder of ``files`` to the other files it contains."""
        excluded_by_folder = defaultdict(set)
        for file in files:
            excluded_by_folder[get_parent_folder(file)].add(file)
        return {
            folder: sorted(
                {f"{folder}/{name}" for name in self._names_in(folder)} - excluded
            )
            for folder, excluded in excluded_by_folder.items()
        }

    def _names_in(self, folder: str) -> list[str]:
        return Folder(self.spark, f"{self.data_location}/{folder}").names()

    def fragments(self, small_bytes: int) -> list[str]:
        """List compaction candidates: files under ``small_bytes`` in partitions with at least two such files."""
        version = self.version()
        small_files = defaultdict(list)
        retired = set(version.retired)
        for folder in version.folders:
            for name, size in (
                Folder(self.spark, f"{self.data_location}/{folder}").sizes().items()
            ):
                if size < small_bytes and (file := f"{folder}/{name}") not in retired:
                    small_files[
                        parse_partition_date(folder) if self.spec.partitioning else None
                    ].append(file)
        return sorted(
            file for files in small_files.values() if len(files) > 1 for file in files
        )

    def superseded_folders(self) -> list[str]:
        """List the folders that the current version does not reference, for a retention policy to expire.

        This includes the folders of in-progress loads, so only sufficiently old folders are safe to expire.
        """
        folders = Folder(self.spark, self.data_location).names()
        if self.spec.partitioning:
            folders = [
                f"{write_dir}/{partition}"
                for write_dir in folders
                for partition in self._names_in(write_dir)
            ]
        active_folders = set(self.version().folders)
        return [
            f"{self.data_location}/{folder}"
            for folder in folders
            if folder not in active_folders
        ]

    def _read_pointer(self, name: str) -> Version:
        fields = json.loads(self._pointers.read_text(name))
        return Version(
            **{
                name: tuple(value) if isinstance(value, list) else value
                for name, value in fields.items()
            }
        )


def _format_pointer_name(number: int) -> str:
    return f"{number:012d}.json"
