"""A job's input tables, read with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from wardmill.sources import schemas
from wardmill.sources.constraints import require_keyed
from wardmill.sources.extracts import read_extract
from wardmill.sources.spec import TableSpec
from wardmill.sources.warehouse import Warehouse


def _table_property(spec: TableSpec) -> property:
    return property(lambda sources: sources[spec], doc=f"The rows of {spec.name}.")


class Sources:
    """Opens input tables lazily and reuses their DataFrames, so every step of a job sees the same files."""

    medical_events = _table_property(schemas.MEDICAL_EVENTS)
    patients = _table_property(schemas.PATIENTS)
    physicians = _table_property(schemas.PHYSICIANS)
    admission_types = _table_property(schemas.ADMISSION_TYPES)
    discharge_types = _table_property(schemas.DISCHARGE_TYPES)
    staged_events = _table_property(schemas.STAGED_EVENTS)
    event_changes = _table_property(schemas.EVENT_CHANGES)
    physician_changes = _table_property(schemas.PHYSICIAN_CHANGES)
    patient_feed = _table_property(schemas.PATIENT_FEED)
    code_spellings = _table_property(schemas.CODE_SPELLINGS)
    fiscal_periods = _table_property(schemas.FISCAL_PERIODS)

    def __init__(self, open_table: Callable[[TableSpec], DataFrame]):
        self._open_table = open_table
        self._opened: dict[str, DataFrame] = {}
        self._checked: set[TableSpec] = set()

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> Sources:
        """Read each table from a file or folder named ``<table>.<file_format>``."""
        return cls(
            lambda spec: read_extract(
                spark, spec, f"{folder}/{spec.name}.{file_format}", file_format
            )
        )

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Read each table from the table or view of the same name in a catalog database."""
        return cls(lambda spec: spark.table(f"{database}.{spec.name}").to(spec.schema))

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> Sources:
        """Read each table from the warehouse's source layer."""
        return cls(warehouse.read)

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy of these sources with the named tables overridden by the given DataFrames."""
        return Sources(
            lambda spec: overrides[spec.name] if spec.name in overrides else self[spec]
        )

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        if spec.name not in self._opened:
            self._opened[spec.name] = self._open_table(spec)
        return self._opened[spec.name]

    def lookups(self) -> dict[str, DataFrame]:
        """Return the four lookup tables used to enrich events, keyed by name."""
        return {spec.name: self[spec] for spec in schemas.LOOKUP_TABLES}

    def require_keyed(self, specs: Iterable[TableSpec]) -> None:
        """Raise ``LoadRejected`` on duplicate keys or nulls in a required column. Each table is validated once."""
        if unchecked := {
            spec: self[spec] for spec in specs if spec not in self._checked
        }:
            require_keyed(unchecked)
            self._checked.update(unchecked)
