"""The audit table, with one row per load attempt."""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import MapType

from wardmill.sources.files import Folder
from wardmill.sources.schemas import BIGINT, INT, TEXT, TIMESTAMP
from wardmill.sources.spec import Field, TableSpec

logger = logging.getLogger(__name__)

LOADED = "loaded"
FAILED = "failed"

LOAD_AUDIT = TableSpec(
    "audit",
    "load_audit",
    (
        Field("run_id", TEXT),
        Field("attempt", INT),
        Field("table_name", TEXT),
        Field("status", TEXT),
        Field("row_count", BIGINT),
        Field("counts", MapType(TEXT, BIGINT)),
        Field("error_message", TEXT),
        Field("logged_at", TIMESTAMP),
    ),
    key=("run_id", "attempt", "table_name", "logged_at"),
)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class AuditEntry:
    """One load attempt. ``row_count`` is the number of rows written or, after a failure, the number still published."""

    run_id: str
    attempt: int
    table_name: str
    status: str
    row_count: int | None
    counts: dict[str, int] = field(default_factory=dict)
    error_message: str | None = None
    logged_at: datetime = field(default_factory=utc_now)


class AuditLog:
    """Stores entries as JSON files. Writing runs no Spark job, so logging still works when the cluster is failing."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._latest: dict[str, str] = {}

    def record(self, entry: AuditEntry) -> None:
        line = json.dumps(asdict(entry), default=datetime.isoformat)
        logger.log(
            logging.INFO if entry.status == LOADED else logging.ERROR, "%s", line
        )
        file_name = f"{entry.logged_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}.json"
        self._folder.add_text(file_name, line + "\n")
        self._latest[entry.table_name] = f"{self._folder.location}/{file_name}"

    def read(self) -> DataFrame:
        return self._entries([self._folder.location] if self._folder.exists() else [])

    def latest(self) -> DataFrame:
        """Return the latest entry that this instance recorded for each table, without scanning the full log."""
        return self._entries(list(self._latest.values()))

    def _entries(self, paths: list[str]) -> DataFrame:
        if not paths:
            return LOAD_AUDIT.empty(self._spark)
        return self._spark.read.schema(LOAD_AUDIT.schema).json(paths, mode="FAILFAST")

    def attempts(self, run_id: str) -> int:
        """Return the number of attempts recorded for the run."""
        return (
            self.read().filter(col("run_id") == run_id).agg(F.max("attempt")).first()[0]
            or 0
        )
