"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from wardmill.plans.refresh import refreshed
from wardmill.session import HEAVY_KEY_ROWS
from wardmill.sources import schemas
from wardmill.sources.inputs import Sources
from wardmill.sources.warehouse import Warehouse

INPUT_TABLES = (
    *schemas.SOURCE_TABLES,
    *schemas.FEEDS,
    schemas.CODE_SPELLINGS,
    schemas.FISCAL_PERIODS,
)

# Force large-data query plans on small inputs: no broadcast joins, a low skew threshold, and multiple partitions.
LARGE_DATA_CONF = {
    HEAVY_KEY_ROWS: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def day(offset):
    """Convert a day offset from 2024-01-01 to a date. Dates and None are returned unchanged."""
    return date(2024, 1, 1) + timedelta(offset) if isinstance(offset, int) else offset


def timestamp_at_hour(offset):
    return None if offset is None else datetime(2025, 1, 1) + timedelta(hours=offset)


def make_event(
    event_id, patient_id=1, admit=0, discharge=None, cost=None, **extra_fields
):
    return {
        "event_id": event_id,
        "patient_id": patient_id,
        "admit_date": day(admit),
        "discharge_date": day(discharge),
        "total_cost": None if cost is None else Decimal(str(cost)),
        **extra_fields,
    }


def make_change(change_id, event, deleted=False, arrival=None):
    received_at = timestamp_at_hour(change_id if arrival is None else arrival)
    return {
        "change_id": change_id,
        "received_at": received_at,
        "is_deleted": deleted,
        **event,
    }


def make_staged_line(line_id, **overrides):
    """Build a staged line from valid defaults and the given overrides."""
    defaults = {
        "delivery_id": 1,
        "event_id": line_id,
        "patient_id": 1,
        "admit_date": "2024-01-01",
    }
    return {
        "line_id": line_id,
        "received_at": timestamp_at_hour(line_id),
        **defaults,
        **overrides,
    }


def physician(
    physician_id, specialty=None, first_name="Ada", last_name="Vane", **extra_fields
):
    names = {"first_name": first_name, "last_name": last_name}
    return {
        "physician_id": physician_id,
        "specialty": specialty,
        **names,
        **extra_fields,
    }


def create_arrow_table(spec, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(spec.schema))


def table(spark, spec, records):
    """Create a DataFrame with the table's schema. Columns missing from a record are null."""
    return (
        spark.createDataFrame(create_arrow_table(spec, records), spec.schema)
        if records
        else spec.empty(spark)
    )


def create_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def create_sources(spark, **records):
    return Sources(lambda spec: table(spark, spec, records.get(spec.name, [])))


def write_tables(source_dir: Path, records) -> str:
    """Write all input tables to a source directory and return its path. Tables without records are empty."""
    source_dir.mkdir(exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(spec, records.get(spec.name, [])),
            source_dir / f"{spec.name}.parquet",
        )
    return str(source_dir)


def _sort_rows(records):
    return sorted(
        map(tuple, records),
        key=lambda record: [(value is None, value) for value in record],
    )


def rows(df, *columns):
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def values(df, column):
    return [value for (value,) in rows(df, column)]


def run_sql(sql, source_dir):
    """Run a DuckDB query over a source directory and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for file in Path(source_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        result = connection.sql(sql)
        return list(result.columns), _sort_rows(result.fetchall())


def expected_from_sql(sql, source_dir):
    """Return the ``run_sql`` result with floats wrapped in ``pytest.approx`` to tolerate rounding errors."""
    columns, records = run_sql(sql, source_dir)
    return columns, [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in record
        )
        for record in records
    ]


def assert_matches_sql(df, sql, source_dir):
    columns, expected = expected_from_sql(sql, source_dir)
    assert df.columns == columns
    assert rows(df) == expected


def assert_equals_full_refresh(warehouse, sources):
    """Read through a new handle, so that only what was published counts."""
    actual = Warehouse(warehouse.spark, warehouse.root)
    expected = refreshed(warehouse.spark, sources, None)
    for spec in schemas.ANALYTICS_TABLES:
        columns = [name for name in spec.public_columns if name != spec.surrogate_id]
        assert rows(actual.read(spec), *columns) == rows(
            expected.read(spec), *columns
        ), spec.name
        if spec.surrogate_id:
            ids = values(actual.read(spec), spec.surrogate_id)
            assert len(set(ids)) == len(ids)


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def side_by_side(request, parameter, work):
    """Run ``work`` concurrently on the parameter value of each selected test that uses the calling fixture.

    A single small Spark job leaves most cores idle. Yields a function that waits for and returns a value's result.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            value: pool.submit(work, value)
            for value in (test.callspec.params[parameter] for test in tests)
        }
        yield lambda value: futures[value].result()
        pool.shutdown(cancel_futures=True)


class Outage(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def outage_before_publishing(warehouse, spec):
    """Simulate a crash after a table's files are written but before they are published."""

    def fail_publish(version):
        raise Outage(f"lost the application before {spec.name} was published")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warehouse.table(spec), "publish", fail_publish)
        yield
