"""Initialize a warehouse and load its source layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wardmill.session import run_concurrently
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import ANALYTICS_TABLES, SOURCE_TABLES
from wardmill.sources.spec import TableSpec
from wardmill.sources.warehouse import Warehouse


def load_source_layer(
    sources: Sources, warehouse: Warehouse, tables: Sequence[TableSpec] = SOURCE_TABLES
) -> None:
    """Create the ten source and analytics tables if missing, then append the inputs to ``tables``.

    An input is rejected entirely if it has a duplicate key, a missing required value or an over-length string.
    """
    warehouse.create_tables((*SOURCE_TABLES, *ANALYTICS_TABLES))
    run = warehouse.start_run()

    def append_source(spec: TableSpec) -> None:
        with run.loading(spec) as load:
            load.append(sources[spec])

    run_concurrently(warehouse.spark, [partial(append_source, spec) for spec in tables])


def seed_source_table(sources: Sources, warehouse: Warehouse, spec: TableSpec) -> None:
    """Run the initial load of a source table that has never been loaded, so that jobs can then update it."""
    if not warehouse.table(spec).was_loaded():
        with warehouse.start_run().loading(spec) as load:
            load.append(sources[spec])


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name and row count of each table."""
    counts = (
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def run_source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows in each of the five inputs, for validating a load."""
    sources = Sources.in_folder(spark, source_dir)
    return row_counts({spec.name: sources[spec] for spec in SOURCE_TABLES})


def run_source_layer_load(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load the five source tables and return the number of rows stored in each."""
    warehouse = Warehouse(spark, target)
    load_source_layer(Sources.in_folder(spark, source_dir), warehouse)
    return row_counts({spec.name: warehouse.read(spec) for spec in SOURCE_TABLES})
