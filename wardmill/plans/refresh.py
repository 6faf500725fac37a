"""Daily full refresh: reload the fact table from the sources, then rebuild the four reports from it."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, input_file_name, lit, when

from wardmill.functions.dates import month_of
from wardmill.functions.money import as_total, cost_total
from wardmill.operators.ordered import with_row_numbers
from wardmill.plans.changes import current_events
from wardmill.plans.encounters import build_partitioned_encounters, enrich_events
from wardmill.plans.journal import (
    ANALYTICS_JOURNAL,
    NO_CHANGE_ID,
    get_max_change_id,
    get_last_included_change_id,
)
from wardmill.plans.readmissions import numbered_readmissions
from wardmill.plans.summaries import (
    cost_summary,
    first_day_candidates,
    first_visits,
    specialty_counts,
)
from wardmill.session import run_concurrently
from wardmill.sources.inputs import Sources
from wardmill.sources.loads import Load
from wardmill.sources.schemas import (
    ANALYTICS_TABLES,
    COST_SUMMARY,
    FIRST_VISITS,
    LOAD_TIMESTAMP,
    LOOKUP_TABLES,
    MEDICAL_ENCOUNTERS,
    READMISSION_ANALYSIS,
    SOURCE_TABLES,
    SPECIALTY_COUNTS,
)
from wardmill.sources.spec import TableSpec, timestamp_literal
from wardmill.sources.warehouse import Run, Warehouse


def refresh_all(
    sources: Sources,
    run: Run,
    tables: Collection[TableSpec] = ANALYTICS_TABLES,
    *,
    one_by_one: bool = False,
    through_change: int | None = None,
    total_digits: int | None = None,
) -> None:
    """Reload the given analytics tables. Each is replaced atomically, or left unchanged if its load fails.

    Tables loaded by an earlier attempt of the same run are skipped. The reports are independent and load
    concurrently; ``one_by_one`` loads them sequentially and stops at the first failure.

    ``through_change`` is the last ``change_id`` included in the sources. Later changes in the journal are applied
    on top of them. By default, the sources are assumed to include every change applied so far.
    ``total_digits`` permanently widens the cost summary's ``total_cost``, for group totals of a trillion or more.
    """
    warehouse = run.warehouse
    warehouse.create_tables(ANALYTICS_TABLES)
    pending = [
        spec for spec in ANALYTICS_TABLES if spec in tables and not run.has_loaded(spec)
    ]

    fact_table = warehouse.table(MEDICAL_ENCOUNTERS)
    if MEDICAL_ENCOUNTERS in pending:
        reload_encounters(run, sources, through_change)
    report_loaders: dict[TableSpec, Callable[[Load, DataFrame], None]] = {
        COST_SUMMARY: partial(load_cost_summary, total_digits=total_digits),
        FIRST_VISITS: load_first_visits,
        READMISSION_ANALYSIS: load_readmissions,
        SPECIALTY_COUNTS: load_specialty_counts,
    }

    def reload_report(spec: TableSpec) -> None:
        with run.loading(spec, fact_table.version().position) as load:
            load.note_basis()
            report_loaders[spec](load, fact_table.read())

    report_jobs = [
        partial(reload_report, spec) for spec in pending if spec in report_loaders
    ]
    if one_by_one:
        for job in report_jobs:
            job()
    else:
        run_concurrently(warehouse.spark, report_jobs)


def reload_encounters(
    run: Run, sources: Sources, through_change: int | None = None
) -> None:
    """Reload the fact table and prune journal changes that are already included in the sources."""
    warehouse = run.warehouse
    journal = warehouse.table(ANALYTICS_JOURNAL)
    has_changes = bool(journal.version().folders)
    if through_change is None:
        last_included_id = get_last_included_change_id(warehouse, MEDICAL_ENCOUNTERS)
        through_change = max(
            last_included_id, get_max_change_id(warehouse, ANALYTICS_JOURNAL)
        )
    later_changes = journal.read().filter(col("change_id") > through_change)

    with run.loading(MEDICAL_ENCOUNTERS, position=journal.version().number) as load:
        # Validate the sources before any join, because a duplicate lookup key would fan out events.
        sources.require_keyed(SOURCE_TABLES)
        events = (
            current_events(sources.medical_events, later_changes)
            if has_changes
            else sources.medical_events
        )
        lookup_versions = {
            spec.name: warehouse.table(spec).version().number for spec in LOOKUP_TABLES
        }
        load.note_basis(
            change_id=through_change,
            version=load.table.version().number + 1,
            **lookup_versions,
        )
        encounters = build_partitioned_encounters(
            events, sources.lookups(), keys_like=sources.medical_events
        )
        load.overwrite(encounters, keyed=True, arranged=True)
    if has_changes:
        run.overwrite(ANALYTICS_JOURNAL, later_changes)


def load_cost_summary(
    load: Load, encounters: DataFrame, total_digits: int | None = None
) -> None:
    if total_digits:
        load.widen("total_cost", total_digits)
    summary = cost_summary(encounters, load.spec.field("total_cost").type)
    load.overwrite(
        with_row_numbers(summary, COST_SUMMARY.surrogate_id, COST_SUMMARY.key),
        keyed=True,
    )


def load_first_visits(load: Load, encounters: DataFrame) -> None:
    load.overwrite(first_visits(first_day_candidates(encounters)), keyed=True)


def load_readmissions(load: Load, stays: DataFrame) -> None:
    load.overwrite(numbered_readmissions(stays), keyed=True)


def load_specialty_counts(load: Load, encounters: DataFrame) -> None:
    """Upsert only the months present in ``encounters``, preserving the crosstab's older history."""
    load.upsert(specialty_counts(encounters))


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, date range and reconciliation total of each stored analytics table."""
    measures = {
        MEDICAL_ENCOUNTERS: ("admit_date", F.sum("total_cost")),
        COST_SUMMARY: ("summary_period", F.sum("total_cost")),
        FIRST_VISITS: ("first_visit_date", count("first_physician_id")),
        READMISSION_ANALYSIS: ("readmit_date", F.sum("days_to_readmit")),
        SPECIALTY_COUNTS: ("report_period", F.sum("total_encounters")),
    }
    table_totals = (
        warehouse.read(spec).agg(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            as_total(total).alias("control_total"),
        )
        for spec, (date_col, total) in measures.items()
    )
    return reduce(DataFrame.union, table_totals)


def encounter_layout(warehouse: Warehouse) -> DataFrame:
    """Return summary statistics and the file count for each month of the stored fact table."""
    stored = warehouse.table(MEDICAL_ENCOUNTERS).read()
    admit_month = month_of("admit_date").alias("admit_month")
    monthly_stats = stored.groupBy(admit_month).agg(
        count("*").alias("row_count"),
        count_distinct("patient_id").alias("patient_count"),
        F.min("admit_date").alias("first_admit_date"),
        F.max("admit_date").alias("last_admit_date"),
        cost_total().alias("total_cost"),
    )
    files = stored.select(admit_month, input_file_name().alias("file")).distinct()
    return monthly_stats.join(
        files.groupBy("admit_month").agg(count("*").alias("file_count")), "admit_month"
    )


def refreshed(
    spark: SparkSession,
    sources: Sources,
    target: str | None,
    tables: Collection[TableSpec] = ANALYTICS_TABLES,
) -> Warehouse:
    """Load the fact table and the given reports into ``target`` and return the warehouse.

    The sources are assumed to predate the entire change log.
    """
    warehouse = Warehouse(spark, target)
    refresh_all(
        sources,
        warehouse.start_run(),
        {MEDICAL_ENCOUNTERS, *tables},
        through_change=NO_CHANGE_ID,
    )
    return warehouse


def run_daily_refresh(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    run_id: str | None = None,
    through_change: int | None = None,
    total_digits: int | None = None,
) -> DataFrame:
    """Rebuild all five analytics tables and return their control totals. This is the scheduler's entry point.

    Pass the same ``run_id`` again to resume an interrupted refresh. See ``refresh_all`` for the other options.
    """
    warehouse = Warehouse(spark, target)
    run = warehouse.resume_run(run_id) if run_id else warehouse.start_run()
    refresh_all(
        Sources.in_folder(spark, source_dir),
        run,
        through_change=through_change,
        total_digits=total_digits,
    )
    return control_totals(warehouse)


def _reload_table(
    spark: SparkSession,
    source_dir: str,
    target: str | None,
    spec: TableSpec,
    total_digits: int | None = None,
) -> Warehouse:
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    refresh_all(
        sources,
        warehouse.start_run(),
        {MEDICAL_ENCOUNTERS, spec},
        total_digits=total_digits,
    )
    return warehouse


def run_encounter_load(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Reload the fact table and return its stored rows."""
    return _reload_table(spark, source_dir, target, MEDICAL_ENCOUNTERS).read(
        MEDICAL_ENCOUNTERS
    )


def run_cost_summary_load(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    total_digits: int | None = None,
) -> DataFrame:
    """Reload the fact table and the cost summary, and return the stored summary."""
    return _reload_table(spark, source_dir, target, COST_SUMMARY, total_digits).read(
        COST_SUMMARY
    )


def run_first_visit_load(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Reload the fact table and the first visits, and return the stored visits."""
    return _reload_table(spark, source_dir, target, FIRST_VISITS).read(FIRST_VISITS)


def run_readmission_load(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Reload the fact table and the readmission pairs, and return the stored pairs."""
    return _reload_table(spark, source_dir, target, READMISSION_ANALYSIS).read(
        READMISSION_ANALYSIS
    )


def run_specialty_count_load(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Reload the fact table and the specialty crosstab, and return the stored crosstab."""
    return _reload_table(spark, source_dir, target, SPECIALTY_COUNTS).read(
        SPECIALTY_COUNTS
    )


def run_encounter_layout(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Reload the fact table and return statistics for each stored month."""
    return encounter_layout(
        _reload_table(spark, source_dir, target, MEDICAL_ENCOUNTERS)
    )


def run_recent_period_reload(
    spark: SparkSession,
    source_dir: str,
    target: str | None = None,
    since: date = date(2024, 10, 1),
) -> DataFrame:
    """Load the specialty crosstab, then reload only the months from ``since`` onward with the changes applied.

    ``since`` should be the first day of a month. Returns the stored crosstab with a ``load_number`` column indicating
    which of the two loads wrote each row.
    """
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)

    def load_crosstab(events: DataFrame) -> Run:
        run = warehouse.start_run()
        with run.loading(SPECIALTY_COUNTS) as load:
            load_specialty_counts(
                load, enrich_events(events, physicians=sources.physicians)
            )
        return run

    load_crosstab(sources.medical_events)
    current = current_events(sources.medical_events, sources.event_changes)
    second_run = load_crosstab(current.filter(col("admit_date") >= since))

    is_reloaded = col(LOAD_TIMESTAMP.name) == timestamp_literal(second_run.load_time)
    stored = warehouse.table(SPECIALTY_COUNTS).read()
    return stored.withColumn("load_number", when(is_reloaded, 2).otherwise(1)).drop(
        LOAD_TIMESTAMP.name
    )
