"""Command-line interface for scheduled jobs. Exits with status 1 if a load is rejected.

Incremental commands return their audit entries, since control totals would require a full table scan.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

import wardmill
from wardmill.identity.merges import merge_registrations
from wardmill.plans.incremental import analytics_follower
from wardmill.plans.journal import ANALYTICS_JOURNAL, SOURCE_JOURNAL, get_max_change_id
from wardmill.plans.refresh import control_totals, refresh_all
from wardmill.plans.restatement import apply_lookup_changes
from wardmill.plans.source_layer import load_source_layer, row_counts
from wardmill.quality.staleness import reconcile_warehouse
from wardmill.quality.warehouse_audit import audit_warehouse
from wardmill.reports.publishing import REPORTING_TABLES, publish_reports, report_totals
from wardmill.reports.stored import ENCOUNTER_REPORTS, build_report_from_warehouse
from wardmill.session import build_session
from wardmill.sources.constraints import LoadRejected
from wardmill.sources.extracts import READ_OPTIONS, read_extract, write_extract
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import (
    ANALYTICS_TABLES,
    EVENT_CHANGES,
    PATIENT_FEED,
    PHYSICIAN_CHANGES,
    SOURCE_TABLES,
)
from wardmill.sources.warehouse import SMALL_FILE_BYTES, Warehouse
from wardmill.streaming.changes import start_change_stream
from wardmill.streaming.runner import read_stream

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_JOB_PREFIX = "run_"
_JOB_PACKAGES = (
    "identity",
    "models",
    "plans",
    "quality",
    "reports",
    "staging",
    "streaming",
)
_ANALYTICS_BY_NAME = {spec.name: spec for spec in ANALYTICS_TABLES}


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the ``run_<name>(spark, source_dir)`` jobs for the hospital tables, keyed by name."""
    packages = [importlib.import_module(f"wardmill.{name}") for name in _JOB_PACKAGES]
    modules = [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in packages
        for module_info in pkgutil.iter_modules(package.__path__)
    ]
    return {
        name.removeprefix(_JOB_PREFIX): job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if name.startswith(_JOB_PREFIX)
    }


def _load_sources(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Create the warehouse tables and append the input data to the five source tables."""
    warehouse = Warehouse(spark, options.target)
    load_source_layer(_resolve_sources(warehouse, options), warehouse)
    return row_counts({spec.name: warehouse.read(spec) for spec in SOURCE_TABLES})


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the analytics tables."""
    warehouse = Warehouse(spark, options.target)
    run = (
        warehouse.resume_run(options.run_id)
        if options.run_id
        else warehouse.start_run()
    )
    tables = [_ANALYTICS_BY_NAME[name] for name in options.tables]
    if options.through_change is None and not options.source:
        # The stored source layer only reflects the changes recorded in its own journal.
        options.through_change = get_max_change_id(warehouse, SOURCE_JOURNAL)
    refresh_kwargs = {
        name: getattr(options, name)
        for name in ("one_by_one", "through_change", "total_digits")
    }
    refresh_all(_resolve_sources(warehouse, options), run, tables, **refresh_kwargs)
    return control_totals(warehouse)


def _apply_changes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply one batch of event changes to the analytics tables."""
    warehouse = Warehouse(spark, options.target)
    changes = read_extract(spark, EVENT_CHANGES, options.changes, options.format)
    analytics_follower(_resolve_sources(warehouse, options), warehouse).apply(
        changes, options.batch_id
    )
    return warehouse.audit.latest()


def _stream_changes(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Stream event changes from a landing folder into the analytics tables."""
    warehouse = Warehouse(spark, options.target)
    changes = read_stream(
        spark, EVENT_CHANGES, options.inbox, options.format, options.files_per_batch
    )
    follower = analytics_follower(_resolve_sources(warehouse, options), warehouse)
    start_change_stream(changes, follower, options.every).awaitTermination()
    return warehouse.audit.latest()


def _apply_lookup_changes(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    """Propagate physician changes and patient messages to the analytics tables."""
    warehouse = Warehouse(spark, options.target)
    feeds = [
        read_extract(spark, spec, path, options.format) if path else spec.empty(spark)
        for spec, path in (
            (PHYSICIAN_CHANGES, options.physicians),
            (PATIENT_FEED, options.patients),
        )
    ]
    apply_lookup_changes(
        warehouse.start_run(), _resolve_sources(warehouse, options), *feeds
    )
    return warehouse.audit.latest()


def _merge_patients(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reassign encounters from duplicate registrations to each patient's master registration."""
    warehouse = Warehouse(spark, options.target)
    merge_registrations(warehouse.start_run(), _resolve_sources(warehouse, options))
    return warehouse.audit.latest()


def _publish_reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the reporting layer from the stored analytics tables."""
    warehouse = Warehouse(spark, options.target)
    publish_reports(warehouse.start_run())
    return report_totals(warehouse)


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build one report from the stored encounters, including all changes applied so far."""
    return build_report_from_warehouse(
        Warehouse(spark, options.target), options.name, options.since, options.until
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact the small files left by change batches in the source and analytics tables and their journals."""
    warehouse = Warehouse(spark, options.target)
    for spec in (*SOURCE_TABLES, *ANALYTICS_TABLES, SOURCE_JOURNAL, ANALYTICS_JOURNAL):
        warehouse.compact(spec, options.small_bytes)
    return warehouse.audit.latest()


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare the analytics tables with the sources, without writing to either."""
    warehouse = Warehouse(spark, options.target)
    sources = _resolve_sources(warehouse, options)
    if options.by_month:
        return reconcile_warehouse(warehouse, sources.medical_events)
    return audit_warehouse(warehouse, sources)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Query the stored source, analytics and reporting tables, and load_audit, with Spark SQL."""
    warehouse = Warehouse(spark, options.target)
    warehouse.register_views((*SOURCE_TABLES, *ANALYTICS_TABLES, *REPORTING_TABLES))
    warehouse.audit.read().createOrReplaceTempView("load_audit")
    return spark.sql(options.query)


def _job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a report, check, model or end-to-end load on a folder of Parquet tables."""
    job_kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_optional_params(options.job)
    }
    return options.job(spark, options.source, **job_kwargs)


def _get_optional_params(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a job's optional parameters, such as its ``target`` warehouse or a cutoff date."""
    return list(inspect.signature(job).parameters.values())[2:]


def _resolve_sources(warehouse: Warehouse, options: argparse.Namespace) -> Sources:
    if options.source:
        return Sources.in_folder(warehouse.spark, options.source, options.format)
    return Sources.in_warehouse(warehouse)


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("%", "%%")


def _build_parser() -> argparse.ArgumentParser:
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its start",
    )
    output.add_argument("--output-format", choices=READ_OPTIONS, default="parquet")

    parser = argparse.ArgumentParser(prog="wardmill", description=wardmill.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_help_summary(action), parents=[output]
        )
        subparser.add_argument("--target", required=True, help="the warehouse folder")
        subparser.set_defaults(action=action)
        return subparser

    def add_load_command(
        name: str, action: Command, needs_source: bool = False
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, action)
        help_suffix = "" if needs_source else " (default: the warehouse's source layer)"
        subparser.add_argument(
            "--source",
            required=needs_source,
            help=f"a folder of input tables{help_suffix}",
        )
        subparser.add_argument(
            "--format",
            choices=READ_OPTIONS,
            default="parquet",
            help="of all input files",
        )
        return subparser

    add_load_command("load-sources", _load_sources, needs_source=True)

    refresh = add_load_command("refresh", _refresh)
    refresh.add_argument(
        "--tables",
        nargs="+",
        choices=_ANALYTICS_BY_NAME,
        default=list(_ANALYTICS_BY_NAME),
    )
    refresh.add_argument(
        "--run-id", help="give the same id again to finish a refresh that stopped"
    )
    refresh.add_argument(
        "--one-by-one", action="store_true", help="stop at the first report that fails"
    )
    refresh.add_argument(
        "--through-change",
        type=int,
        help="the last change_id that --source includes (default: all applied so far)",
    )
    refresh.add_argument(
        "--total-digits",
        type=int,
        help="widen cost_summary.total_cost to up to 38 digits",
    )

    apply_changes = add_load_command("apply-changes", _apply_changes)
    apply_changes.add_argument(
        "--changes", required=True, help="a file or folder of event changes"
    )
    apply_changes.add_argument(
        "--batch-id", help="the batch's name in the journal and the audit table"
    )

    stream = add_load_command("stream-changes", _stream_changes)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which files of event changes land"
    )
    stream.add_argument(
        "--every", help="keep running and look at this interval, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)

    lookups = add_load_command("apply-lookup-changes", _apply_lookup_changes)
    lookups.add_argument("--physicians", help="a file or folder of physician changes")
    lookups.add_argument("--patients", help="a file or folder of patient messages")

    add_load_command("merge-patients", _merge_patients)
    add_command("publish-reports", _publish_reports)
    report = add_command("report", _report)
    report.add_argument(
        "name",
        choices=sorted(ENCOUNTER_REPORTS),
        metavar="NAME",
        help="one of %(choices)s",
    )
    report.add_argument(
        "--since", type=date.fromisoformat, help="the first day of admission to include"
    )
    report.add_argument(
        "--until", type=date.fromisoformat, help="the last day of admission to include"
    )
    compact = add_command("compact", _compact)
    compact.add_argument(
        "--small-bytes",
        type=int,
        default=SMALL_FILE_BYTES,
        help="merge files below this size",
    )
    audit = add_load_command("audit", _audit)
    audit.add_argument(
        "--by-month",
        action="store_true",
        help="only reconcile the monthly reports' totals",
    )
    add_command("sql", _sql).add_argument("query")

    job_parsers = subparsers.add_parser(
        "job", help=_get_help_summary(_job)
    ).add_subparsers(required=True, metavar="NAME")
    for name, job in jobs().items():
        subparser = job_parsers.add_parser(
            name,
            help=_get_help_summary(job),
            description=inspect.getdoc(job),
            parents=[output],
        )
        subparser.add_argument(
            "--source", required=True, help="a folder of input tables"
        )
        for param in _get_optional_params(job):
            type_hint = get_type_hints(job)[param.name]
            converter = {date: date.fromisoformat, int: int}.get(
                (*get_args(type_hint), type_hint)[0], str
            )
            flag = f"--{param.name.replace('_', '-')}"
            subparser.add_argument(
                flag, type=converter, default=param.default, help="default: %(default)s"
            )
        subparser.set_defaults(action=_job, job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(wardmill.__name__).setLevel(logging.INFO)
    try:
        result = options.action(build_session(), options)
    except LoadRejected as exc:
        print(f"Load rejected. {exc}", file=sys.stderr)
        return 1
    if options.output:
        write_extract(result, options.output, options.output_format)
    else:
        result.show(truncate=False)
    return 0
