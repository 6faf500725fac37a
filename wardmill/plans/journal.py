"""Apply batches of event changes (CDC) to stored tables through a journal.

Each batch is deduplicated and filtered to changes newer than those already seen for the same event. These are
appended to a journal table as one numbered entry, along with each event's previous patient and admission date.
The journal also retains deletes as tombstones, so late and replayed changes are dropped at this stage.

Each table then catches up with the journal and commits its position (the last applied entry number) together
with its data. After an interruption at any point, the next call resumes with the tables that are behind.
They apply all pending entries at once, so a later batch can correct a change that caused a load to fail.

A full refresh records the last change included in its sources as a high-water mark. Changes up to that mark are
removed from the journal and ignored if they are redelivered.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from wardmill.functions.dates import month_of
from wardmill.operators.lookup import IdSet, hint_build_side
from wardmill.plans.changes import split_into_arrival_batches, latest_changes
from wardmill.session import run_concurrently
from wardmill.sources.loads import Load, Rewrite
from wardmill.sources.schemas import (
    BIGINT,
    DATE,
    EVENT_CHANGES,
    MEDICAL_ENCOUNTERS,
    MEDICAL_EVENTS,
    TEXT,
)
from wardmill.sources.spec import Field, TableSpec
from wardmill.sources.warehouse import Run, Warehouse

DEFAULT_BACKLOG_BATCHES = 2

# Sentinel high-water mark for sources that predate the entire change log.
NO_CHANGE_ID = -(2**63)


def journal_table(name: str) -> TableSpec:
    """Build a journal table spec. Each set of tables that is updated together has its own journal."""
    metadata_fields = (
        Field("previous_patient_id", BIGINT),
        Field("previous_admit_date", DATE),
        Field("entry", BIGINT, required=True),
        Field("batch_id", TEXT, required=True),
    )
    return TableSpec(
        "staging",
        f"{name}_journal",
        (*EVENT_CHANGES.fields, *metadata_fields),
        key=("change_id",),
    )


SOURCE_JOURNAL = journal_table(MEDICAL_EVENTS.name)
ANALYTICS_JOURNAL = journal_table(MEDICAL_ENCOUNTERS.name)


def get_last_included_change_id(warehouse: Warehouse, spec: TableSpec) -> int:
    """Return the last change ID included in the sources when the table was loaded from them."""
    return warehouse.table(spec).version().basis.get("change_id", NO_CHANGE_ID)


def get_max_change_id(warehouse: Warehouse, journal: TableSpec) -> int:
    if not warehouse.table(journal).version().folders:
        return NO_CHANGE_ID
    return warehouse.read(journal).agg(F.max("change_id")).first()[0]


@dataclass(frozen=True)
class ChangeDelta:
    """Journal rows not yet applied to a table, with the affected admission months and counts per operation."""

    rows: DataFrame
    months: frozenset[date]
    counts: Mapping[str, int]
    entries: int
    size: int

    @classmethod
    def of(cls, rows: DataFrame) -> ChangeDelta:
        existed_before = isnotnull("previous_admit_date")
        exists_after = ~col("is_deleted")
        conditions = {
            "inserted": ~existed_before & exists_after,
            "updated": existed_before & exists_after,
            "deleted": existed_before & ~exists_after,
        }
        size, entries, old_months, new_months, *counts = rows.agg(
            count("*"),
            F.size(collect_set("entry")),
            collect_set(month_of("previous_admit_date")),
            collect_set(when(exists_after, month_of("admit_date"))),
            *[count_if(condition) for condition in conditions.values()],
        ).first()
        return cls(
            rows,
            frozenset(old_months + new_months),
            dict(zip(conditions, counts, strict=True)),
            entries,
            size,
        )

    def upserts(self) -> DataFrame:
        """Return the latest version of each inserted or updated event. A single entry is already deduplicated."""
        latest = (
            self.rows if self.entries == 1 else latest_changes(self.rows, "event_id")
        )
        return latest.filter(~col("is_deleted")).select(MEDICAL_EVENTS.columns)

    def without_changed_events(self, rows: DataFrame) -> DataFrame:
        return rows.join(
            hint_build_side(self.rows.select("event_id")), "event_id", "left_anti"
        )

    @property
    def alters_stored_events(self) -> bool:
        return bool(self.counts["updated"] or self.counts["deleted"])

    @cached_property
    def events(self) -> IdSet:
        return IdSet(self.rows.select("event_id"), self.size)

    @cached_property
    def patients(self) -> IdSet:
        """The current and previous patient IDs of the changed events."""
        return IdSet(
            self.rows.select(explode(array("patient_id", "previous_patient_id"))),
            2 * self.size,
        )

    def swap_events(self, load: Load, new_rows: DataFrame) -> None:
        """Replace the changed events with ``new_rows``, rewriting only the files that contain a changed event."""
        files = []
        if self.alters_stored_events:
            candidates = (
                load.table.read_partitions(self.months)
                if load.spec.partitioning
                else None
            )
            files = load.files_holding(
                lambda stored: self.events.rows_in(stored, "event_id"), candidates
            )
        load.rewrite(
            files,
            lambda stored: self.without_changed_events(stored).unionByName(
                load.conform(new_rows)
            ),
            only=self.rows.select("event_id"),
        )
        load.counts.update(self.counts)


Update = Callable[[Load, ChangeDelta], None]


@dataclass(frozen=True)
class ChangeFollower:
    """Applies batches of event changes to one table, and then to any reports derived from it.

    ``known_events`` returns the ``event_id``, ``patient_id`` and ``admit_date`` of the events as currently reflected
    in that table. ``prepare`` optionally transforms the changes before they are written to the journal.
    """

    warehouse: Warehouse
    journal: TableSpec
    known_events: Callable[[], DataFrame]
    table: TableSpec
    update: Update
    reports: Mapping[TableSpec, Update] | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def apply(self, changes: DataFrame, batch_id: str | None = None) -> None:
        """Apply one batch. The result does not depend on batch boundaries, batch order or duplicate rows."""
        run = self.warehouse.start_run(batch_id)
        changes = self._not_in_sources(
            self.prepare(changes) if self.prepare else changes
        )
        if self._position(self.table):
            self._extend_journal(run, changes)
        else:
            self._restart_journal(run, changes)
        self.catch_up(run)

    def apply_backlog(
        self, changes: DataFrame, num_batches: int = DEFAULT_BACKLOG_BATCHES
    ) -> None:
        """Apply a stored change log in batches, in arrival order."""
        for batch in split_into_arrival_batches(changes, num_batches):
            self.apply(batch)

    def _not_in_sources(self, changes: DataFrame) -> DataFrame:
        """Drop changes already included in the sources. Null change IDs are kept so that the journal rejects them."""
        last_id = get_last_included_change_id(self.warehouse, self.table)
        return (
            changes
            if last_id == NO_CHANGE_ID
            else changes.filter(f"change_id > {last_id} OR change_id IS NULL")
        )

    def _extend_journal(self, run: Run, changes: DataFrame) -> None:
        with run.loading(self.journal) as load:
            filter_changed_events = _make_changed_event_filter(changes)
            seen = filter_changed_events(load.table.read()).select(
                col("event_id").alias("seen_event_id"),
                col("change_id").alias("seen_change_id"),
            )
            same_event = col("event_id") == col("seen_event_id")
            is_stale = same_event & (col("change_id") <= col("seen_change_id"))
            new_changes = latest_changes(changes, "event_id").join(
                seen, is_stale, "left_anti"
            )
            load.append(
                self._entry(run, new_changes, filter_changed_events), keyed=True
            )

    def _restart_journal(self, run: Run, changes: DataFrame) -> None:
        """Compact the journal and batch into one entry to replay on a table that is new or reloaded from sources."""
        with run.loading(self.journal) as load:
            changes = (
                self._not_in_sources(load.table.read())
                .select(changes.columns)
                .union(changes)
            )
            load.overwrite(
                self._entry(
                    run,
                    latest_changes(changes, "event_id"),
                    _make_changed_event_filter(changes),
                ),
                keyed=True,
            )

    def _entry(
        self, run: Run, deduplicated_changes: DataFrame, filter_changed_events: Rewrite
    ) -> DataFrame:
        previous_values = filter_changed_events(self.known_events()).select(
            "event_id",
            col("patient_id").alias("previous_patient_id"),
            col("admit_date").alias("previous_admit_date"),
        )
        entry_number = self.warehouse.table(self.journal).version().number + 1
        entry = deduplicated_changes.join(previous_values, "event_id", "left")
        return entry.withColumns(
            {"entry": lit(entry_number).cast(BIGINT), "batch_id": lit(run.run_id)}
        )

    def catch_up(self, run: Run) -> None:
        """Apply all pending journal entries to every table."""
        journal = self.warehouse.table(self.journal)
        latest_position = journal.version().number
        updates = {self.table: self.update, **(self.reports or {})}
        lagging = {
            spec: position
            for spec in updates
            if (position := self._position(spec)) < latest_position
        }
        deltas = {
            position: ChangeDelta.of(
                journal.read_written_since(position).filter(col("entry") > position)
            )
            for position in set(lagging.values())
        }

        def apply_delta(spec: TableSpec) -> None:
            # Copy the delta for each load, because its cached results are stored in that load's scratch directories.
            delta = replace(deltas[lagging[spec]])
            with run.loading(spec, position=latest_position) as load:
                if delta.months:
                    updates[spec](load, delta)
                else:
                    load.keep()

        if self.table in lagging:
            apply_delta(self.table)
        run_concurrently(
            self.warehouse.spark,
            [partial(apply_delta, spec) for spec in lagging if spec != self.table],
        )

    def _position(self, spec: TableSpec) -> int:
        return self.warehouse.table(spec).version().position


def _make_changed_event_filter(changes: DataFrame) -> Rewrite:
    """Return a function that filters stored rows to the changed events.

    Event IDs increase over time, so Parquet predicate pushdown skips all stored rows when the events are new.
    """
    size, min_id, max_id = changes.agg(
        count("*"), F.min("event_id"), F.max("event_id")
    ).first()
    event_ids = IdSet(changes.select("event_id"), size)
    in_range = col("event_id").between(lit(min_id), lit(max_id))
    return lambda stored: event_ids.rows_in(stored.filter(in_range), "event_id")
