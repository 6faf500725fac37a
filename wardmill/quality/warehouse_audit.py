"""Row-level reconciliation of an existing warehouse against the current sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, when
from pyspark.sql.types import DecimalType

from wardmill.functions.columns import all_of
from wardmill.functions.money import or_zero
from wardmill.operators.buckets import Buckets
from wardmill.operators.lookup import lookup
from wardmill.operators.skew import HeavyKeys, fits_in_memory
from wardmill.plans.amendments import under_master_ids
from wardmill.plans.changes import current_events, current_physicians
from wardmill.plans.encounters import (
    ENCOUNTER_COLUMNS,
    enrich_events,
    enrich_around_shuffle,
    physician_labels,
    with_physician_defaults,
)
from wardmill.plans.readmissions import (
    find_skewed_patients,
    unskewed_readmissions,
    readmissions,
)
from wardmill.plans.refresh import refreshed
from wardmill.plans.summaries import cost_summary, first_visits, specialty_counts
from wardmill.sources import schemas
from wardmill.sources.inputs import Sources
from wardmill.sources.spec import TableSpec
from wardmill.sources.warehouse import Warehouse
from wardmill.staging.registrations import current_patients

# Wide enough that a total overflowing the stored column type is reported as a difference, not an error.
_WIDE_DECIMAL = DecimalType(38, 2)


def apply_source_changes(sources: Sources) -> Sources:
    """Return the sources with their event changes, physician changes and patient messages applied."""
    return sources.replacing(
        medical_events=current_events(sources.medical_events, sources.event_changes),
        physicians=current_physicians(sources.physicians, sources.physician_changes),
        patients=current_patients(sources.patients, sources.patient_feed),
    )


def audit_warehouse(warehouse: Warehouse, sources: Sources) -> DataFrame:
    """Compare each stored analytics table with the rows that a full refresh would produce.

    Rows are matched on the table's key, ignoring load timestamps and surrogate keys. Patient records merged in the
    warehouse are expected under their master ID. Nothing is written to the warehouse or the sources.
    """
    events = under_master_ids(sources.medical_events, warehouse)
    buckets = Buckets.fitting(events, "patient_id")

    def bucket_and_join_patients(df: DataFrame) -> DataFrame:
        return enrich_events(
            buckets.deal(df), patients=sources.patients, keys_like=events
        )

    encounters = enrich_around_shuffle(
        bucket_and_join_patients, events, sources.lookups(), events
    )
    encounters = buckets.store(encounters.select(*ENCOUNTER_COLUMNS, "diagnosis_code"))
    fact, costs, visits, readmission_pairs, counts = (
        warehouse.read(spec).select(
            [name for name in spec.public_columns if name != spec.surrogate_id]
        )
        for spec in schemas.ANALYTICS_TABLES
    )
    skewed_keys = HeavyKeys(
        find_skewed_patients(encounters).hashes + find_skewed_patients(fact).hashes
    )
    occurrences = {
        schemas.MEDICAL_ENCOUNTERS: _count_encounter_occurrences(
            fact, encounters, sources.physicians, buckets
        ),
        schemas.COST_SUMMARY: _count_row_occurrences(
            costs, cost_summary(encounters, _WIDE_DECIMAL)
        ),
        schemas.FIRST_VISITS: _count_row_occurrences(
            buckets.deal(visits), first_visits(encounters)
        ),
        schemas.READMISSION_ANALYSIS: _count_pair_occurrences(
            readmission_pairs, encounters, skewed_keys, buckets
        ),
        schemas.SPECIALTY_COUNTS: _count_row_occurrences(
            counts, specialty_counts(encounters)
        ),
    }
    return reduce(
        DataFrame.union,
        (_summarize_differences(spec, df) for spec, df in occurrences.items()),
    )


def _count_row_occurrences(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Count each row's occurrences in ``stored`` and ``expected``. Co-bucketed inputs need no shuffle."""
    columns = stored.columns
    is_stored = col("is_stored")
    combined = stored.withColumn("is_stored", lit(True)).union(
        expected.select(*columns, lit(False))
    )
    return combined.groupBy(columns).agg(
        count_if(is_stored).alias("stored"), count_if(~is_stored).alias("due")
    )


def _count_encounter_occurrences(
    stored: DataFrame, expected: DataFrame, physicians: DataFrame, buckets: Buckets
) -> DataFrame:
    """Count the stored and expected occurrences of each encounter.

    Physician labels small enough to broadcast are compared map-side, so a match flag is shuffled in their place.
    """
    labels = physician_labels(physicians)
    if fits_in_memory(labels):
        renames = {name: f"stored_{name}" for name in labels.columns[1:]}
        joined = with_physician_defaults(
            lookup(stored.withColumnsRenamed(renames), labels, "physician_id")
        )
        labels_match = all_of(
            col(name).eqNullSafe(col(stored_name))
            for name, stored_name in renames.items()
        )
        stored = joined.withColumn("has_due_labels", labels_match).drop(
            *renames, *renames.values()
        )
        expected = expected.withColumn("has_due_labels", lit(True))
        # A row with mismatched labels already differs, so its remaining values can be nulled out.
        value_columns = [
            name
            for name in stored.columns
            if name not in ("event_id", "patient_id", "has_due_labels")
        ]
        stored = stored.withColumns(
            {name: when(col("has_due_labels"), col(name)) for name in value_columns}
        )
    return _count_row_occurrences(buckets.deal(stored), expected)


def _count_pair_occurrences(
    stored: DataFrame, encounters: DataFrame, skewed_keys: HeavyKeys, buckets: Buckets
) -> DataFrame:
    """Count the stored and expected occurrences of each readmission pair.

    A skewed patient key has too many pairs for one bucket, so its pairs are built and compared across many tasks.
    """
    if not buckets:
        return _count_row_occurrences(stored, readmissions(encounters))
    is_skewed = skewed_keys.contain(["patient_id"])
    counts = _count_row_occurrences(
        buckets.deal(stored.filter(~is_skewed)),
        unskewed_readmissions(encounters.filter(~is_skewed)),
    )
    if not skewed_keys:
        return counts
    return counts.union(
        _count_row_occurrences(
            stored.filter(is_skewed), readmissions(encounters.filter(is_skewed))
        )
    )


def _summarize_differences(spec: TableSpec, occurrences: DataFrame) -> DataFrame:
    """Count a table's missing, surplus and changed rows.

    Matching rows collapse into one group, and only the keys of mismatched rows are shuffled.
    A key with unmatched rows on both sides counts as changed.
    """
    stored = col("stored")
    expected = col("due")
    identical = col("same")
    counts_by_key = occurrences.groupBy(
        *[when(stored != expected, col(name)) for name in spec.key]
    ).agg(
        F.sum(stored).alias("stored"),
        F.sum(expected).alias("due"),
        F.sum(least(stored, expected)).alias("same"),
    )
    key_matches = least(stored, expected)
    metrics = {
        "stored_rows": stored,
        "due_rows": expected,
        "missing_rows": expected - key_matches,
        "surplus_rows": stored - key_matches,
        "changed_rows": key_matches - identical,
    }
    return counts_by_key.agg(
        lit(spec.name).alias("table_name"),
        *[or_zero(F.sum(count)).alias(name) for name, count in metrics.items()],
        (count_if(greatest(stored, expected) > identical) == 0).alias("in_sync"),
    )


def run_warehouse_audit(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Audit the target against the sources with all their feeds applied.

    If the target has never been loaded, it first gets a full refresh from the sources without the feeds.
    Otherwise the audit is read-only.
    """
    sources = Sources.in_folder(spark, source_dir)
    warehouse = Warehouse(spark, target)
    if not warehouse.table(schemas.MEDICAL_ENCOUNTERS).was_loaded():
        warehouse = refreshed(spark, sources, warehouse.root)
    return audit_warehouse(warehouse, apply_source_changes(sources))
