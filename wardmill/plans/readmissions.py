"""Identify readmissions: admissions of the same patient within a window that starts the day after a discharge.

No admission or discharge type is excluded, and the later stay may still be open. A stay whose recorded discharge
date precedes its admission date can therefore count as its own readmission.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    date_add,
    floor,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    zip_with,
)

from wardmill.functions.dates import days_between, within_days
from wardmill.operators.buckets import Buckets
from wardmill.operators.ordered import with_running_aggregates, with_number_ranges
from wardmill.operators.ranges import find_skewed_join_keys, range_join
from wardmill.operators.sieve import BloomFilter
from wardmill.operators.skew import HeavyKeys, fits_in_memory, task_count
from wardmill.operators.temporal import asof_join
from wardmill.sources.inputs import Sources
from wardmill.sources.scratch import materialize

# The window that payers penalize, and the shorter one that triggers an internal quality review.
READMISSION_DAYS = 30
REVIEW_DAYS = 7
FLAG_DAYS = (READMISSION_DAYS, REVIEW_DAYS)

# Column renames for the initial stay and the readmission in each pair.
_INITIAL_COLUMNS = {
    "event_id": "initial_event_id",
    "admit_date": "initial_admit_date",
    "discharge_date": "initial_discharge",
    "diagnosis_code": "initial_diagnosis",
}
_READMIT_COLUMNS = {
    "event_id": "readmit_event_id",
    "admit_date": "readmit_date",
    "diagnosis_code": "readmit_diagnosis",
}
STAY_COLUMNS = ("patient_id", *_INITIAL_COLUMNS)
_NUMBERING_COLUMNS = ("window_number", "id_offset")

# Timeline steps for a stay (window opens, window closes, admission), in same-day tie-break order.
_OPENS, _CLOSES, _ADMITS = range(3)
_TIMELINE_ORDER = ("day", "step", "event_id")


def readmissions(
    stays: DataFrame,
    window_days: int = READMISSION_DAYS,
    flag_days: Sequence[int] = FLAG_DAYS,
) -> DataFrame:
    """Return every discharge-readmission pair, with both diagnoses and one flag per value in ``flag_days``.

    ``stays`` can be either events or stored encounters.
    """
    return _build_pairs(
        stays, stays, window_days, flag_days, find_skewed_patients(stays)
    )


def unskewed_readmissions(stays: DataFrame) -> DataFrame:
    """Compute ``readmissions`` for non-skewed patients. Avoids a shuffle if ``stays`` is partitioned by patient."""
    return _explode_histories(_build_patient_histories(stays.select(*STAY_COLUMNS)))


def new_readmissions(
    new: DataFrame,
    existing: DataFrame,
    window_days: int = READMISSION_DAYS,
    flag_days: Sequence[int] = FLAG_DAYS,
) -> DataFrame:
    """Return the ``readmissions`` with at least one ``new`` stay. Pairs of two ``existing`` stays are never built."""
    flagged_new = new.select(existing.columns).withColumn("is_new", lit(True))
    stays = materialize(flagged_new.union(existing.withColumn("is_new", lit(False))))
    new = stays.filter("is_new")
    existing = stays.filter(~col("is_new"))
    skewed_keys = find_skewed_patients(stays)
    pairs_from_new = _build_pairs(new, stays, window_days, flag_days, skewed_keys)
    return pairs_from_new.union(
        _build_pairs(existing, new, window_days, flag_days, skewed_keys)
    )


def pairing_candidates(
    stays: DataFrame, new: DataFrame, window_days: int = READMISSION_DAYS
) -> DataFrame:
    """Prefilter to stays that could pair with a ``new`` stay of the same patient. May include false positives.

    Dates are binned by window length, so the bins of a window's first and last day cover the whole window.
    """
    if fits_in_memory(stays):
        return stays

    def get_bin(date_col: str, offset_days: int = 0) -> Column:
        return floor((unix_date(date_col) + offset_days) / window_days)

    def build_bin_key(is_admission: bool, date_col: str, offset_days: int) -> Column:
        return struct(
            lit(is_admission).alias("is_admission"),
            get_bin(date_col, offset_days).alias("bin"),
        )

    admission_keys = [
        build_bin_key(True, "discharge_date", days) for days in (1, window_days)
    ]
    discharge_keys = [
        build_bin_key(False, "admit_date", -days) for days in (1, window_days)
    ]
    bloom = BloomFilter.of(
        new.select(
            "patient_id", inline(array(*admission_keys, *discharge_keys))
        ).dropna()
    )
    may_be_readmission = bloom.may_hold("patient_id", lit(True), get_bin("admit_date"))
    return stays.filter(
        may_be_readmission
        | bloom.may_hold("patient_id", lit(False), get_bin("discharge_date"))
    )


def numbered_readmissions(stays: DataFrame) -> DataFrame:
    """Return ``readmissions`` with a consecutive ``readmission_id`` from 1, allocated before the pairs are built.

    Each discharge opens a window, and a patient's windows close in the order they opened. An admission therefore
    matches a contiguous range of windows, bounded by the running counts of closed and opened windows. It reserves
    one ID per matching window, and each pair gets the ID at its window's offset in that range.

    A non-skewed patient's windows fit in one row that is exploded into pairs, so their stays are shuffled only once;
    after that, only the admissions' IDs are shuffled. Skewed patients' stays are joined across many tasks.
    """
    skewed_keys = find_skewed_patients(stays)
    step = col("step")
    opened = col("opened")
    closed = col("closed")
    buckets = Buckets("patient_id", 0 if fits_in_memory(stays) else task_count(stays))
    stays = stays.select(*STAY_COLUMNS)
    is_skewed = skewed_keys.contain(["patient_id"])
    histories = buckets.store(
        _build_patient_histories(buckets.deal(stays.filter(~is_skewed)))
    )
    admissions = histories.select("patient_id", inline("admissions"))
    admissions = admissions.select(
        "patient_id", col("readmit_event_id").alias("event_id"), "pairs"
    )
    reserve_ids = partial(
        with_number_ranges, name="first_id", size=col("pairs"), row_id="event_id"
    )
    if skewed_keys:
        endpoints = _skewed_pair_endpoints(stays.filter(is_skewed))
        skewed_admissions = endpoints.filter(step == _ADMITS).withColumn(
            "pairs", opened - closed
        )
        id_ranges = materialize(
            reserve_ids(
                admissions.unionByName(skewed_admissions, allowMissingColumns=True)
            )
        )
        skewed_pairs = _build_pairs(
            endpoints.filter(step == _OPENS).withColumn("window_number", opened),
            id_ranges.filter(is_skewed).withColumn(
                "id_offset", col("first_id") - closed - 1
            ),
            READMISSION_DAYS,
            FLAG_DAYS,
            skewed_keys,
        )
        pairs = _explode_histories(
            _with_id_offsets(histories, id_ranges.filter(~is_skewed), buckets)
        ).unionByName(skewed_pairs)
    else:
        pairs = _explode_histories(
            _with_id_offsets(histories, reserve_ids(admissions), buckets)
        )
    return pairs.withColumn(
        "readmission_id", col("id_offset") + col("window_number")
    ).drop(*_NUMBERING_COLUMNS)


def _with_id_offsets(
    histories: DataFrame, id_ranges: DataFrame, buckets: Buckets
) -> DataFrame:
    """Add each admission's reserved ``id_offset``. Both join sides sort a patient's admissions in the same order."""

    def with_offset(admission: Column, id_range: Column) -> Column:
        return admission.withField(
            "id_offset", id_range["first_id"] - admission["closed"] - 1
        )

    sorted_ranges = sort_array(collect_list(struct("event_id", "pairs", "first_id")))
    ranges_by_patient = (
        buckets.deal(id_ranges).groupBy("patient_id").agg(sorted_ranges.alias("ids"))
    )
    joined = histories.join(ranges_by_patient.hint("merge"), "patient_id")
    return joined.withColumn(
        "admissions", zip_with("admissions", "ids", with_offset)
    ).drop("ids")


def _skewed_pair_endpoints(stays: DataFrame) -> DataFrame:
    """Return window starts and admissions within any window, with running ``opened`` and ``closed`` counts."""
    step = col("step")
    opened = col("opened")
    closed = col("closed")
    is_window_start = step == _OPENS
    is_window_end = step == _CLOSES
    is_admission = step == _ADMITS
    timeline = with_running_aggregates(
        _build_timeline(stays),
        ["patient_id"],
        _TIMELINE_ORDER,
        sums={
            "opened": is_window_start.cast("long"),
            "closed": is_window_end.cast("long"),
        },
        keys_like=stays,
    )
    return materialize(
        timeline.filter(is_window_start | (is_admission & (opened > closed))).drop(
            "day"
        )
    )


def _build_timeline(stays: DataFrame) -> DataFrame:
    """Explode each stay into one row per ``step`` (window opens, window closes, admission) with its ``day``."""
    days = array(
        date_add("discharge_date", 1),
        date_add("discharge_date", READMISSION_DAYS + 1),
        "admit_date",
    )
    return stays.select("*", posexplode(days).alias("step", "day")).dropna(
        subset=["patient_id", "day"]
    )


def _build_patient_histories(stays: DataFrame) -> DataFrame:
    """Return one row per readmitted patient with ordered ``windows`` and the matching ``admissions`` sorted by ID."""
    step = col("step")
    opened = col("opened")
    closed = col("closed")
    window_spec = Window.partitionBy("patient_id").orderBy(*_TIMELINE_ORDER)
    running = window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = {
        "opened": count_if(step == _OPENS).over(running),
        "closed": count_if(step == _CLOSES).over(running),
    }
    endpoints = (
        _build_timeline(stays)
        .withColumns(counts)
        .filter((step == _OPENS) | ((step == _ADMITS) & (opened > closed)))
    )
    window = struct(
        opened.alias("window_number"),
        *[col(old).alias(new) for old, new in _INITIAL_COLUMNS.items()],
    )
    readmit_id, *detail_cols = (
        col(old).alias(new) for old, new in _READMIT_COLUMNS.items()
    )
    admission = struct(
        readmit_id, (opened - closed).alias("pairs"), closed, *detail_cols
    )
    histories = endpoints.groupBy("patient_id").agg(
        sort_array(collect_list(when(step == _OPENS, window))).alias("windows"),
        sort_array(collect_list(when(step == _ADMITS, admission))).alias("admissions"),
    )
    return histories.filter(size("admissions") > 0)


def _explode_histories(histories: DataFrame) -> DataFrame:
    matching_windows = F.slice(
        "windows", col("closed").cast("int") + 1, col("pairs").cast("int")
    )
    pairs = histories.select("*", inline("admissions")).select(
        "*", inline(matching_windows)
    )
    pairs = pairs.drop("windows", "admissions", "pairs", "closed")
    return _with_readmit_flags(
        pairs.withColumn(
            "days_to_readmit", days_between("initial_discharge", "readmit_date")
        ),
        FLAG_DAYS,
    )


def _build_pairs(
    initial: DataFrame,
    followup: DataFrame,
    window_days: int,
    flag_days: Sequence[int],
    skewed_keys: HeavyKeys,
) -> DataFrame:
    pairs = join_followup_admissions(
        _select_and_rename(initial, _INITIAL_COLUMNS),
        _select_and_rename(followup, _READMIT_COLUMNS),
        window_days,
        skewed_keys,
    )
    return _with_readmit_flags(pairs, flag_days)


def _with_readmit_flags(pairs: DataFrame, flag_days: Sequence[int]) -> DataFrame:
    return pairs.withColumns(
        {
            f"is_{days}_day_readmit": within_days("days_to_readmit", days)
            for days in flag_days
        }
    )


def _select_and_rename(
    stays: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    renamed_cols = [
        col(old).alias(new)
        for old, new in column_mapping.items()
        if old in stays.columns
    ]
    return stays.select(
        "patient_id",
        *renamed_cols,
        *[name for name in _NUMBERING_COLUMNS if name in stays.columns],
    )


def find_skewed_patients(stays: DataFrame) -> HeavyKeys:
    return find_skewed_join_keys(stays, "patient_id")


def join_followup_admissions(
    discharges: DataFrame,
    admissions: DataFrame,
    window_days: int,
    skewed_keys: HeavyKeys,
) -> DataFrame:
    """Join each ``initial_discharge`` to every ``readmit_date`` of that patient 1 to ``window_days`` days later."""
    pairs = range_join(
        discharges,
        admissions,
        key="patient_id",
        first_day=date_add("initial_discharge", 1),
        last_day=date_add("initial_discharge", window_days),
        point_day="readmit_date",
        bin_days=4 * window_days,
        crowded=skewed_keys,
    )
    return pairs.withColumn(
        "days_to_readmit", days_between("initial_discharge", "readmit_date")
    )


def with_next_admission(events: DataFrame, **extra_cols: Column) -> DataFrame:
    """Add the ``readmit_date`` of the patient's first admission after each discharge, with no time limit.

    Also adds ``days_to_readmit`` and one column per keyword argument, each a non-null expression on that admission.
    All are null for open stays and when there is no later admission. Reports that only need a readmission flag use
    this instead of the pairs, whose count grows quadratically with a patient's stays.
    """
    joined = asof_join(
        events,
        events,
        key="patient_id",
        row_day="discharge_date",
        candidate_day="admit_date",
        direction="after",
        take={"readmit_date": col("admit_date"), **extra_cols},
        keys_like=events,
    )
    return joined.withColumn(
        "days_to_readmit", days_between("discharge_date", "readmit_date")
    )


def is_readmitted(days: int = READMISSION_DAYS) -> Column:
    """Return a non-null flag for whether the ``days_to_readmit`` column is within ``days``."""
    return within_days("days_to_readmit", days)


def latest_admission_date(events: DataFrame) -> Column:
    """Return the latest ``admit_date`` in ``events`` as a scalar subquery."""
    return events.agg(F.max("admit_date")).scalar()


def run_readmissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the 30-day readmission pairs without storing them."""
    return readmissions(Sources.in_folder(spark, source_dir).medical_events)
