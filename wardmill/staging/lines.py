"""Validation rules and data quality reports for staged encounter lines.

Staged text is trimmed before validation, and empty strings are treated as missing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    replace,
    struct,
    substring,
    when,
)

from wardmill.functions.text import is_full_match, trim_to_null, normalize_code
from wardmill.operators.groups import last_per_key
from wardmill.operators.lookup import lookup
from wardmill.sources.inputs import Sources
from wardmill.sources.schemas import MEDICAL_EVENTS

DATE_COLUMNS = ("admit_date", "discharge_date")

# Staged columns parsed into the event column of the same name, mapped to the violation reported on failure.
TYPED_COLUMNS = {
    "admit_date": "bad_date",
    "discharge_date": "bad_date",
    "total_cost": "bad_amount",
    "diagnosis_code": "too_long",
    "department": "too_long",
}

# Staged code columns, mapped to the event column that each resolves to.
CODE_COLUMNS = {
    "admission_code": "admission_type_id",
    "discharge_code": "discharge_type_id",
}

# The business columns of an event, excluding delivery metadata.
CONTENT_COLUMNS = (
    "patient_id",
    "physician_id",
    *DATE_COLUMNS,
    *CODE_COLUMNS,
    "total_cost",
    "diagnosis_code",
    "department",
)

# Sorts an event's lines from oldest to newest; a null updated_at sorts first.
VERSION_ORDER = ("updated_at", "line_id")

# A diagnosis code without its dot: a letter, two digits, and up to four characters of detail.
_DIAGNOSIS_PATTERN = "[A-Z][0-9]{2}[A-Z0-9]{0,4}"


def parse_column(name: str) -> Column:
    """Parse a staged column to its type in the event table; null if it is missing or invalid."""
    return MEDICAL_EVENTS.field(name).parse(trim_to_null(name))


def misfits(name: str) -> Column:
    """Return whether a staged value violates the event column's type or length; never null."""
    return trim_to_null(name).isNotNull() & parse_column(name).isNull()


def missing_required() -> dict[str, Column]:
    """Map each required event column to a condition that is true when its value is missing."""
    return {
        name: isnull(trim_to_null(name) if name in TYPED_COLUMNS else name)
        for name in MEDICAL_EVENTS.required
    }


def with_type_ids(lines: DataFrame, code_spellings: DataFrame) -> DataFrame:
    """Add ``admission_type_id`` and ``discharge_type_id`` by looking up each line's codes; null if unmapped."""
    for code, type_id in CODE_COLUMNS.items():
        normalized_lines = lines.withColumn("spelling", normalize_code(code))
        code_mapping = code_spellings.select("spelling", type_id)
        lines = lookup(
            normalized_lines, code_mapping, "spelling", spread_by="line_id"
        ).drop("spelling")
    return lines


def is_unmapped(code: str) -> Column:
    """Return whether a code is present but has no type id in the output of ``with_type_ids``; never null."""
    return trim_to_null(code).isNotNull() & isnull(CODE_COLUMNS[code])


def find_type_violations(lines: DataFrame) -> DataFrame:
    """Return one row per line and column with a type or length violation, including the raw value."""
    violations = [
        when(
            misfits(name),
            struct(
                lit(name).alias("column_name"),
                lit(violation).alias("violation"),
                col(name).alias("raw_value"),
            ),
        )
        for name, violation in TYPED_COLUMNS.items()
    ]
    exploded = lines.select("line_id", explode(array(*violations)).alias("finding"))
    return exploded.filter(isnotnull("finding")).select("line_id", "finding.*")


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """Return the latest raw line for each event, with the event's line count and whether its duplicates conflict."""
    content = struct(*CONTENT_COLUMNS)
    return last_per_key(
        lines.filter(isnotnull("event_id")).select(
            "event_id", "line_id", *CONTENT_COLUMNS, "updated_at"
        ),
        "event_id",
        VERSION_ORDER,
        count("*").alias("copies"),
        (F.min(content) != F.max(content)).alias("conflicting"),
    )


def clean_dates(lines: DataFrame, default: date | None = None) -> DataFrame:
    """Parse each line's admit and discharge dates, and report the first issue in ``date_quality``.

    An unparseable date becomes null, or ``default`` if one is given; a missing date always stays null.
    """
    date_quality = (
        when(trim_to_null("admit_date").isNull(), "missing_admit")
        .when(isnull("admitted"), "invalid_admit")
        .when(trim_to_null("discharge_date").isNull(), "open")
        .when(isnull("discharged"), "invalid_discharge")
        .when(col("discharged") < col("admitted"), "discharge_before_admit")
        .otherwise("ok")
    )

    def apply_default(parsed_name: str, name: str) -> Column:
        return coalesce(
            parsed_name, when(trim_to_null(name).isNotNull(), lit(default))
        ).alias(name)

    parsed = lines.withColumns(
        {
            "admitted": parse_column("admit_date"),
            "discharged": parse_column("discharge_date"),
        }
    )
    return parsed.select(
        "line_id",
        "event_id",
        apply_default("admitted", "admit_date"),
        apply_default("discharged", "discharge_date"),
        date_quality.alias("date_quality"),
    )


def normalize_codes(
    lines: DataFrame,
    code_spellings: DataFrame,
    admission_types: DataFrame,
    discharge_types: DataFrame,
) -> DataFrame:
    """Convert each line's three codes to canonical form. Unrecognized codes are trimmed, uppercased and flagged."""
    lines = _with_canonical_code(lines, "admission", code_spellings, admission_types)
    lines = _with_canonical_code(lines, "discharge", code_spellings, discharge_types)

    diagnosis_code = col("diagnosis_code")
    undotted = replace(diagnosis_code, lit("."))
    is_valid = is_full_match(undotted, _DIAGNOSIS_PATTERN)
    dotted = concat_ws(
        ".", substring(undotted, 1, 3), trim_to_null(substring(undotted, 4, 4))
    )
    return lines.withColumn("diagnosis_code", normalize_code("diagnosis_code")).select(
        "line_id",
        "admission_code",
        "admission_unmapped",
        "discharge_code",
        "discharge_unmapped",
        when(is_valid, dotted).otherwise(diagnosis_code).alias("diagnosis_code"),
        (diagnosis_code.isNotNull() & ~is_valid).alias("diagnosis_invalid"),
    )


def _with_canonical_code(
    lines: DataFrame, prefix: str, spellings: DataFrame, types: DataFrame
) -> DataFrame:
    canonical_codes = spellings.join(types, f"{prefix}_type_id").select(
        "spelling", col(f"{prefix}_type_code").alias("official")
    )
    normalized_lines = lines.withColumn("spelling", normalize_code(f"{prefix}_code"))
    return (
        lookup(normalized_lines, canonical_codes, "spelling", spread_by="line_id")
        .withColumn(f"{prefix}_code", coalesce("official", "spelling"))
        .withColumn(f"{prefix}_unmapped", isnotnull("spelling") & isnull("official"))
        .drop("spelling", "official")
    )


def run_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the staged values that violate the event table's types or lengths."""
    return find_type_violations(Sources.in_folder(spark, source_dir).staged_events)


def run_dedupe_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest staged line for each event, flagging conflicting duplicates."""
    return dedupe_lines(Sources.in_folder(spark, source_dir).staged_events)


def run_clean_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the parsed dates of each staged line with a quality flag."""
    return clean_dates(Sources.in_folder(spark, source_dir).staged_events)


def run_normalize_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the normalized admission, discharge and diagnosis codes of each staged line."""
    sources = Sources.in_folder(spark, source_dir)
    return normalize_codes(
        sources.staged_events,
        sources.code_spellings,
        sources.admission_types,
        sources.discharge_types,
    )
