"""Schemas for the source tables, upstream feeds and analytics tables. Schemas are never inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from wardmill.functions.money import MONEY
from wardmill.sources.spec import Default, Field, Partitioning, TableSpec

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

NAME_LENGTH = 50
FULL_NAME_LENGTH = 2 * NAME_LENGTH + 1
LABEL_LENGTH = 100
CODE_LENGTH = 10

# Specialties with a dedicated pivot column, keyed by column name.
NAMED_SPECIALTIES = {
    "cardiology": "Cardiology",
    "orthopedics": "Orthopedics",
    "neurology": "Neurology",
    "oncology": "Oncology",
    "internal_medicine": "Internal Medicine",
    "emergency_medicine": "Emergency Medicine",
    "surgery": "Surgery",
    "pediatrics": "Pediatrics",
}

LOAD_TIMESTAMP = Field(
    "load_timestamp", TIMESTAMP, default=Default.LOAD_TIME, internal=True
)
RECEIVED_AT = Field("received_at", TIMESTAMP, required=True)
CHANGE_ID = Field("change_id", BIGINT, required=True)
BY_ADMIT_MONTH = Partitioning("admit_month", "admit_date", "month")

# Source layer

MEDICAL_EVENTS = TableSpec(
    "source",
    "medical_events",
    (
        Field("event_id", BIGINT, required=True),
        Field("patient_id", BIGINT, required=True),
        Field("physician_id", BIGINT),
        Field("admit_date", DATE, required=True),
        Field("discharge_date", DATE),
        Field("admission_type_id", BIGINT),
        Field("discharge_type_id", BIGINT),
        Field("total_cost", MONEY),
        Field("diagnosis_code", TEXT, max_length=CODE_LENGTH),
        Field("department", TEXT, max_length=NAME_LENGTH),
        Field("created_at", TIMESTAMP, default=Default.LOAD_TIME),
        Field("updated_at", TIMESTAMP, default=Default.LOAD_TIME),
    ),
    key=("event_id",),
    partitioning=BY_ADMIT_MONTH,
    cluster_by=("patient_id", "event_id"),
)

PATIENTS = TableSpec(
    "source",
    "patients",
    (
        Field("patient_id", BIGINT, required=True),
        Field("mrn", TEXT, max_length=20),
        Field("first_name", TEXT, max_length=NAME_LENGTH),
        Field("last_name", TEXT, max_length=NAME_LENGTH),
        Field("date_of_birth", DATE),
        Field("gender", TEXT, max_length=1),
        Field("zip_code", TEXT, max_length=CODE_LENGTH),
        Field("created_at", TIMESTAMP, default=Default.LOAD_TIME),
    ),
    key=("patient_id",),
)

PHYSICIANS = TableSpec(
    "source",
    "physicians",
    (
        Field("physician_id", BIGINT, required=True),
        Field("npi", TEXT, max_length=CODE_LENGTH),
        Field("first_name", TEXT, required=True, max_length=NAME_LENGTH),
        Field("last_name", TEXT, required=True, max_length=NAME_LENGTH),
        Field("specialty", TEXT, max_length=LABEL_LENGTH),
        Field("department", TEXT, max_length=NAME_LENGTH),
        Field("hire_date", DATE),
        Field("is_active", FLAG, default=True),
    ),
    key=("physician_id",),
)

ADMISSION_TYPES = TableSpec(
    "source",
    "admission_types",
    (
        Field("admission_type_id", BIGINT, required=True),
        Field("admission_type_code", TEXT, required=True, max_length=CODE_LENGTH),
        Field("admission_type_desc", TEXT, required=True, max_length=LABEL_LENGTH),
        Field("is_emergency", FLAG, default=False),
        Field("is_active", FLAG, default=True),
    ),
    key=("admission_type_id",),
)

DISCHARGE_TYPES = TableSpec(
    "source",
    "discharge_types",
    (
        Field("discharge_type_id", BIGINT, required=True),
        Field("discharge_type_code", TEXT, required=True, max_length=CODE_LENGTH),
        Field("discharge_type_desc", TEXT, required=True, max_length=LABEL_LENGTH),
        Field("is_active", FLAG, default=True),
    ),
    key=("discharge_type_id",),
)

LOOKUP_TABLES = (ADMISSION_TYPES, DISCHARGE_TYPES, PHYSICIANS, PATIENTS)
SOURCE_TABLES = (*LOOKUP_TABLES, MEDICAL_EVENTS)

# Upstream feeds. Their keys are not guaranteed to be unique: a feed may deliver a row more than once.

STAGED_EVENTS = TableSpec(
    "feeds",
    "staged_events",
    (
        Field("line_id", BIGINT, required=True),
        Field("delivery_id", BIGINT, required=True),
        Field("source_system", TEXT),
        RECEIVED_AT,
        Field("event_id", BIGINT),
        Field("patient_id", BIGINT),
        Field("physician_id", BIGINT),
        Field("admit_date", TEXT),
        Field("discharge_date", TEXT),
        Field("admission_code", TEXT),
        Field("discharge_code", TEXT),
        Field("total_cost", TEXT),
        Field("diagnosis_code", TEXT),
        Field("department", TEXT),
        Field("updated_at", TIMESTAMP),
    ),
    key=("event_id",),
)

EVENT_CHANGES = TableSpec(
    "feeds",
    "event_changes",
    (
        CHANGE_ID,
        RECEIVED_AT,
        Field("is_deleted", FLAG, required=True),
        *MEDICAL_EVENTS.fields,
    ),
    key=("change_id",),
)

PHYSICIAN_CHANGES = TableSpec(
    "feeds",
    "physician_changes",
    (CHANGE_ID, RECEIVED_AT, *PHYSICIANS.fields),
    key=("change_id",),
)

PATIENT_FEED = TableSpec(
    "feeds",
    "patient_feed",
    (
        Field("message_id", BIGINT, required=True),
        RECEIVED_AT,
        Field("patient_id", BIGINT),
        Field("payload", TEXT),
    ),
    key=("message_id",),
)

FEEDS = (STAGED_EVENTS, EVENT_CHANGES, PHYSICIAN_CHANGES, PATIENT_FEED)

# Lookup tables maintained by the reporting team

CODE_SPELLINGS = TableSpec(
    "lookups",
    "code_spellings",
    (
        Field("spelling", TEXT, required=True),
        Field("admission_type_id", BIGINT),
        Field("discharge_type_id", BIGINT),
    ),
    key=("spelling",),
)

FISCAL_PERIODS = TableSpec(
    "lookups",
    "fiscal_periods",
    (
        Field("period_start", DATE, required=True),
        Field("fiscal_year", INT, required=True),
        Field("fiscal_quarter", INT, required=True),
    ),
    key=("period_start",),
)

# Analytics layer

MEDICAL_ENCOUNTERS = TableSpec(
    "analytics",
    "medical_encounters",
    (
        *MEDICAL_EVENTS.pick("event_id", "patient_id", "physician_id"),
        Field("physician_name", TEXT, max_length=FULL_NAME_LENGTH),
        Field("specialty", TEXT, max_length=LABEL_LENGTH),
        *MEDICAL_EVENTS.pick("admit_date", "discharge_date"),
        Field("length_of_stay", INT),
        Field("admission_type", TEXT, max_length=LABEL_LENGTH),
        Field("is_emergency", FLAG),
        Field("discharge_type", TEXT, max_length=LABEL_LENGTH),
        Field("patient_age", INT),
        Field("age_group", TEXT, max_length=20),
        Field("total_cost", MONEY),
        # Denormalized from the source event so that readmission pairs use the same source snapshot as this table.
        Field("diagnosis_code", TEXT, internal=True),
        LOAD_TIMESTAMP,
    ),
    key=("event_id",),
    partitioning=BY_ADMIT_MONTH,
    cluster_by=("patient_id", "event_id"),
)

COST_SUMMARY = TableSpec(
    "analytics",
    "cost_summary",
    (
        Field("summary_id", BIGINT, required=True),
        Field("summary_period", DATE, required=True),
        *MEDICAL_ENCOUNTERS.pick("admission_type", "specialty"),
        Field("encounter_count", BIGINT),
        Field("total_cost", DecimalType(14, 2)),
        Field("avg_cost", MONEY),
        Field("min_cost", MONEY),
        Field("max_cost", MONEY),
        Field("avg_length_of_stay", DecimalType(5, 1)),
        LOAD_TIMESTAMP,
    ),
    key=("summary_period", "admission_type", "specialty"),
    surrogate_id="summary_id",
)

FIRST_VISITS = TableSpec(
    "analytics",
    "first_visits",
    (
        Field("patient_id", BIGINT, required=True),
        Field("first_visit_date", DATE, required=True),
        Field("first_physician_id", BIGINT),
        Field("first_physician", TEXT, max_length=FULL_NAME_LENGTH),
        Field("first_specialty", TEXT, max_length=LABEL_LENGTH),
        Field("first_admission_type", TEXT, max_length=LABEL_LENGTH),
        Field("first_diagnosis", TEXT, max_length=CODE_LENGTH),
        LOAD_TIMESTAMP,
    ),
    key=("patient_id",),
    partitioning=Partitioning("first_visit_year", "first_visit_date", "year"),
)

READMISSION_ANALYSIS = TableSpec(
    "analytics",
    "readmission_analysis",
    (
        Field("readmission_id", BIGINT, required=True),
        Field("patient_id", BIGINT, required=True),
        Field("initial_event_id", BIGINT, required=True),
        Field("initial_admit_date", DATE, required=True),
        Field("initial_discharge", DATE, required=True),
        Field("initial_diagnosis", TEXT, max_length=CODE_LENGTH),
        Field("readmit_event_id", BIGINT, required=True),
        Field("readmit_date", DATE, required=True),
        Field("readmit_diagnosis", TEXT, max_length=CODE_LENGTH),
        Field("days_to_readmit", INT, required=True),
        Field("is_30_day_readmit", FLAG),
        Field("is_7_day_readmit", FLAG),
        LOAD_TIMESTAMP,
    ),
    key=("initial_event_id", "readmit_event_id"),
    partitioning=Partitioning("discharge_year", "initial_discharge", "year"),
    surrogate_id="readmission_id",
)

SPECIALTY_COUNTS = TableSpec(
    "analytics",
    "specialty_counts",
    (
        Field("report_period", DATE, required=True),
        *(
            Field(name, BIGINT, default=0)
            for name in (*NAMED_SPECIALTIES, "other", "total_encounters")
        ),
        LOAD_TIMESTAMP,
    ),
    key=("report_period",),
)

ANALYTICS_TABLES = (
    MEDICAL_ENCOUNTERS,
    COST_SUMMARY,
    FIRST_VISITS,
    READMISSION_ANALYSIS,
    SPECIALTY_COUNTS,
)
