"""Reference DuckDB queries for the staging jobs. The tests compare each job's output with its query."""

from __future__ import annotations

from wardmill.plans.equivalent_sql import (
    CURRENT_EVENTS,
    CURRENT_PHYSICIANS,
    LABEL_TOTALS,
    cost_summary,
    override_tables,
)

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_AMOUNT_PATTERN = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"
_TEXT_COLUMNS = (
    "admit_date",
    "discharge_date",
    "admission_code",
    "discharge_code",
    "total_cost",
    "diagnosis_code",
    "department",
)
_PATIENT_LENGTHS = {
    "mrn": 20,
    "first_name": 50,
    "last_name": 50,
    "gender": 1,
    "zip_code": 10,
}
_DEMOGRAPHICS = (
    "mrn",
    "first_name",
    "last_name",
    "date_of_birth",
    "gender",
    "zip_code",
)


def _parse_datetime(
    expr: str, pattern: str = _DATE_PATTERN, sql_type: str = "DATE"
) -> str:
    is_well_formed = (
        f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {is_well_formed} THEN try_cast({expr} AS {sql_type}) END"


# Every line with its trimmed text as <column>_text and its parsed value, or null, as <column>_value.
PARSED_LINES = f"""(
    SELECT *,
           {_parse_datetime("admit_date_text")} AS admit_date_value,
           {_parse_datetime("discharge_date_text")} AS discharge_date_value,
           (SELECT admission_type_id FROM code_spellings WHERE spelling = upper(admission_code_text))
               AS admission_code_value,
           (SELECT discharge_type_id FROM code_spellings WHERE spelling = upper(discharge_code_text))
               AS discharge_code_value,
           CASE WHEN regexp_full_match(total_cost_text, '{_AMOUNT_PATTERN}')
                THEN try_cast(total_cost_text AS DECIMAL(12, 2)) END AS total_cost_value,
           CASE WHEN length(diagnosis_code_text) <= 10 THEN diagnosis_code_text END AS diagnosis_code_value,
           CASE WHEN length(department_text) <= 50 THEN department_text END AS department_value
    FROM (
        SELECT *, {", ".join(f"nullif(trim({name}, ' '), '') AS {name}_text" for name in _TEXT_COLUMNS)}
        FROM staged_events
    )
)"""


def has_parse_error(*columns: str) -> str:
    """Build a SQL predicate that is true if any of these ``PARSED_LINES`` columns has unparseable text."""
    return (
        "("
        + " OR ".join(
            f"{name}_text IS NOT NULL AND {name}_value IS NULL" for name in columns
        )
        + ")"
    )


TYPE_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT line_id, '{name}' AS column_name, '{violation}' AS violation, {name} AS raw_value
    FROM {PARSED_LINES} WHERE {has_parse_error(name)}"""
    for name, violation in (
        ("admit_date", "bad_date"),
        ("discharge_date", "bad_date"),
        ("total_cost", "bad_amount"),
        ("diagnosis_code", "too_long"),
        ("department", "too_long"),
    )
)

DEDUPED_LINES = f"""
SELECT event_id, line_id, patient_id, physician_id, {", ".join(_TEXT_COLUMNS)}, updated_at,
       count(*) OVER event AS copies,
       count(DISTINCT to_json(row(patient_id, physician_id, {", ".join(_TEXT_COLUMNS)}))) OVER event > 1
           AS conflicting
FROM staged_events
WHERE event_id IS NOT NULL
WINDOW event AS (PARTITION BY event_id)
QUALIFY row_number() OVER (event ORDER BY updated_at DESC NULLS LAST, line_id DESC) = 1
"""

FLAGGED_DATES = f"""
SELECT line_id, event_id, admit_date_value AS admit_date, discharge_date_value AS discharge_date,
       CASE WHEN admit_date_text IS NULL THEN 'missing_admit'
            WHEN {has_parse_error("admit_date")} THEN 'invalid_admit'
            WHEN {has_parse_error("discharge_date")} THEN 'invalid_discharge'
            WHEN discharge_date_value < admit_date_value THEN 'discharge_before_admit'
            WHEN discharge_date_text IS NULL THEN 'open'
            ELSE 'ok' END AS date_quality
FROM {PARSED_LINES}
"""

NORMALIZED_CODES = f"""
SELECT line_id,
       coalesce(admission_type_code, upper(admission_code_text)) AS admission_code,
       admission_code_text IS NOT NULL AND admission_type_code IS NULL AS admission_unmapped,
       coalesce(discharge_type_code, upper(discharge_code_text)) AS discharge_code,
       discharge_code_text IS NOT NULL AND discharge_type_code IS NULL AS discharge_unmapped,
       if(is_valid, rtrim(bare[:3] || '.' || bare[4:], '.'), upper(diagnosis_code_text)) AS diagnosis_code,
       is_valid IS FALSE AS diagnosis_invalid
FROM (
    SELECT *, replace(upper(diagnosis_code_text), '.', '') AS bare,
           regexp_full_match(bare, '[A-Z][0-9]{{2}}[A-Z0-9]{{0,4}}') AS is_valid
    FROM {PARSED_LINES}
)
LEFT JOIN admission_types ON admission_type_id = admission_code_value
LEFT JOIN discharge_types ON discharge_type_id = discharge_code_value
"""

_QUALITY_FLAGS = ", ".join(
    f"CASE WHEN {has_parse_error(name)} THEN '{name}' END"
    for name in sorted(_TEXT_COLUMNS)
)

CLEANSED_EVENTS = f"""
SELECT event_id, patient_id, physician_id, admit_date_value AS admit_date,
       discharge_date_value AS discharge_date, admission_code_value AS admission_type_id,
       discharge_code_value AS discharge_type_id, total_cost_value AS total_cost,
       diagnosis_code_value AS diagnosis_code, department_value AS department, updated_at, line_id,
       concat_ws(',', {_QUALITY_FLAGS}) AS quality_flags
FROM {PARSED_LINES}
WHERE event_id IS NOT NULL AND patient_id IS NOT NULL AND admit_date_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC NULLS LAST, line_id DESC) = 1
"""

FEED_COST_SUMMARY = cost_summary(f"({CLEANSED_EVENTS})")

DELIVERY_VERDICTS = f"""
SELECT delivery_id, count(*) AS line_count, count(*) FILTER (is_bad) AS bad_lines,
       min(line_id) FILTER (is_bad) AS first_bad_line_id, if(bad_lines = 0, 'accepted', 'rejected') AS status
FROM (
    SELECT delivery_id, line_id,
           event_id IS NULL OR patient_id IS NULL OR admit_date_value IS NULL
           OR {has_parse_error("discharge_date", "total_cost", "diagnosis_code", "department")}
           OR event_id IN (SELECT event_id FROM medical_events)
           OR count(*) OVER (PARTITION BY delivery_id, event_id) > 1 AS is_bad
    FROM {PARSED_LINES}
)
GROUP BY delivery_id
"""

MERGED_EVENTS = f"""
WITH incoming AS (
    SELECT c.* EXCLUDE (line_id, quality_flags),
           if(m.event_id IS NULL, s.received_at, m.created_at) AS created_at,
           CASE WHEN m.event_id IS NULL THEN 'inserted'
                WHEN c.updated_at > coalesce(m.updated_at, '-infinity') THEN 'updated'
                ELSE 'ignored' END AS merge_action
    FROM ({CLEANSED_EVENTS}) c
    JOIN staged_events s USING (line_id)
    LEFT JOIN medical_events m ON m.event_id = c.event_id
)
SELECT m.*, coalesce(i.merge_action, 'untouched') AS merge_action
FROM medical_events m LEFT JOIN incoming i USING (event_id)
WHERE i.merge_action IS DISTINCT FROM 'updated'
UNION ALL BY NAME
SELECT * FROM incoming WHERE merge_action <> 'ignored'
"""

_VALID_MESSAGES = f"""(
    SELECT *, {_parse_datetime("born")} AS date_of_birth,
           {_parse_datetime("created", _TIMESTAMP_PATTERN, "TIMESTAMP")} AS created_at
    FROM (
        SELECT message_id, received_at, patient_id, json_keys(body) AS named,
               {", ".join(f"body ->> '{name}' AS {name}" for name in _PATIENT_LENGTHS)},
               body ->> 'date_of_birth' AS born, body ->> 'created_at' AS created
        FROM (SELECT *, try_cast(payload AS JSON) AS body FROM patient_feed)
        WHERE patient_id IS NOT NULL AND json_type(body) = 'OBJECT'
    )
    WHERE (born IS NULL) = (date_of_birth IS NULL) AND (created IS NULL) = (created_at IS NULL)
      AND {" AND ".join(f"coalesce(length({name}), 0) <= {max_len}" for name, max_len in _PATIENT_LENGTHS.items())}
)"""

APPENDED_PATIENTS = f"""
SELECT * FROM patients
UNION ALL
SELECT patient_id, {", ".join(_DEMOGRAPHICS)}, if(list_contains(named, 'created_at'), created_at, received_at)
FROM {_VALID_MESSAGES} ANTI JOIN patients USING (patient_id)
QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY message_id) = 1
"""

_LATEST_PROVIDED_VALUES = ", ".join(
    f"""first({name} ORDER BY message_id DESC NULLS LAST)
        FILTER (message_id IS NULL OR list_contains(named, '{name}')) AS {name}"""
    for name in _DEMOGRAPHICS
)

UPSERTED_PATIENTS = f"""
SELECT patient_id, {_LATEST_PROVIDED_VALUES}, max(message_id) AS last_message_id
FROM (SELECT * FROM patients UNION ALL BY NAME SELECT * FROM {_VALID_MESSAGES})
GROUP BY patient_id
"""


def with_current_sources(query: str) -> str:
    """Rewrite the query to read the events, physicians and patients with all three feeds applied."""
    patients = f"({UPSERTED_PATIENTS})"
    return override_tables(
        query,
        medical_events=CURRENT_EVENTS,
        physicians=CURRENT_PHYSICIANS,
        patients=patients,
    )


CURRENT_LABEL_TOTALS = with_current_sources(LABEL_TOTALS)
