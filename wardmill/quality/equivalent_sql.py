"""What the checks must find, stated plainly in DuckDB SQL. The tests compare the two."""

from __future__ import annotations

from wardmill.plans import equivalent_sql as loads
from wardmill.plans.encounters import ENCOUNTER_COLUMNS
from wardmill.plans.equivalent_sql import (
    CURRENT_EVENTS,
    CURRENT_PHYSICIANS,
    cost_total_sql,
    encounters,
    month_start_sql,
)
from wardmill.sources.schemas import (
    ANALYTICS_TABLES,
    FEEDS,
    MEDICAL_EVENTS,
    PATIENTS,
    PHYSICIANS,
    SOURCE_TABLES,
    TEXT,
)
from wardmill.staging.equivalent_sql import with_current_sources

_UNION_ALL = "\nUNION ALL\n"
_LOOKUPS = ("patient", "physician", "admission_type", "discharge_type")
_REQUIRED = {spec.name: spec.required for spec in SOURCE_TABLES} | {
    "staged_events": MEDICAL_EVENTS.required
}

DUPLICATE_KEYS = _UNION_ALL.join(
    f"""SELECT '{spec.name}' AS table_name, {spec.key[0]} AS key_value, count(*) AS row_count
    FROM {spec.name} WHERE key_value IS NOT NULL GROUP BY key_value HAVING row_count > 1"""
    for spec in (*SOURCE_TABLES, *FEEDS)
)

NULL_VIOLATIONS = _UNION_ALL.join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
    count(*) - count({name}) AS null_count, count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_count,
    null_count = 0 AS passed FROM {table}"""
    for table, names in _REQUIRED.items()
    for name in names
)

_ORPHANS_PER_LOOKUP = _UNION_ALL.join(
    f"""SELECT '{name}' AS relationship, count(*) - count({name}_id) AS null_ids,
    count({name}_id) AS orphan_events, count(DISTINCT {name}_id) AS orphan_ids, count(*) AS lost_events,
    {cost_total_sql()} AS lost_cost FROM medical_events ANTI JOIN {name}s USING ({name}_id)"""
    for name in _LOOKUPS
)

ORPHAN_KEYS = f"""
{_ORPHANS_PER_LOOKUP}
UNION ALL
SELECT 'any', NULL, NULL, NULL, count(*), {cost_total_sql()}
FROM medical_events
WHERE event_id NOT IN (
    SELECT event_id FROM medical_events {" ".join(f"JOIN {name}s USING ({name}_id)" for name in _LOOKUPS)}
)
"""

COLUMN_PROFILE = _UNION_ALL.join(
    f"""SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
    count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
    coalesce(max(copies), 0) AS top_value_count,
    {"max(length(cell))" if field.type == TEXT else "NULL"}::INT AS max_length
    FROM (SELECT {field.name} AS cell, count(cell) OVER (PARTITION BY cell) AS copies FROM {spec.name})"""
    for spec in (MEDICAL_EVENTS, PATIENTS, PHYSICIANS)
    for field in spec.fields
)

DUPLICATE_ENCOUNTERS = """
SELECT event_id, min(event_id) OVER alike AS original_event_id, patient_id, admit_date, total_cost,
       count(*) OVER alike AS copies
FROM medical_events
WINDOW alike AS (
    PARTITION BY patient_id, physician_id, admit_date, discharge_date, admission_type_id, discharge_type_id,
                 total_cost, diagnosis_code, department
)
QUALIFY event_id <> original_event_id
"""

OVERLAPPING_STAYS = """
SELECT a.event_id, b.event_id AS other_event_id, patient_id,
       greatest(a.admit_date, b.admit_date) AS overlap_start,
       (least(a.discharge_date, b.discharge_date) - overlap_start)::INT AS overlap_nights
FROM medical_events a JOIN medical_events b USING (patient_id)
WHERE a.event_id < b.event_id AND a.discharge_date IS NOT NULL AND b.discharge_date IS NOT NULL
  AND overlap_nights > 0
"""

IMPLAUSIBLE_ENCOUNTERS = """
WITH dated AS (
    SELECT *, min(discharge_date) FILTER (discharge_type_code = 'DIED') OVER (PARTITION BY patient_id) AS died
    FROM medical_events
    LEFT JOIN patients USING (patient_id)
    LEFT JOIN physicians USING (physician_id)
    LEFT JOIN discharge_types USING (discharge_type_id)
), judged AS (
    SELECT event_id, patient_id,
           discharge_date < admit_date AS discharge_before_admit,
           total_cost < 0 AS negative_cost,
           discharge_type_id IS NOT NULL AND discharge_date IS NULL AS discharge_type_without_date,
           admit_date < date_of_birth AS admit_before_birth,
           admit_date < hire_date AS admit_before_hire,
           admit_date > died AS admit_after_death
    FROM dated
)
SELECT event_id, finding, patient_id
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (event_id, patient_id)) INTO NAME finding VALUE holds)
WHERE holds
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN was.{name} IS DISTINCT FROM now.{name} THEN '{name}' END"
    for name in sorted(ENCOUNTER_COLUMNS)
)

STALE_ENCOUNTERS = f"""
SELECT coalesce(was.event_id, now.event_id) AS event_id,
       CASE WHEN was.event_id IS NULL THEN 'added' WHEN now.event_id IS NULL THEN 'removed'
            ELSE 'changed' END AS difference,
       CASE WHEN difference = 'changed' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
FROM ({encounters()}) was
FULL JOIN ({encounters(CURRENT_EVENTS, CURRENT_PHYSICIANS)}) now ON was.event_id = now.event_id
WHERE changed_columns IS DISTINCT FROM ''
"""

REPORT_RECONCILIATION = f"""
SELECT {month_start_sql("admit_date")} AS report_period,
       count(*) FILTER (reported) AS reported_encounters,
       count(total_cost) FILTER (reported) AS reported_costed,
       {cost_total_sql("if(reported, total_cost, 0)")} AS reported_cost,
       count(*) FILTER (NOT reported) AS source_encounters,
       count(total_cost) FILTER (NOT reported) AS source_costed,
       {cost_total_sql("if(reported, 0, total_cost)")} AS source_cost,
       (reported_encounters, reported_costed, reported_cost)
           = (source_encounters, source_costed, source_cost) AS in_balance
FROM (
    SELECT admit_date, total_cost, true AS reported FROM medical_events
    UNION ALL
    SELECT admit_date, total_cost, false FROM {CURRENT_EVENTS}
)
GROUP BY 1
"""

_AUDITED_LOADS = (
    loads.ENCOUNTERS,
    loads.COST_SUMMARY,
    loads.FIRST_VISITS,
    loads.READMISSIONS,
    loads.SPECIALTY_COUNTS,
)

WAREHOUSE_AUDIT = _UNION_ALL.join(
    f"""SELECT '{spec.name}' AS table_name, count(was) AS stored_rows, count(due) AS due_rows,
           count(*) - stored_rows AS missing_rows, count(*) - due_rows AS surplus_rows,
           count(*) FILTER (was <> due) AS changed_rows, missing_rows + surplus_rows + changed_rows = 0 AS in_sync
    FROM (SELECT *, to_json(loaded)::VARCHAR AS was FROM ({rows}) loaded)
    FULL JOIN (SELECT *, to_json(fresh)::VARCHAR AS due FROM ({with_current_sources(rows)}) fresh)
    USING ({", ".join(spec.key)})"""
    for spec, rows in zip(ANALYTICS_TABLES, _AUDITED_LOADS, strict=True)
)
