"""DuckDB reference queries that the tests use to verify the output of the identity jobs."""

from __future__ import annotations

from wardmill.plans.equivalent_sql import (
    first_visits,
    enriched_events_sql,
    readmissions,
)
from wardmill.reports.equivalent_sql import NEXT_ADMISSIONS, next_admissions

IDENTITY_CLUSTERS = """
WITH RECURSIVE folded AS (
    SELECT patient_id, date_of_birth, nullif(lower(trim(COLUMNS('^(mrn|first_name|last_name)$'), ' ')), '')
    FROM patients
), links AS (
    SELECT a.patient_id AS here, b.patient_id AS there FROM folded a JOIN folded b USING (mrn)
    UNION
    SELECT a.patient_id, b.patient_id FROM folded a JOIN folded b USING (first_name, last_name, date_of_birth)
), reached (patient_id, member) AS (
    SELECT patient_id, patient_id FROM patients
    UNION
    SELECT patient_id, there FROM reached JOIN links ON here = member
)
SELECT patient_id, min(member) AS master_patient_id, count(*) AS cluster_size FROM reached GROUP BY 1
"""

HIDDEN_READMISSIONS = f"""
WITH person_events AS (
    SELECT event_id, master_patient_id AS patient_id, admit_date, discharge_date
    FROM medical_events JOIN ({IDENTITY_CLUSTERS}) USING (patient_id)
)
SELECT * RENAME (patient_id AS master_patient_id)
FROM ({next_admissions("person_events")}) ANTI JOIN ({NEXT_ADMISSIONS}) USING (initial_event_id)
"""

MERGED_PATIENTS = f"""
WITH merged AS MATERIALIZED (
    SELECT e.* REPLACE (coalesce(master_patient_id, e.patient_id) AS patient_id),
           master_patient_id <> e.patient_id AS is_moved
    FROM medical_events e LEFT JOIN ({IDENTITY_CLUSTERS}) c ON c.patient_id = e.patient_id
)
SELECT patient_id, first_visit_date, first_physician_id, youngest_age, encounter_count, moved_encounters,
       coalesce(pairs, 0) AS readmission_pairs
FROM ({first_visits("merged")})
JOIN (
    SELECT patient_id, min(patient_age) AS youngest_age, count(*) AS encounter_count,
           count(*) FILTER (is_moved) AS moved_encounters
    FROM {enriched_events_sql("merged")} GROUP BY 1
) USING (patient_id)
LEFT JOIN (SELECT patient_id, count(*) AS pairs FROM ({readmissions("merged")}) GROUP BY 1) USING (patient_id)
"""
