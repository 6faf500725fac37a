"""Reference DuckDB queries that the tests compare with each stream's output once all input is processed."""

from __future__ import annotations

from wardmill.plans.equivalent_sql import (
    CURRENT_EVENTS,
    LATEST_EVENT_CHANGES,
    READMISSIONS,
    cost_summary,
)
from wardmill.staging.equivalent_sql import PARSED_LINES, has_parse_error

CHANGED_EVENT_COST_SUMMARY = cost_summary(
    f"(FROM {LATEST_EVENT_CHANGES} WHERE NOT is_deleted)"
)

READMISSION_ALERTS = f"""
SELECT initial_event_id, readmit_event_id, patient_id, initial_discharge, readmit_date, days_to_readmit
FROM ({READMISSIONS})
WHERE is_7_day_readmit
"""

OPEN_STAYS = f"""
SELECT event_id, patient_id, physician_id, admit_date, department, total_cost
FROM {CURRENT_EVENTS}
WHERE discharge_date IS NULL
"""

LANDED_CHANGES = "SELECT DISTINCT * FROM event_changes"

FEED_QUALITY = f"""
SELECT received_at::DATE AS received_date, coalesce(source_system, 'Unknown') AS source_system,
       count(*) AS line_count,
       count(*) FILTER (event_id IS NULL OR patient_id IS NULL OR admit_date_text IS NULL) AS missing_required,
       count(*) FILTER {has_parse_error("admit_date", "discharge_date")} AS invalid_dates,
       count(*) FILTER {has_parse_error("admission_code", "discharge_code")} AS unmapped_codes
FROM {PARSED_LINES}
GROUP BY 1, 2
"""

EMERGENCY_VOLUME = """
SELECT department, week_start, count(*) AS emergency_count
FROM (
    SELECT coalesce(department, 'Unknown') AS department, admit_date - unnest(range(7))::INT AS week_start
    FROM medical_events JOIN admission_types USING (admission_type_id)
    WHERE is_emergency
)
GROUP BY 1, 2
"""
