"""Reference DuckDB queries over the input tables. Tests compare the output of each load against them."""

from __future__ import annotations

from wardmill.sources.schemas import NAMED_SPECIALTIES


def exact_mean_sql(value: str, precision: int, scale: int) -> str:
    """Return SQL for a mean that is rounded once, half away from zero."""
    scaled_sum = f"(sum({value}) * {10**scale})::HUGEINT"
    count = f"nullif(count({value}), 0)"
    rounded = (
        f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {count}) // (2 * {count}))"
    )
    return (
        f"(({rounded})::DECIMAL(30, 0) * {10**-scale})::DECIMAL({precision}, {scale})"
    )


def cost_total_sql(cost: str = "total_cost") -> str:
    return f"coalesce(sum({cost}), 0)::DECIMAL(22, 2)"


def month_start_sql(day: str) -> str:
    return f"date_trunc('month', {day})::DATE"


def enriched_events_sql(
    events: str = "medical_events", physicians: str = "physicians"
) -> str:
    """Return a subquery that enriches the events with all dimension attributes."""
    return f"""(
    SELECT e.*,
           coalesce(d.first_name || ' ' || d.last_name, 'Unassigned') AS physician_name,
           coalesce(d.specialty, 'Unknown') AS specialty,
           (e.discharge_date - e.admit_date)::INT AS length_of_stay,
           coalesce(admission_type_desc, 'Unknown') AS admission_type,
           a.is_emergency IS TRUE AS is_emergency,
           coalesce(discharge_type_desc, 'Not Discharged') AS discharge_type,
           (year(e.admit_date) - year(date_of_birth))::INT AS patient_age,
           CASE WHEN patient_age < 18 THEN '0-17' WHEN patient_age < 45 THEN '18-44'
                WHEN patient_age < 65 THEN '45-64' ELSE '65+' END AS age_group,
           coalesce(nullif(upper(trim(diagnosis_code, ' '))[:3], ''), 'Unknown') AS category
    FROM {events} e
    LEFT JOIN patients USING (patient_id)
    LEFT JOIN {physicians} d USING (physician_id)
    LEFT JOIN admission_types a USING (admission_type_id)
    LEFT JOIN discharge_types USING (discharge_type_id)
)"""


def encounters(events: str = "medical_events", physicians: str = "physicians") -> str:
    return f"""
SELECT event_id, patient_id, physician_id, physician_name, specialty, admit_date, discharge_date,
       length_of_stay, admission_type, is_emergency, discharge_type, patient_age, age_group, total_cost
FROM {enriched_events_sql(events, physicians)}
"""


def cost_summary(events: str = "medical_events") -> str:
    return f"""
SELECT {month_start_sql("admit_date")} AS summary_period, admission_type, specialty,
       count(*) AS encounter_count, sum(e.total_cost)::DECIMAL(14, 2) AS total_cost,
       {exact_mean_sql("e.total_cost", 12, 2)} AS avg_cost,
       min(e.total_cost) AS min_cost, max(e.total_cost) AS max_cost,
       {exact_mean_sql("length_of_stay", 5, 1)} AS avg_length_of_stay
FROM {enriched_events_sql(events)} e
WHERE e.total_cost IS NOT NULL
GROUP BY 1, 2, 3
"""


def first_visits(
    events: str = "medical_events", diagnosis: str = "NULL::VARCHAR"
) -> str:
    return f"""
SELECT DISTINCT ON (patient_id)
       patient_id, admit_date AS first_visit_date, physician_id AS first_physician_id,
       physician_name AS first_physician, specialty AS first_specialty,
       admission_type AS first_admission_type, {diagnosis} AS first_diagnosis
FROM {enriched_events_sql(events)}
ORDER BY patient_id, admit_date, event_id
"""


def readmissions(events: str = "medical_events") -> str:
    return f"""
SELECT patient_id, a.event_id AS initial_event_id, a.admit_date AS initial_admit_date,
       a.discharge_date AS initial_discharge, a.diagnosis_code AS initial_diagnosis,
       b.event_id AS readmit_event_id, b.admit_date AS readmit_date, b.diagnosis_code AS readmit_diagnosis,
       (b.admit_date - a.discharge_date)::INT AS days_to_readmit,
       days_to_readmit <= 30 AS is_30_day_readmit, days_to_readmit <= 7 AS is_7_day_readmit
FROM {events} a JOIN {events} b USING (patient_id)
WHERE b.admit_date - a.discharge_date BETWEEN 1 AND 30
"""


def specialty_crosstab(
    events: str = "medical_events", counted: str = "*", total: str = "total_encounters"
) -> str:
    pivot_cols = (
        f"count({counted}) FILTER (specialty = '{label}') AS {name}"
        for name, label in NAMED_SPECIALTIES.items()
    )
    return f"""
SELECT {month_start_sql("admit_date")} AS report_period, {", ".join(pivot_cols)},
       count({counted}) FILTER (specialty NOT IN {tuple(NAMED_SPECIALTIES.values())}) AS other,
       count({counted}) AS {total}
FROM {enriched_events_sql(events)}
GROUP BY 1
"""


def control_totals(events: str = "medical_events") -> str:
    tables = [
        ("medical_encounters", encounters(events), "admit_date", "sum(total_cost)"),
        ("cost_summary", cost_summary(events), "summary_period", "sum(total_cost)"),
        (
            "first_visits",
            first_visits(events),
            "first_visit_date",
            "count(first_physician_id)",
        ),
        (
            "readmission_analysis",
            readmissions(events),
            "readmit_date",
            "sum(days_to_readmit)",
        ),
        (
            "specialty_counts",
            specialty_crosstab(events),
            "report_period",
            "sum(total_encounters)",
        ),
    ]
    return "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS table_name, count(*) AS row_count, min({date_col}) AS first_date,
        max({date_col}) AS last_date, coalesce({total}, 0)::DECIMAL(22, 2) AS control_total FROM ({query})"""
        for name, query, date_col, total in tables
    )


def override_tables(query: str, **tables: str) -> str:
    """Wrap the query in CTEs that override the given input tables. An override may reference the table it replaces."""
    override_ctes = ", ".join(
        f"new_{name} AS MATERIALIZED (FROM {source})" for name, source in tables.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in tables)
    return f"WITH {override_ctes} FROM (WITH {alias_ctes} FROM ({query}))"


LATEST_EVENT_CHANGES = (
    "(SELECT DISTINCT ON (event_id) * FROM event_changes ORDER BY change_id DESC)"
)

CURRENT_EVENTS = f"""(
    SELECT *, NULL::BIGINT AS last_change_id FROM medical_events ANTI JOIN event_changes USING (event_id)
    UNION ALL
    SELECT * EXCLUDE (change_id, received_at, is_deleted), change_id
    FROM {LATEST_EVENT_CHANGES} WHERE NOT is_deleted
)"""

CURRENT_PHYSICIANS = """(
    SELECT * FROM physicians ANTI JOIN physician_changes USING (physician_id)
    UNION ALL
    (SELECT DISTINCT ON (physician_id) * EXCLUDE (change_id, received_at)
     FROM physician_changes ORDER BY change_id DESC)
)"""

SOURCE_ROW_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in (
        "admission_types",
        "discharge_types",
        "physicians",
        "patients",
        "medical_events",
    )
)

ENCOUNTERS = encounters()
COST_SUMMARY = cost_summary()
FIRST_VISITS = first_visits()
FIRST_VISITS_WITH_DIAGNOSIS = first_visits(diagnosis="diagnosis_code")
READMISSIONS = readmissions()
SPECIALTY_COUNTS = specialty_crosstab()
CONTROL_TOTALS = control_totals()

NUMBERED_COST_SUMMARY = f"""
SELECT row_number() OVER (ORDER BY summary_period, admission_type, specialty) AS summary_id, *
FROM ({COST_SUMMARY})
"""

# Excludes file_count, which depends on how the table was written.
ENCOUNTER_MONTHS = f"""
SELECT {month_start_sql("admit_date")} AS admit_month, count(*) AS row_count,
       count(DISTINCT patient_id) AS patient_count, min(admit_date) AS first_admit_date,
       max(admit_date) AS last_admit_date, {cost_total_sql()} AS total_cost
FROM medical_events
GROUP BY 1
"""

PARTLY_RELOADED_SPECIALTY_COUNTS = f"""
WITH recent AS ({specialty_crosstab(f"(FROM {CURRENT_EVENTS} WHERE admit_date >= DATE '2024-10-01')")})
SELECT *, 2 AS load_number FROM recent
UNION ALL
SELECT *, 1 FROM ({SPECIALTY_COUNTS}) ANTI JOIN recent USING (report_period)
"""

UPSERTED_EVENTS = f"SELECT * FROM {CURRENT_EVENTS}"
CURRENT_ENCOUNTERS = encounters(CURRENT_EVENTS)
CURRENT_FIRST_VISITS = first_visits(CURRENT_EVENTS, diagnosis="diagnosis_code")
CURRENT_CONTROL_TOTALS = control_totals(CURRENT_EVENTS)

# These two queries exclude the surrogate keys, which depend on the batch boundaries.
CURRENT_COST_SUMMARY = cost_summary(CURRENT_EVENTS)
CURRENT_READMISSIONS = readmissions(CURRENT_EVENTS)

RESTATED_ENCOUNTERS = f"""
SELECT event_id, now.physician_id, now.physician_name, now.specialty,
       now.physician_name <> was.physician_name OR now.specialty <> was.specialty AS restated
FROM {enriched_events_sql(physicians=CURRENT_PHYSICIANS)} now JOIN {enriched_events_sql()} was USING (event_id)
"""

LABEL_TOTALS = "\nUNION ALL\n".join(
    [
        *(
            f"""SELECT '{table}' AS table_name, '{name}' AS column_name, coalesce({name}::VARCHAR, 'Unknown') AS label,
            sum({weight})::BIGINT AS total FROM ({query}) GROUP BY 3"""
            for table, query, weight, names in (
                (
                    "medical_encounters",
                    ENCOUNTERS,
                    1,
                    ("physician_name", "specialty", "patient_age", "age_group"),
                ),
                (
                    "first_visits",
                    FIRST_VISITS,
                    1,
                    ("first_physician", "first_specialty"),
                ),
                ("cost_summary", COST_SUMMARY, "encounter_count", ("specialty",)),
            )
            for name in names
        ),
        *(
            f"SELECT 'specialty_counts', '{name}', 'all', coalesce(sum({name}), 0)::BIGINT FROM ({SPECIALTY_COUNTS})"
            for name in (*NAMED_SPECIALTIES, "other", "total_encounters")
        ),
    ]
)
