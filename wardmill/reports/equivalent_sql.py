"""What the reports must return, stated plainly in DuckDB SQL. The tests compare the two.

These favour the obvious way over the scalable one, so that they share no tricks with the code they check.
"""

from __future__ import annotations

from wardmill.plans.equivalent_sql import (
    CURRENT_EVENTS,
    cost_total_sql,
    exact_mean_sql,
    enriched_events_sql,
    month_start_sql,
    specialty_crosstab,
    override_tables,
)

STAYS = enriched_events_sql()

# Every labelled event with its wait: the days from its discharge to the patient's next admission.
READMISSION_INTERVALS = f"""(
    SELECT *, (SELECT min(later.admit_date) FROM medical_events later
               WHERE later.patient_id = stay.patient_id AND later.admit_date > stay.discharge_date
              ) - discharge_date AS wait
    FROM {STAYS} stay
)"""

_LAST_ADMISSION = "(SELECT max(admit_date) FROM medical_events)"


def next_admissions(events: str = "medical_events") -> str:
    return f"""
SELECT a.event_id AS initial_event_id, patient_id, a.discharge_date AS initial_discharge,
       b.event_id AS readmit_event_id, b.admit_date AS readmit_date,
       (b.admit_date - a.discharge_date)::INT AS days_to_readmit
FROM {events} a JOIN {events} b USING (patient_id)
WHERE days_to_readmit BETWEEN 1 AND 30
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY b.admit_date, b.event_id) = 1
"""


def _percentile(value: str, percent: int) -> str:
    return f"list({value} ORDER BY {value})[(count(*) * {percent} + 99) // 100]"


# Readmissions

NEXT_ADMISSIONS = next_admissions()

READMISSION_RATES = f"""
SELECT {month_start_sql("discharge_date")} AS discharge_month, specialty, count(*) AS discharges,
       count(*) FILTER (wait <= 3) AS readmitted_3, count(*) FILTER (wait <= 7) AS readmitted_7,
       count(*) FILTER (wait <= 30) AS readmitted_30,
       readmitted_3 / discharges AS rate_3, readmitted_7 / discharges AS rate_7,
       readmitted_30 / discharges AS rate_30
FROM {READMISSION_INTERVALS}
WHERE discharge_date IS NOT NULL
GROUP BY 1, 2
"""

READMISSION_DIAGNOSIS_PAIRS = f"""
SELECT a.category AS initial_category, b.category AS readmit_category, count(*) AS pair_count,
       count(*) FILTER (b.admit_date - a.discharge_date <= 7) AS within_7_days,
       count(DISTINCT patient_id) AS patient_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.category) AS pair_share
FROM {STAYS} a JOIN {STAYS} b USING (patient_id)
WHERE b.admit_date - a.discharge_date BETWEEN 1 AND 30
GROUP BY a.category, b.category
"""

READMISSION_COST_BURDEN = f"""
SELECT {month_start_sql("discharge_date")} AS discharge_month, specialty, count(*) AS readmissions,
       count(*) - count(total_cost) AS uncosted, {cost_total_sql()} AS readmission_cost
FROM (
    SELECT a.discharge_date, a.specialty, b.total_cost
    FROM {STAYS} a JOIN medical_events b USING (patient_id)
    WHERE b.admit_date - a.discharge_date BETWEEN 1 AND 30
    QUALIFY row_number() OVER (PARTITION BY b.event_id ORDER BY a.discharge_date DESC, a.event_id) = 1
)
GROUP BY 1, 2
"""

EXCESS_READMISSION_RATIOS = f"""
SELECT physician_id, count(*) AS discharges, count(*) FILTER (wait <= 30) AS observed, sum(risk) AS expected,
       observed / nullif(expected, 0) AS excess_ratio
FROM (
    SELECT *, avg(if(wait <= 30, 1, 0)) OVER (PARTITION BY category, age_group) AS risk
    FROM {READMISSION_INTERVALS} WHERE discharge_date IS NOT NULL
)
WHERE physician_id IS NOT NULL
GROUP BY 1
"""

READMISSION_CURVE = f"""
SELECT *, 1 - product(1 - readmitted / at_risk) OVER (PARTITION BY discharge_type ORDER BY days_after)
              AS cumulative_rate
FROM (
    SELECT discharge_type, d::INT AS days_after, count(*) AS at_risk, count(*) FILTER (wait = d) AS readmitted
    FROM (SELECT *, unnest(generate_series(1, 30)) AS d FROM {READMISSION_INTERVALS})
    WHERE {_LAST_ADMISSION} - discharge_date >= d AND (wait IS NULL OR wait >= d)
    GROUP BY 1, 2
)
"""

READMISSION_CHAINS = f"""
WITH RECURSIVE links AS (
    SELECT n.*, coalesce(e.total_cost, 0)::DECIMAL(22, 2) AS cost
    FROM ({next_admissions("(FROM medical_events WHERE (discharge_date < admit_date) IS NOT TRUE)")}) n
    JOIN medical_events e ON e.event_id = n.readmit_event_id
), walks (event_id, patient_id, final_event_id, readmissions_ahead, cost_ahead) AS (
    SELECT initial_event_id, patient_id, readmit_event_id, 1, cost FROM links
    UNION ALL
    SELECT event_id, walks.patient_id, readmit_event_id, readmissions_ahead + 1, cost_ahead + cost
    FROM walks JOIN links ON initial_event_id = final_event_id
)
SELECT * FROM walks WHERE final_event_id NOT IN (SELECT initial_event_id FROM links)
"""

# Costs

FISCAL_COST_ROLLUP = f"""
SELECT ['specialty', 'quarter', 'year', 'total'][bit_count(grouping(fiscal_year, fiscal_quarter, specialty)) + 1]
           AS grain,
       fiscal_year, fiscal_quarter, specialty, count(*) AS encounter_count,
       {cost_total_sql("cost")} AS total_cost, {exact_mean_sql("cost", 12, 2)} AS avg_cost
FROM (
    SELECT coalesce(fiscal_year, 0) AS fiscal_year, coalesce(fiscal_quarter, 0) AS fiscal_quarter,
           specialty, total_cost AS cost
    FROM {STAYS} LEFT JOIN fiscal_periods ON period_start = {month_start_sql("admit_date")}
    WHERE total_cost IS NOT NULL
)
GROUP BY ROLLUP (fiscal_year, fiscal_quarter, specialty)
HAVING count(*) > 0
"""

MONTHLY_COST_TREND = f"""
WITH monthly AS (
    SELECT specialty, {month_start_sql("admit_date")} AS summary_period, {cost_total_sql()} AS total_cost
    FROM {STAYS} WHERE total_cost IS NOT NULL GROUP BY 1, 2
), compared AS (
    SELECT a.*, b.total_cost AS cost, date_diff('month', b.summary_period, a.summary_period) AS months_ago
    FROM monthly a JOIN monthly b USING (specialty)
)
SELECT specialty, summary_period, total_cost,
       {cost_total_sql("if(months_ago = 1, cost, 0)")} AS prior_month_cost,
       {cost_total_sql("if(months_ago = 12, cost, 0)")} AS prior_year_cost,
       {cost_total_sql("if(months_ago BETWEEN 0 AND 11, cost, 0)")} AS trailing_12_month_cost,
       total_cost::DOUBLE / nullif(prior_year_cost, 0)::DOUBLE AS year_over_year_ratio
FROM compared
GROUP BY 1, 2, 3
"""

MONTHLY_COST_ACCRUAL = f"""
WITH stays AS (
    SELECT event_id, specialty, admit_date, greatest(length_of_stay, 0) AS nights,
           (coalesce(total_cost, 0) * 100)::HUGEINT AS cents
    FROM {STAYS}
), months AS (
    SELECT event_id, specialty, nights, cents, {month_start_sql("admit_date + night::INT")} AS accrual_month,
           count(*) FILTER (nights > 0) AS own_nights
    FROM (SELECT *, unnest(range(greatest(nights, 1))) AS night FROM stays)
    GROUP BY ALL
), accrued AS (
    SELECT *, sum(own_nights) OVER (PARTITION BY event_id ORDER BY accrual_month) AS so_far,
           if(nights = 0, cents, sign(cents) * ((2 * abs(cents) * so_far + nights) // nullif(2 * nights, 0)))
               AS due
    FROM months
)
SELECT accrual_month, specialty, count(*) AS stay_count, sum(own_nights)::BIGINT AS patient_nights,
       (sum(increase)::DECIMAL(30, 0) * 0.01)::DECIMAL(22, 2) AS accrued_cost
FROM (SELECT *, due - lag(due, 1, 0) OVER (PARTITION BY event_id ORDER BY accrual_month) AS increase FROM accrued)
GROUP BY 1, 2
"""

PATIENT_COST_CONCENTRATION = f"""
SELECT *, rank() OVER dearest AS cost_rank, (sum(total_cost) OVER dearest)::DECIMAL(22, 2) AS cumulative_cost,
       cumulative_cost::DOUBLE / nullif(sum(total_cost) OVER (), 0)::DOUBLE AS cumulative_share
FROM (SELECT patient_id, {cost_total_sql()} AS total_cost FROM medical_events WHERE total_cost IS NOT NULL GROUP BY 1)
WINDOW dearest AS (ORDER BY total_cost DESC)
"""

TOP_DIAGNOSES = f"""
SELECT *, (rank() OVER (PARTITION BY specialty, admit_year ORDER BY total_cost DESC))::INT AS cost_rank
FROM (
    SELECT specialty, year(admit_date)::INT AS admit_year, category, count(*) AS encounter_count,
           count(DISTINCT patient_id) AS patient_count, {cost_total_sql()} AS total_cost
    FROM {STAYS} WHERE total_cost IS NOT NULL GROUP BY 1, 2, 3
)
QUALIFY cost_rank <= 10
"""

# Patients

VISIT_SEQUENCE = """
SELECT event_id, patient_id, admit_date, row_number() OVER visits AS visit_rank,
       lag(event_id) OVER visits AS previous_event_id,
       (admit_date - lag(discharge_date) OVER visits)::INT AS days_since_previous_discharge,
       coalesce(sum(total_cost) OVER visits, 0)::DECIMAL(22, 2) AS running_cost
FROM medical_events
WINDOW visits AS (PARTITION BY patient_id ORDER BY admit_date, event_id)
"""

PATIENT_UTILIZATION = f"""
SELECT patient_id, bool_or(is_listed IS NOT NULL) AS is_registered, count(event_id) AS encounter_count,
       count(*) FILTER (is_emergency) AS emergency_count,
       count(event_id) - count(discharge_date) AS open_stays,
       sum(greatest(length_of_stay, 0))::BIGINT AS total_nights, {cost_total_sql()} AS total_cost,
       count(*) FILTER (wait <= 30) AS readmitted_count, max(admit_date) AS last_visit_date,
       last(diagnosis_code ORDER BY admit_date, event_id) AS last_diagnosis
FROM {READMISSION_INTERVALS} FULL JOIN (SELECT patient_id, true AS is_listed FROM patients) USING (patient_id)
GROUP BY 1
"""

FREQUENT_EMERGENCY_PATIENTS = f"""
SELECT patient_id, min(admit_date) FILTER (yearly >= 4) AS first_qualifying_date, max(yearly) AS peak_visits,
       count(*) AS emergency_visits
FROM (
    SELECT *, count(*) OVER (PARTITION BY patient_id ORDER BY admit_date RANGE INTERVAL 364 DAYS PRECEDING)
                  AS yearly
    FROM {STAYS} WHERE is_emergency
)
GROUP BY 1
HAVING peak_visits >= 4
"""

CARE_EPISODES = f"""
WITH covers AS (
    SELECT *, greatest(admit_date, discharge_date) AS last_day FROM medical_events
), starts AS (
    SELECT DISTINCT patient_id, admit_date AS episode_start
    FROM covers a
    WHERE NOT EXISTS (
        FROM covers b WHERE b.patient_id = a.patient_id AND a.admit_date BETWEEN b.admit_date + 1 AND b.last_day
    )
)
SELECT covers.patient_id, episode_start, max(last_day) AS episode_end, count(*) AS encounter_count,
       min(event_id) FILTER (admit_date = episode_start) AS first_event_id, {cost_total_sql()} AS total_cost,
       bool_or(discharge_date IS NULL) AS has_open_stay
FROM covers ASOF JOIN starts ON covers.patient_id = starts.patient_id AND admit_date >= episode_start
GROUP BY 1, 2
"""

# Population

AGE_DISTRIBUTION = f"""
SELECT age_group, patient_id, count(*) AS encounter_count,
       count(*) OVER (PARTITION BY age_group) AS group_patient_count
FROM {STAYS}
GROUP BY 1, 2
"""

COHORT_ACTIVITY = f"""
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT patient_id, {month_start_sql("min(admit_date)")} AS cohort_month FROM medical_events GROUP BY 1)
)
SELECT cohort_month, date_diff('month', cohort_month, admit_date)::INT AS months_since, cohort_size,
       count(DISTINCT patient_id) AS active_patients, count(*) AS encounter_count,
       {cost_total_sql()} AS total_cost, active_patients / cohort_size AS active_share
FROM medical_events JOIN cohorts USING (patient_id)
GROUP BY 1, 2, 3
"""

NEW_AND_RETURNING_PATIENTS = f"""
WITH seen AS (SELECT DISTINCT patient_id, specialty, {month_start_sql("admit_date")} AS report_period FROM {STAYS})
SELECT report_period, specialty, count(*) AS patient_count, count(*) FILTER (NOT known) AS new_patients,
       count(*) FILTER (known AND NOT known_here) AS new_to_specialty,
       count(*) FILTER (known_here) AS returning_patients
FROM (
    SELECT a.*, count(b.patient_id) > 0 AS known, bool_or(a.specialty = b.specialty) IS TRUE AS known_here
    FROM seen a LEFT JOIN seen b ON a.patient_id = b.patient_id AND b.report_period < a.report_period
    GROUP BY ALL
)
GROUP BY 1, 2
"""

DISCHARGE_OUTCOMES = f"""
SELECT specialty, age_group, discharge_type, count(*) AS encounter_count,
       count(*) / sum(count(*)) OVER (PARTITION BY specialty, age_group) AS outcome_share
FROM {STAYS}
GROUP BY 1, 2, 3
"""

DASHBOARD_CUBE = f"""
SELECT specialty, age_group, is_emergency, count(*) AS encounter_count,
       count(DISTINCT patient_id) AS patient_count, {cost_total_sql()} AS total_cost
FROM {STAYS}
GROUP BY CUBE (specialty, age_group, is_emergency)
HAVING count(*) > 0
"""

# Physicians

PHYSICIAN_PERFORMANCE = f"""
SELECT physician_id, physician_name, specialty, count(*) AS encounter_count,
       count(DISTINCT patient_id) AS patient_count, {exact_mean_sql("total_cost", 12, 2)} AS avg_cost,
       count(discharge_date) AS discharges, avg(length_of_stay) AS avg_length_of_stay,
       count(*) FILTER (wait <= 30) AS readmitted, readmitted / nullif(discharges, 0) AS readmission_rate
FROM {READMISSION_INTERVALS}
GROUP BY 1, 2, 3
"""

PHYSICIAN_COST_PERCENTILES = f"""
SELECT physician_id, count(*) AS encounter_count,
       {_percentile("total_cost", 25)} AS p25_cost, {_percentile("total_cost", 50)} AS median_cost,
       {_percentile("total_cost", 75)} AS p75_cost, {_percentile("total_cost", 95)} AS p95_cost
FROM medical_events
WHERE physician_id IS NOT NULL AND total_cost IS NOT NULL
GROUP BY 1
"""

CASELOAD_AT_ADMISSION = """
WITH caseloads AS (
    SELECT physician_id, a.admit_date,
           count(*) FILTER (b.discharge_date IS NULL OR greatest(b.admit_date, b.discharge_date) >= a.admit_date)
               AS active_stays,
           count(*) FILTER (b.admit_date >= a.admit_date - 29) AS admissions_30_days
    FROM (SELECT DISTINCT physician_id, admit_date FROM medical_events) a
    JOIN medical_events b USING (physician_id)
    WHERE b.admit_date <= a.admit_date
    GROUP BY 1, 2
)
SELECT event_id, caseloads.* FROM medical_events JOIN caseloads USING (physician_id, admit_date)
"""

# Capacity

DAILY_CENSUS = f"""
WITH stay_days AS (
    SELECT coalesce(department, 'Unknown') AS department, admit_date, discharge_date,
           admit_date + unnest(generate_series(0, least(discharge_date, {_LAST_ADMISSION}) - admit_date))::INT
               AS census_date
    FROM medical_events
    WHERE (discharge_date < admit_date) IS NOT TRUE
)
SELECT department, census_date, count(*) FILTER (admit_date = census_date) AS admissions,
       count(*) FILTER (discharge_date = census_date) AS discharges, count(*) - discharges AS occupied_beds
FROM stay_days
GROUP BY 1, 2
"""

LONG_STAY_OUTLIERS = f"""
WITH finished AS (FROM {STAYS} WHERE length_of_stay >= 0), quartiles AS (
    SELECT category, {_percentile("length_of_stay", 25)} AS lower_quartile,
           {_percentile("length_of_stay", 75)} AS upper_quartile
    FROM finished GROUP BY 1
)
SELECT event_id, category, length_of_stay, lower_quartile, upper_quartile, total_cost
FROM finished JOIN quartiles USING (category)
WHERE length_of_stay > upper_quartile + 1.5 * (upper_quartile - lower_quartile)
"""

# Specialties

SPECIALTY_PIVOT_CELLS = f"""
WITH named AS (
    SELECT {month_start_sql("admit_date")} AS report_period,
           lower(trim(regexp_replace(specialty, '[^A-Za-z0-9]+', '_', 'g'), '_')) AS words,
           'n_' || coalesce(nullif(words, ''), 'unknown') AS name
    FROM {STAYS}
)
SELECT report_period, column_name, count(*) FILTER (name = column_name) AS encounter_count
FROM (SELECT *, unnest((SELECT list(DISTINCT name) FROM named)) AS column_name FROM named)
GROUP BY 1, 2
"""

SPECIALTY_PATIENT_PIVOT = specialty_crosstab(
    counted="DISTINCT patient_id", total="total_patients"
)

SPECIALTY_ROSTER = """
SELECT coalesce(d.specialty, 'Unknown') AS specialty, d.physician_id,
       d.first_name || ' ' || d.last_name AS physician_name, count(event_id) AS encounter_count
FROM physicians d FULL JOIN medical_events e ON d.physician_id = e.physician_id
GROUP BY 1, 2, 3
"""

SPECIALTY_DISTRIBUTION = f"""
SELECT specialty, count(event_id) AS encounter_count, count(id) AS physician_count,
       coalesce(list(id ORDER BY id) FILTER (id IS NOT NULL), []) AS physician_ids
FROM (
    SELECT specialty, event_id, NULL AS id FROM {STAYS}
    UNION ALL
    SELECT coalesce(specialty, 'Unknown'), NULL, physician_id FROM physicians
)
GROUP BY 1
"""

# Estimates

HEAVY_IDS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, {name} AS id_value, count(*) AS estimated_count, total_rows
    FROM (SELECT *, count(*) OVER () AS total_rows FROM medical_events)
    WHERE {name} IS NOT NULL GROUP BY ALL HAVING count(*) * 10000 >= total_rows"""
    for name in ("patient_id", "physician_id")
)

COST_CHANGE_DRIVERS = f"""
WITH costed AS (
    SELECT specialty, year(admit_date)::INT AS admit_year, category, total_cost AS cost
    FROM {STAYS} WHERE total_cost IS NOT NULL
), prices AS (
    SELECT specialty, admit_year + 1 AS admit_year, category, sum(cost)::DOUBLE / count(*) AS price
    FROM costed GROUP BY ALL
), earlier AS (
    SELECT specialty, admit_year + 1 AS admit_year, count(*) AS prior_count, {cost_total_sql("cost")} AS prior_cost,
           prior_cost::DOUBLE / prior_count AS prior_mean
    FROM costed GROUP BY 1, 2
)
SELECT specialty, admit_year, count(*) AS encounter_count, {cost_total_sql("cost")} AS total_cost, prior_count, prior_cost,
       encounter_count / prior_count AS volume_index,
       fsum(coalesce(price, prior_mean)) / nullif(encounter_count * prior_mean, 0) AS mix_index,
       total_cost::DOUBLE / nullif(fsum(coalesce(price, prior_mean)), 0) AS price_index
FROM costed JOIN earlier USING (specialty, admit_year) LEFT JOIN prices USING (specialty, admit_year, category)
GROUP BY specialty, admit_year, prior_count, prior_cost, prior_mean
"""

PUBLISHED_REPORT_TOTALS = override_tables(
    "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS report_name, count(*) AS row_count, coalesce(sum({count}), 0)::BIGINT AS count_total,
        coalesce(sum({rate}), 0)::DOUBLE AS rate_total FROM ({report})"""
        for name, report, count, rate in (
            ("readmission_rates", READMISSION_RATES, "readmitted_30", "rate_7"),
            (
                "physician_performance",
                PHYSICIAN_PERFORMANCE,
                "patient_count",
                "readmission_rate",
            ),
            ("cohort_activity", COHORT_ACTIVITY, "active_patients", "active_share"),
            (
                "discharge_outcomes",
                DISCHARGE_OUTCOMES,
                "encounter_count",
                "outcome_share * encounter_count",
            ),
        )
    ),
    medical_events=CURRENT_EVENTS,
)
