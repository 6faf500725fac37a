"""On-demand reports built from a warehouse's fact table.

Stored encounters are already enriched and reflect every applied change, so these reports need no lookup joins or
source access, and they write nothing to the warehouse.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from wardmill.reports import (
    capacity,
    chains,
    costs,
    estimates,
    patients,
    physicians,
    population,
    readmissions,
)
from wardmill.reports.specialties import patient_pivot, specialty_pivot
from wardmill.sources.schemas import MEDICAL_ENCOUNTERS
from wardmill.sources.warehouse import Warehouse

# Reports that depend only on encounters, keyed by the name of the job that builds them from source folders.
ENCOUNTER_REPORTS = {
    report.__name__: report
    for report in (
        capacity.long_stay_outliers,
        chains.readmission_chains,
        costs.cost_accrual,
        costs.cost_change_drivers,
        costs.cost_concentration,
        costs.cost_trend,
        costs.top_diagnoses,
        estimates.cost_and_stay_quantiles,
        estimates.heavy_ids,
        patients.care_episodes,
        patients.frequent_emergency_patients,
        patients.visit_sequence,
        physicians.caseload_at_admission,
        physicians.cost_percentiles,
        physicians.physician_performance,
        population.age_distribution,
        population.cohort_activity,
        population.dashboard_cube,
        population.discharge_outcomes,
        population.new_and_returning_patients,
        readmissions.cost_burden,
        readmissions.diagnosis_pairs,
        readmissions.excess_ratios,
        readmissions.next_admissions,
        readmissions.readmission_curve,
        readmissions.readmission_rates,
        readmissions.review_sample,
        patient_pivot,
        specialty_pivot,
    )
}


def build_report_from_warehouse(
    warehouse: Warehouse,
    name: str,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Build one of the ``ENCOUNTER_REPORTS`` from the current version of the fact table.

    ``since`` and ``until`` are inclusive bounds on the admission date and prune the monthly partitions. The report
    ignores stays outside the range: a patient's first stay in the range counts as their first overall, and
    readmissions after the range are not counted.
    """
    fact_table = warehouse.table(MEDICAL_ENCOUNTERS)
    if not fact_table.was_loaded():
        raise LookupError(f"{warehouse.root} needs a full refresh before it can report")
    return ENCOUNTER_REPORTS[name](fact_table.read_between(since, until))
