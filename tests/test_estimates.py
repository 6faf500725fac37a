"""Tests that compare sketch- and sample-based estimates with exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from tests.support import rows, run_sql, values
from wardmill.reports.equivalent_sql import STAYS
from wardmill.reports.estimates import (
    heavy_ids,
    run_cost_and_stay_quantiles,
    run_distinct_patient_estimates,
)


@pytest.fixture(params=["awkward", "sample"])
def source_dir(request, awkward_dir, data_root):
    """Return the edge-case or sample dataset path. The sample is large enough to make the sketches approximate."""
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def test_distinct_patient_estimates_are_within_three_percent(spark, source_dir):
    _, exact_rows = run_sql(
        f"""
        SELECT specialty, grain, label, count(*), count(DISTINCT patient_id)
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS grain,
                     unnest([strftime(admit_date, '%Y-%m'), strftime(admit_date, '%Y'), 'all']) AS label
              FROM {STAYS})
        GROUP BY ALL
        """,
        source_dir,
    )
    expected = [
        (*group, pytest.approx(patient_count, rel=0.03, abs=1))
        for *group, patient_count in exact_rows
    ]
    assert rows(run_distinct_patient_estimates(spark, source_dir)) == expected


def test_quantile_estimates_are_observed_values_within_rank_tolerance(
    spark, source_dir
):
    _, exact_rows = run_sql(
        f"""
        SELECT specialty, year(admit_date), measure, list(amount ORDER BY amount)
        FROM (SELECT *, unnest(['total_cost', 'length_of_stay']) AS measure,
                     unnest([total_cost, length_of_stay]) AS amount
              FROM {STAYS})
        WHERE amount IS NOT NULL
        GROUP BY ALL
        """,
        source_dir,
    )
    sorted_values = {tuple(group): amounts for *group, amounts in exact_rows}
    estimates = rows(run_cost_and_stay_quantiles(spark, source_dir))
    assert [row[:4] for row in estimates] == [
        (*group, percentile) for group in sorted_values for percentile in (50, 90, 99)
    ]
    for *group, percentile, count, estimate in estimates:
        amounts = sorted_values[tuple(group)]
        min_rank = bisect_left(amounts, estimate) + 1
        max_rank = bisect_right(amounts, estimate)
        tolerance = 0.002 * count + 1
        assert count == len(amounts)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_infrequent_ids_that_collide_with_a_heavy_hitter_are_not_reported(spark):
    ids_df = spark.range(1000).select(
        when(col("id") < 100, -1).otherwise(col("id")).alias("patient_id")
    )
    assert rows(heavy_ids(ids_df, ["patient_id"], one_in=10)) == [
        ("patient_id", -1, 100, 1000)
    ]
