"""Cost reports for finance. All amounts are exact, and every report reconciles with its input to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    rank,
    sequence,
    when,
    year,
)

from wardmill.functions.columns import clamp
from wardmill.functions.dates import days_between, month_number, month_of, nights
from wardmill.functions.labels import diagnosis_category
from wardmill.functions.money import (
    MONEY,
    as_total,
    cost_total,
    from_units,
    or_zero,
    ratio,
    rounded_divide,
    to_cents,
)
from wardmill.operators.lookup import lookup
from wardmill.operators.ordered import with_running_aggregates
from wardmill.plans.encounters import enrich_events
from wardmill.sources.inputs import Sources
from wardmill.sources.scratch import materialize

TOP_DIAGNOSES = 10


def _enrich_events_with_known_cost(
    events: DataFrame, physicians: DataFrame | None = None
) -> DataFrame:
    return enrich_events(events.filter(isnotnull("total_cost")), physicians=physicians)


def fiscal_rollup(
    events: DataFrame, physicians: DataFrame, fiscal_periods: DataFrame
) -> DataFrame:
    """Roll up encounters and cost by fiscal year, quarter and specialty; ``grain`` is the aggregation level.

    Months missing from the fiscal calendar are assigned to year 0 and quarter 0.
    """
    monthly_costs = (
        _enrich_events_with_known_cost(events, physicians)
        .groupBy(month_of("admit_date").alias("period_start"), "specialty")
        .agg(
            count("*").alias("encounter_count"), F.sum("total_cost").alias("total_cost")
        )
    )
    fiscal_costs = monthly_costs.join(
        fiscal_periods, "period_start", "left"
    ).withColumns({name: or_zero(name) for name in ("fiscal_year", "fiscal_quarter")})
    totals = fiscal_costs.rollup("fiscal_year", "fiscal_quarter", "specialty").agg(
        F.sum("encounter_count").alias("encounter_count"),
        cost_total().alias("total_cost"),
    )
    grain = (
        when(isnotnull("specialty"), "specialty")
        .when(isnotnull("fiscal_quarter"), "quarter")
        .when(isnotnull("fiscal_year"), "year")
        .otherwise("total")
    )
    mean_cents = rounded_divide(col("total_cost") * 100, col("encounter_count"))
    return totals.select(
        grain.alias("grain"), "*", from_units(mean_cents).cast(MONEY).alias("avg_cost")
    )


def cost_trend(events: DataFrame, physicians: DataFrame | None = None) -> DataFrame:
    """Compare each specialty's monthly cost with its prior-month, prior-year and trailing 12-month cost.

    Offsets are in calendar months, and a month without encounters has a cost of 0.
    """
    monthly_costs = (
        _enrich_events_with_known_cost(events, physicians)
        .groupBy("specialty", month_of("admit_date").alias("summary_period"))
        .agg(cost_total().alias("total_cost"))
    )
    month_window = Window.partitionBy("specialty").orderBy("month")

    def sum_cost_over_months(start_offset: int, end_offset: int) -> Column:
        return as_total(
            F.sum("total_cost").over(
                month_window.rangeBetween(start_offset, end_offset)
            )
        )

    trend = monthly_costs.withColumn("month", month_number("summary_period")).select(
        *monthly_costs.columns,
        sum_cost_over_months(-1, -1).alias("prior_month_cost"),
        sum_cost_over_months(-12, -12).alias("prior_year_cost"),
        sum_cost_over_months(-11, 0).alias("trailing_12_month_cost"),
    )
    return trend.withColumn(
        "year_over_year_ratio", ratio("total_cost", "prior_year_cost")
    )


def cost_accrual(events: DataFrame, physicians: DataFrame | None = None) -> DataFrame:
    """Prorate each stay's nights and cost across the months it spans, then aggregate by month and specialty.

    Rounding is applied to the cumulative cost at each month end, so the monthly amounts sum exactly to the stay's
    cost. A zero-night stay accrues entirely in its admission month.
    """
    stays = enrich_events(events, physicians=physicians).select(
        "specialty",
        "admit_date",
        nights().alias("nights"),
        to_cents(or_zero("total_cost")).alias("cents"),
    )
    last_night = date_add("admit_date", greatest(col("nights") - 1, lit(0)))
    max_month_offset = month_number(last_night) - month_number("admit_date")
    stay_months = stays.withColumn(
        "offset", explode(sequence(lit(0), max_month_offset))
    ).withColumn("accrual_month", add_months(month_of("admit_date"), "offset"))

    def count_nights_before(cutoff_date: Column) -> Column:
        return clamp(days_between("admit_date", cutoff_date), 0, col("nights"))

    def prorate_cents(elapsed_nights_col: str) -> Column:
        return rounded_divide(col("cents") * col(elapsed_nights_col), col("nights"))

    accrual_periods = stay_months.withColumns(
        {
            "nights_at_start": count_nights_before(col("accrual_month")),
            "nights_at_end": count_nights_before(add_months("accrual_month", 1)),
        }
    )
    accrued_cents = coalesce(
        prorate_cents("nights_at_end") - prorate_cents("nights_at_start"), "cents"
    )
    return accrual_periods.groupBy("accrual_month", "specialty").agg(
        count("*").alias("stay_count"),
        F.sum(col("nights_at_end") - col("nights_at_start")).alias("patient_nights"),
        as_total(from_units(F.sum(accrued_cents))).alias("accrued_cost"),
    )


def cost_concentration(events: DataFrame) -> DataFrame:
    """Rank patients by descending total cost and compute the cumulative share of spending at each rank."""
    patient_costs = materialize(
        _enrich_events_with_known_cost(events)
        .groupBy("patient_id")
        .agg(cost_total().alias("total_cost"))
    )
    cost_tiers = patient_costs.groupBy("total_cost").agg(
        count("*").alias("tied_patients"), F.sum("total_cost").alias("tier_cost")
    )
    running_totals = with_running_aggregates(
        cost_tiers.withColumn("dearest_first", -col("total_cost")),
        keys=[],
        order_by=["dearest_first"],
        sums={"patients_so_far": col("tied_patients"), "cost_so_far": col("tier_cost")},
        totals={"all_cost": col("tier_cost")},
    )
    ranked = running_totals.select(
        "total_cost",
        (col("patients_so_far") - col("tied_patients") + 1).alias("cost_rank"),
        as_total("cost_so_far").alias("cumulative_cost"),
        ratio("cost_so_far", "all_cost").alias("cumulative_share"),
    )
    return lookup(patient_costs, ranked, "total_cost", spread_by="patient_id").select(
        "patient_id", *ranked.columns
    )


def top_diagnoses(
    events: DataFrame, physicians: DataFrame | None = None, top: int = TOP_DIAGNOSES
) -> DataFrame:
    """Return the ``top`` diagnosis categories by cost per specialty and year. Ties share a rank and are all kept."""
    category_costs = (
        _enrich_events_with_known_cost(events, physicians)
        .groupBy(
            "specialty",
            year("admit_date").alias("admit_year"),
            diagnosis_category().alias("category"),
        )
        .agg(
            count("*").alias("encounter_count"),
            count_distinct("patient_id").alias("patient_count"),
            cost_total().alias("total_cost"),
        )
    )
    rank_window = Window.partitionBy("specialty", "admit_year").orderBy(
        desc("total_cost")
    )
    return category_costs.withColumn("cost_rank", rank().over(rank_window)).filter(
        col("cost_rank") <= top
    )


def cost_change_drivers(
    events: DataFrame, physicians: DataFrame | None = None
) -> DataFrame:
    """Decompose each specialty's year-over-year cost ratio into the product of volume, mix and price indexes.

    ``volume_index`` is the change in encounter count. Encounters are repriced at the prior-year mean for their
    diagnosis category (the specialty's prior-year mean for a new category) to separate the change in case mix,
    ``mix_index``, from the change in cost per comparable case, ``price_index``. A zero denominator gives a null index.
    """
    year_keys = ["specialty", "admit_year"]
    category_costs = materialize(
        _enrich_events_with_known_cost(events, physicians)
        .groupBy(
            "specialty",
            year("admit_date").alias("admit_year"),
            diagnosis_category().alias("category"),
        )
        .agg(count("*").alias("cases"), F.sum("total_cost").alias("cost"))
    )
    prior_costs = category_costs.withColumn("admit_year", col("admit_year") + 1)
    prior_prices = prior_costs.select(
        *year_keys, "category", ratio("cost", "cases").alias("price")
    )
    prior_totals = prior_costs.groupBy(year_keys).agg(
        F.sum("cases").alias("prior_count"), cost_total("cost").alias("prior_cost")
    )
    current_by_year = category_costs.join(
        prior_prices, [*year_keys, "category"], "left"
    ).groupBy(year_keys)
    yearly_totals = current_by_year.agg(
        F.sum("cases").alias("encounter_count"),
        cost_total("cost").alias("total_cost"),
        or_zero(F.sum(col("cases") * col("price"))).alias("repriced"),
        or_zero(F.sum(when(isnull("price"), col("cases")))).alias("new_cases"),
    ).join(prior_totals, year_keys)
    prior_mean = ratio("prior_cost", "prior_count")
    cost_at_prior_prices = col("repriced") + col("new_cases") * prior_mean
    return yearly_totals.select(
        *year_keys,
        *("encounter_count", "total_cost", "prior_count", "prior_cost"),
        ratio("encounter_count", "prior_count").alias("volume_index"),
        ratio(cost_at_prior_prices, col("encounter_count") * prior_mean).alias(
            "mix_index"
        ),
        ratio("total_cost", cost_at_prior_prices).alias("price_index"),
    )


def run_fiscal_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report encounters and cost by fiscal year, quarter and specialty, with subtotals."""
    sources = Sources.in_folder(spark, source_dir)
    return fiscal_rollup(
        sources.medical_events, sources.physicians, sources.fiscal_periods
    )


def run_cost_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each specialty's monthly cost with prior periods."""
    sources = Sources.in_folder(spark, source_dir)
    return cost_trend(sources.medical_events, sources.physicians)


def run_cost_accrual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report nights and cost by specialty, prorated across the months each stay spans."""
    sources = Sources.in_folder(spark, source_dir)
    return cost_accrual(sources.medical_events, sources.physicians)


def run_cost_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the share of spending attributable to the highest-cost patients."""
    return cost_concentration(Sources.in_folder(spark, source_dir).medical_events)


def run_top_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the top ten diagnosis categories by cost for each specialty and year."""
    sources = Sources.in_folder(spark, source_dir)
    return top_diagnoses(sources.medical_events, sources.physicians)


def run_cost_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each specialty's year-over-year cost change into volume, case mix and cost per case."""
    sources = Sources.in_folder(spark, source_dir)
    return cost_change_drivers(sources.medical_events, sources.physicians)
