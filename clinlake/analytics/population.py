"""Population health reports: prevalence, cohort analysis and approximate metrics for dashboards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
    year,
)

from clinlake.functions.clock import month_start
from clinlake.models.declarations import reads
from clinlake.operators.joins import lookup_join

# A HyperLogLog sketch with 2**14 buckets has a standard error of 0.8% and takes at most 16 KB.
HLL_LG_CONFIG_K = 14
# Maximum rank error of an approximate quantile, as a fraction of the group size.
QUANTILE_RELATIVE_ERROR = 0.001


@reads(stg_conditions="patient code start stop")
def disease_prevalence(
    dim_patients: DataFrame, stg_conditions: DataFrame, *, as_of: date
) -> DataFrame:
    """Compute the prevalence of conditions active on `as_of` among living patients, by gender and 10-year age band."""
    age_band = (floor(col("age") / 10) * 10).cast("int").alias("age_band")
    # Use a struct as the join key so that strata with a null gender or age still match.
    living_patients = dim_patients.filter("is_alive").select(
        "patient_id", struct("gender", age_band).alias("stratum")
    )
    is_active = (
        (col("start") <= as_of)
        & (isnull("stop") | (col("stop") > as_of))
        & isnotnull("code")
    )
    active_conditions = (
        stg_conditions.filter(is_active)
        .select(col("patient").alias("patient_id"), "code")
        .distinct()
    )

    cases = (
        lookup_join(active_conditions, living_patients, "patient_id", "inner")
        .groupBy("code", "stratum")
        .agg(count("*").alias("cases"))
    )
    population = living_patients.groupBy("stratum").agg(count("*").alias("population"))
    prevalence = (col("cases") / col("population")).alias("prevalence")
    return lookup_join(cases, population, "stratum", "inner").select(
        "code", "stratum.*", "cases", "population", prevalence
    )


def patient_cohort_activity(
    fct_encounters: DataFrame, dim_patients: DataFrame
) -> DataFrame:
    """Compute yearly utilization and cost for patients in `dim_patients`, in cohorts by year of first encounter."""
    patient_years = (
        fct_encounters.dropna(subset="encounter_start_datetime")
        .groupBy("patient_id", year("encounter_start_datetime").alias("year"))
        .agg(
            count("*").alias("encounters"),
            F.sum("total_claim_cost").alias("total_cost"),
        )
        .join(dim_patients, "patient_id", "left_semi")
    )
    # Partitions of both windows stay small, with at most one row per calendar year.
    cohorts = (
        patient_years.withColumn(
            "cohort_year", F.min("year").over(Window.partitionBy("patient_id"))
        )
        .groupBy("cohort_year", (col("year") - col("cohort_year")).alias("years_since"))
        .agg(
            count("*").alias("active_patients"),
            F.sum("encounters").alias("encounters"),
            F.sum("total_cost").alias("total_cost"),
        )
        # Every patient is active in the cohort's first year, so the maximum equals the cohort size.
        .withColumn(
            "cohort_size",
            F.max("active_patients").over(Window.partitionBy("cohort_year")),
        )
    )
    active_share = (col("active_patients") / col("cohort_size")).alias("active_share")
    return cohorts.select(
        "cohort_year",
        "years_since",
        "cohort_size",
        "active_patients",
        active_share,
        "encounters",
        "total_cost",
    )


def approx_active_patients(stg_encounters: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct patient counts for each month with encounters.

    Encounters are scanned once to build a HyperLogLog sketch per month; the trailing count merges those sketches.
    """
    monthly_sketches = (
        stg_encounters.dropna(subset=["patient", "start"]).groupBy(
            month_start("start").alias("month")
        )
        # Hash the IDs because the sketch ignores empty strings, which are valid IDs here.
        .agg(
            count("*").alias("encounters"),
            hll_sketch_agg(xxhash64("patient"), HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    is_report_month = col("months_later") == 0
    return (
        monthly_sketches.withColumn("months_later", explode(sequence(lit(0), lit(11))))
        .groupBy(add_months("month", "months_later").alias("month"))
        .agg(
            F.max(when(is_report_month, col("encounters"))).alias("encounters"),
            F.max(when(is_report_month, hll_sketch_estimate("sketch"))).alias(
                "active_patients"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(
                "active_patients_12_months"
            ),
        )
        .dropna(subset="encounters")
    )


def approx_measurement_percentiles(fct_observations: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate 5th, 50th and 95th percentiles per observation code and unit."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    estimates = percentile_approx(
        "numeric_value", list(quantiles.values()), round(1 / QUANTILE_RELATIVE_ERROR)
    )
    return (
        fct_observations.dropna(subset=["observation_code", "numeric_value"])
        .groupBy("observation_code", "observation_units")
        .agg(
            count("*").alias("measurements"),
            F.min("numeric_value").alias("min_value"),
            *(
                get(estimates, index).alias(name)
                for index, name in enumerate(quantiles)
            ),
            F.max("numeric_value").alias("max_value"),
        )
    )
