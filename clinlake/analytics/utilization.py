"""Utilization and cost reports. Facts are aggregated before joining to dimensions where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count_distinct,
    count_if,
    min_by,
    struct,
    when,
)

from clinlake.models.marts import ACUTE_CLASSES
from clinlake.operators.columns import project
from clinlake.operators.joins import lookup_join
from clinlake.operators.ordered import compute_exact_percentiles, top_n
from clinlake.sources.scratch import materialize


def encounter_volume_by_class(
    fct_encounters: DataFrame, dim_encounter_class: DataFrame
) -> DataFrame:
    """Aggregate encounters, distinct patients and cost by the encounter class's friendly name."""
    classes = dim_encounter_class.withColumnRenamed(
        "encounter_class_code", "encounter_class"
    )
    return (
        lookup_join(fct_encounters, classes, "encounter_class", "inner")
        .groupBy("encounter_class_friendly_name")
        .agg(
            F.count("*").alias("encounter_count"),
            count_distinct("patient_id").alias("unique_patients"),
            avg("total_claim_cost").alias("avg_cost"),
            F.sum("total_claim_cost").alias("total_cost"),
        )
    )


def monthly_encounter_trend(
    fct_encounters: DataFrame, dim_date: DataFrame, *, year: int
) -> DataFrame:
    """Aggregate encounters and revenue by month for `year`, omitting months with no encounters."""
    dates = dim_date.filter(col("year") == year).withColumnRenamed(
        "date_key", "start_date_key"
    )
    encounters_in_year = fct_encounters.filter(
        col("start_date_key").between(year * 10000 + 101, year * 10000 + 1231)
    )
    return (
        # Safe to broadcast: the filtered date dimension has at most 366 rows.
        encounters_in_year.join(broadcast(dates), "start_date_key")
        .groupBy("year", "month", "month_name", "quarter_name")
        .agg(
            F.count("*").alias("encounter_count"),
            F.sum("total_claim_cost").alias("total_revenue"),
        )
    )


def provider_performance(
    fct_encounters: DataFrame,
    dim_provider: DataFrame,
    dim_organization: DataFrame,
    *,
    count: int = 20,
) -> DataFrame:
    """Return the provider and organization pairs with the highest revenue.

    Grouping uses names and speciality rather than IDs, so providers or organizations sharing a name can be merged.
    """
    providers = project(
        dim_provider,
        provider_id="provider_id",
        provider_name="name",
        speciality="speciality",
    )
    organizations = project(
        dim_organization, organization_id="organization_id", organization_name="name"
    )
    encounters = lookup_join(
        lookup_join(fct_encounters, providers, "provider_id", "inner"),
        organizations,
        "organization_id",
        "inner",
    )
    group_cols = ["provider_name", "speciality", "organization_name"]
    totals = encounters.groupBy(*group_cols).agg(
        F.count("*").alias("total_encounters"),
        count_distinct("patient_id").alias("unique_patients"),
        F.sum("total_claim_cost").alias("total_revenue"),
    )
    return top_n(
        totals,
        [F.round("total_revenue", 2).desc(), *map(asc_nulls_last, group_cols)],
        count,
    )


def top_medications_by_cost(
    fct_medications: DataFrame, *, count: int = 20
) -> DataFrame:
    """Return the medications with the highest total cost. Null descriptions are grouped together."""
    totals = fct_medications.groupBy("medication_description").agg(
        F.count("*").alias("prescription_count"),
        avg("total_cost").alias("avg_cost"),
        F.sum("total_cost").alias("total_cost"),
    )
    return top_n(
        totals,
        [F.round("total_cost", 2).desc(), asc_nulls_last("medication_description")],
        count,
    )


def cost_per_encounter_type(fct_encounters: DataFrame) -> DataFrame:
    """Compute the total, mean, exact median and exact 90th percentile cost per encounter type."""
    costs = materialize(
        project(
            fct_encounters,
            code="code",
            description="description",
            cost="total_claim_cost",
        ),
        "costs",
    )
    totals = costs.groupBy("code").agg(
        F.min("description").alias("description"),
        F.count("*").alias("encounters"),
        count_if(F.round("cost", 2) == 0).alias("zero_cost_encounters"),
        F.sum("cost").alias("total_cost"),
        avg("cost").alias("mean_cost"),
    )
    percentiles = compute_exact_percentiles(
        costs, ["code"], "cost", {"median_cost": 0.5, "p90_cost": 0.9}
    )
    percentiles = percentiles.withColumnRenamed("code", "spread_code")
    return totals.join(percentiles, col("code").eqNullSafe(col("spread_code"))).drop(
        "spread_code"
    )


def provider_workload(
    dim_provider: DataFrame,
    dim_organization: DataFrame,
    fct_encounters: DataFrame,
    fct_procedures: DataFrame,
) -> DataFrame:
    """Summarize each provider's encounters as primary performer, related procedures and most frequent organization."""
    procedure_counts = fct_procedures.groupBy("encounter_id").agg(
        F.count("*").alias("procedures")
    )
    encounters = fct_encounters.dropna(subset="provider_id")
    workload = (
        lookup_join(encounters, procedure_counts, "encounter_id")
        .groupBy("provider_id")
        .agg(
            F.count("*").alias("encounters"),
            count_distinct("patient_id").alias("patients"),
            F.sum("procedures").alias("procedures"),
            F.sum("total_claim_cost").alias("revenue"),
        )
    )
    encounter_counts = encounters.groupBy("provider_id", "organization_id").count()
    main_organizations = (
        lookup_join(
            encounter_counts,
            dim_organization.select("organization_id"),
            "organization_id",
            "left_semi",
        )
        .groupBy("provider_id")
        .agg(
            min_by("organization_id", struct(-col("count"), "organization_id")).alias(
                "main_organization_id"
            )
        )
    )
    providers = dim_provider.select("provider_id", "name")
    return (
        providers.join(workload, "provider_id", "left")
        .fillna(0)
        .join(main_organizations, "provider_id", "left")
    )


def organization_utilization(
    dim_organization: DataFrame, fct_encounters: DataFrame
) -> DataFrame:
    """Aggregate encounters, distinct patients, revenue and mean inpatient length of stay per organization."""
    duration_days = col("encounter_duration_days")
    utilization = fct_encounters.groupBy("organization_id").agg(
        F.count("*").alias("utilization"),
        count_if(col("encounter_class").isin(*ACUTE_CLASSES)).alias("acute_encounters"),
        count_distinct("patient_id").alias("patients"),
        F.sum("total_claim_cost").alias("revenue"),
        avg(
            when(
                (col("encounter_class") == "inpatient") & (duration_days >= 0),
                duration_days,
            )
        ).alias("mean_inpatient_days"),
    )
    organizations = dim_organization.select("organization_id", "name", "state")
    return organizations.join(utilization, "organization_id", "left").fillna(
        0, ["utilization", "acute_encounters", "patients", "revenue"]
    )
