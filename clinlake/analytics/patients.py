"""Patient-level reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_first,
    isnotnull,
    struct,
    when,
)

from clinlake.analytics.payers import insured_encounters
from clinlake.operators.columns import project
from clinlake.operators.joins import lookup_join
from clinlake.operators.latest import top_n_per_key
from clinlake.operators.ordered import with_row_number, top_n
from clinlake.sources.scratch import materialize


def _filter_by_patient(df: DataFrame, patient_id: str | None) -> DataFrame:
    return df if patient_id is None else df.filter(col("patient_id") == patient_id)


def top_patients_by_expenses(dim_patients: DataFrame, *, count: int = 10) -> DataFrame:
    """Return the living patients with the highest lifetime expenses. Ranking by whole cents keeps ties stable."""
    amount_cols = ["lifetime_healthcare_expenses", "lifetime_healthcare_coverage"]
    living_patients = dim_patients.filter("is_alive").select(
        "patient_id",
        "full_name",
        "age",
        "gender",
        "race",
        "city",
        "state",
        *amount_cols,
    )
    return top_n(
        living_patients, [F.round(amount_cols[0], 2).desc(), asc("patient_id")], count
    )


def patient_visit_history(
    fct_encounters: DataFrame,
    stg_claim_insurers: DataFrame,
    dim_patients: DataFrame,
    dim_provider: DataFrame,
    dim_organization: DataFrame,
    dim_encounter_class: DataFrame,
    *,
    patient_id: str | None = None,
) -> DataFrame:
    """Return each patient's encounters, numbered newest first.

    Encounters missing a matching patient, provider, organization, class or payer are excluded.
    """
    dimensions = {
        "encounter_class": project(
            dim_encounter_class,
            encounter_class="encounter_class_code",
            encounter_class_friendly_name="encounter_class_friendly_name",
        ),
        "provider_id": project(
            dim_provider,
            provider_id="provider_id",
            provider_name="name",
            speciality="speciality",
        ),
        "organization_id": project(
            dim_organization, organization_id="organization_id", facility_name="name"
        ),
        "patient_id": dim_patients.select("patient_id", "full_name"),
    }
    encounters = insured_encounters(
        _filter_by_patient(fct_encounters, patient_id), stg_claim_insurers
    )
    for join_key, dimension in dimensions.items():
        encounters = lookup_join(encounters, dimension, join_key, "inner")
    detail_cols = [
        "encounter_id",
        "full_name",
        "encounter_start_datetime",
        "encounter_class_friendly_name",
        "description",
        "provider_name",
        "speciality",
        "facility_name",
        "insurance_name",
        "total_claim_cost",
        "payer_coverage",
        "patient_responsibility",
    ]
    encounters = encounters.withColumnRenamed("payer_name", "insurance_name").select(
        "patient_id", *detail_cols
    )
    newest_first = [desc("encounter_start_datetime"), asc("encounter_id")]
    return with_row_number(encounters, ["patient_id"], newest_first, "visit_no").select(
        "patient_id", "visit_no", *detail_cols
    )


def patient_lab_results(
    fct_observations: DataFrame, *, patient_id: str | None = None
) -> DataFrame:
    """Return each patient's laboratory results, numbered by descending date with nulls first."""
    detail_cols = [
        f"observation_{suffix}"
        for suffix in ("key", "date", "description", "value", "units")
    ]
    results = (
        _filter_by_patient(fct_observations, patient_id)
        .filter((col("observation_category") == "laboratory") & isnotnull("patient_id"))
        .select("patient_id", *detail_cols)
    )
    newest_first = [desc_nulls_first("observation_date"), asc("observation_key")]
    return with_row_number(results, ["patient_id"], newest_first, "result_no").select(
        "patient_id", "result_no", *detail_cols
    )


def latest_patient_measurements(fct_observations: DataFrame) -> DataFrame:
    """Return the latest, previous, minimum and maximum values per patient, observation code and unit."""
    series_key = struct("patient_id", "observation_code", "observation_units").alias(
        "series"
    )
    valid_observations = fct_observations.dropna(
        subset=["patient_id", "observation_code", "observation_date", "numeric_value"]
    )
    measurements = materialize(
        valid_observations.select(
            series_key, "observation_date", "observation_key", "numeric_value"
        ),
        "measured",
    )

    def get_value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("rank") == rank, col(column)))

    recent_values = (
        top_n_per_key(
            measurements,
            ["series"],
            [desc("observation_date"), asc("observation_key")],
            2,
            "rank",
        )
        .groupBy("series")
        .agg(
            get_value_at_rank(1, "observation_date").alias("latest_at"),
            get_value_at_rank(1, "numeric_value").alias("latest_value"),
            get_value_at_rank(2, "observation_date").alias("previous_at"),
            get_value_at_rank(2, "numeric_value").alias("previous_value"),
        )
    )
    stats = measurements.groupBy("series").agg(
        F.count("*").alias("measurements"),
        F.min("numeric_value").alias("min_value"),
        F.max("numeric_value").alias("max_value"),
    )
    return recent_values.join(stats, "series").select(
        "series.*", *recent_values.columns[1:], *stats.columns[1:]
    )
