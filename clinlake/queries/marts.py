"""Queries for the intermediate tables and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.models import intermediate
from clinlake.queries.dataset import Dataset


def int_claims_enriched(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the cost of every encounter, procedure, medication and immunization."""
    return Dataset(spark, data_dir).store("int_claims_enriched", output)


def int_medication_reasons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the mapping from each prescription to the condition referenced as its reason."""
    return Dataset(spark, data_dir).store("int_medication_reasons", output)


def int_procedure_reasons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the mapping from each procedure to the condition referenced as its reason."""
    return Dataset(spark, data_dir).store("int_procedure_reasons", output)


def int_reference_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the lookup table from resource ID to resource type, patient, encounter and name."""
    return Dataset(spark, data_dir).store("int_reference_map", output)


def encounter_payers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize each encounter's payer, resolved from the patient's same-day claims."""
    return Dataset(spark, data_dir).store("encounter_payers", output)


def claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claim lines into charges, payments and service date per claim."""
    return Dataset(spark, data_dir).report(intermediate.claim_summary)


def careplan_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the condition that each care plan addresses."""
    return Dataset(spark, data_dir).report(intermediate.careplan_reasons)


def dim_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the patient dimension, with age and lifetime expenses."""
    return Dataset(spark, data_dir).store("dim_patients", output)


def dim_provider(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the provider dimension."""
    return Dataset(spark, data_dir).store("dim_provider", output)


def dim_organization(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the organization dimension."""
    return Dataset(spark, data_dir).store("dim_organization", output)


def dim_payer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the payer dimension."""
    return Dataset(spark, data_dir).store("dim_payer", output)


def dim_encounter_class(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the encounter class dimension, with display names and an acute care flag."""
    return Dataset(spark, data_dir).store("dim_encounter_class", output)


def fct_encounters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the encounter fact table, with dimension keys, duration and costs."""
    return Dataset(spark, data_dir).store("fct_encounters", output)


def fct_medications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the prescription fact table, with reason, duration and costs."""
    return Dataset(spark, data_dir).store("fct_medications", output)


def fct_procedures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the procedure fact table, with reason, duration and base cost."""
    return Dataset(spark, data_dir).store("fct_procedures", output)


def fct_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the observation fact table, with quantities as numeric values."""
    return Dataset(spark, data_dir).store("fct_observations", output)


def encounter_summary_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize the dashboard summary of encounters by year, class and organization state, with all subtotals."""
    return Dataset(spark, data_dir).store("encounter_summary_table", output)
