"""Queries that materialize and return the staging tables, plus other flattened views of the bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.models import extracts
from clinlake.queries.dataset import Dataset


def stg_patients(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the patients staging table, including identifiers, extensions and location."""
    return Dataset(spark, data_dir).store("stg_patients", output)


def stg_providers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the providers staging table, with one row per NPI."""
    return Dataset(spark, data_dir).store("stg_providers", output)


def stg_organizations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the organizations staging table."""
    return Dataset(spark, data_dir).store("stg_organizations", output)


def stg_encounters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the encounters staging table."""
    return Dataset(spark, data_dir).store("stg_encounters", output)


def stg_conditions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge newly loaded conditions into their staging table."""
    return Dataset(spark, data_dir).store("stg_conditions", output)


def stg_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge newly loaded observations (results and vital signs) into their staging table."""
    return Dataset(spark, data_dir).store("stg_observations", output)


def stg_medications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge newly loaded prescriptions into their staging table."""
    return Dataset(spark, data_dir).store("stg_medications", output)


def stg_procedures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge newly loaded procedures into their staging table."""
    return Dataset(spark, data_dir).store("stg_procedures", output)


def stg_immunizations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge newly loaded immunizations into their staging table."""
    return Dataset(spark, data_dir).store("stg_immunizations", output)


def stg_allergies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge newly loaded allergies into their staging table."""
    return Dataset(spark, data_dir).store("stg_allergies", output)


def stg_careplans(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge newly loaded care plans into their staging table."""
    return Dataset(spark, data_dir).store("stg_careplans", output)


def stg_devices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge newly loaded devices into their staging table."""
    return Dataset(spark, data_dir).store("stg_devices", output)


def stg_supplies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge newly loaded supply deliveries into their staging table."""
    return Dataset(spark, data_dir).store("stg_supplies", output)


def stg_imaging_studies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge image instances from newly loaded imaging studies into their staging table."""
    return Dataset(spark, data_dir).store("stg_imaging_studies", output)


def stg_claims(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge newly loaded claim headers into their staging table."""
    return Dataset(spark, data_dir).store("stg_claims", output)


def stg_claims_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge line items from newly loaded claims into their staging table."""
    return Dataset(spark, data_dir).store("stg_claims_transactions", output)


def stg_payers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge insurers from newly loaded claims into the payers staging table."""
    return Dataset(spark, data_dir).store("stg_payers", output)


def stg_payer_transitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge newly loaded coverage periods into their staging table."""
    return Dataset(spark, data_dir).store("stg_payer_transitions", output)


def extract_patient_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract patient demographics, using the first identifier or extension when several match."""
    return Dataset(spark, data_dir).report(extracts.patient_demographics)


def extract_observation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each observation's value as a string from any of its eight value types, with unit and type."""
    return Dataset(spark, data_dir).report(extracts.observation_values)


def extract_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the start and end of all encounters, care plans, coverages and procedures that have a period."""
    return Dataset(spark, data_dir).report(extracts.periods)


def code_usage_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clinical codes in use, with usage counts and display names."""
    return Dataset(spark, data_dir).report(extracts.code_usage)


def resolve_encounter_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each encounter's references to their targets, regardless of reference format."""
    return Dataset(spark, data_dir).report(extracts.encounter_references)
