"""Reports on patients, payers, utilization and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.analytics import (
    linkage,
    outcomes,
    patients,
    payers,
    population,
    utilization,
)
from clinlake.queries.dataset import NOW, Dataset


def top_patients_by_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 living patients by lifetime expenses."""
    return Dataset(spark, data_dir).report(patients.top_patients_by_expenses)


def patient_visit_history(
    spark: SparkSession, data_dir: str, patient_id: str | None = None
) -> DataFrame:
    """Return encounters for one or all patients, newest first, with provider, organization, payer and costs."""
    return Dataset(spark, data_dir).report(
        patients.patient_visit_history, patient_id=patient_id
    )


def patient_lab_results(
    spark: SparkSession, data_dir: str, patient_id: str | None = None
) -> DataFrame:
    """Return lab results for one or all patients, newest first."""
    return Dataset(spark, data_dir).report(
        patients.patient_lab_results, patient_id=patient_id
    )


def latest_patient_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous value of each numeric measurement per patient."""
    return Dataset(spark, data_dir).report(patients.latest_patient_measurements)


def encounter_volume_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter count, patient count and cost per encounter class."""
    return Dataset(spark, data_dir).report(utilization.encounter_volume_by_class)


def monthly_encounter_trend(
    spark: SparkSession, data_dir: str, year: int = NOW.year - 1
) -> DataFrame:
    """Return monthly encounter counts and revenue for `year`, which defaults to the last full year."""
    return Dataset(spark, data_dir).report(
        utilization.monthly_encounter_trend, year=year
    )


def provider_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 provider-organization pairs by revenue."""
    return Dataset(spark, data_dir).report(utilization.provider_performance)


def top_medications_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 medications by total cost."""
    return Dataset(spark, data_dir).report(utilization.top_medications_by_cost)


def cost_per_encounter_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost statistics per encounter type, including exact percentiles."""
    return Dataset(spark, data_dir).report(utilization.cost_per_encounter_type)


def provider_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter count, procedure count, revenue and primary organization per provider."""
    return Dataset(spark, data_dir).report(utilization.provider_workload)


def organization_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounter count, patient count, revenue and average inpatient length of stay per organization."""
    return Dataset(spark, data_dir).report(utilization.organization_utilization)


def payer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed amount, paid amount and coverage rate per payer."""
    return Dataset(spark, data_dir).report(payers.payer_analysis)


def payer_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly amounts per payer, with month-over-month and rolling 12-month figures."""
    return Dataset(spark, data_dir).report(payers.payer_cost_trend)


def payer_member_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return member count and member months per payer and year."""
    return Dataset(spark, data_dir).report(payers.payer_member_months)


def disease_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prevalence of each condition among living patients, by gender and age band."""
    return Dataset(spark, data_dir).report(population.disease_prevalence)


def patient_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients into cohorts by first encounter year and return utilization and cost for each later year."""
    return Dataset(spark, data_dir).report(population.patient_cohort_activity)


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct patient counts per month and over the trailing 12 months."""
    return Dataset(spark, data_dir).report(population.approx_active_patients)


def approx_measurement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 5th, 50th and 95th percentiles of each numeric measurement."""
    return Dataset(spark, data_dir).report(population.approx_measurement_percentiles)


def acute_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each acute stay with the patient's next acute stay and a 30-day readmission flag."""
    return Dataset(spark, data_dir).report(outcomes.acute_readmissions)


def link_duplicate_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link duplicate patient records by transitive matching on shared identifiers."""
    return Dataset(spark, data_dir).report(linkage.link_duplicate_patients)


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group encounters into episodes of care by linking treatments to the diagnosing encounter."""
    return Dataset(spark, data_dir).report(linkage.care_episodes)
