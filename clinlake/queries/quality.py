"""Data quality tests and monitoring for loads and transform runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from clinlake.plans.steps import raise_on_error, record_outcomes
from clinlake.quality import data_tests, integrity, loads, runs
from clinlake.queries.dataset import Dataset
from clinlake.sources.literals import create_literal_df

log = logging.getLogger(__name__)


def run_data_tests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the declared unique and not-null tests, store their failing rows, and return one result per test."""
    data = Dataset(spark, data_dir)
    tests = data_tests.DECLARED_TESTS
    warehouse = data.warehouse(output)
    tables = data.tables(test.table for test in tests)
    outcomes = data_tests.run_data_tests(warehouse, tables.__getitem__, tests)
    record_outcomes(warehouse, outcomes)
    raise_on_error(outcomes)
    results = [
        {
            "table_name": test.table,
            "column_name": test.column,
            "test_name": test.check.__name__,
            "failures": outcome.rows,
            "status": outcome.status,
        }
        for test, outcome in zip(tests, outcomes)
    ]
    schema = "table_name string, column_name string, test_name string, failures bigint, status string"
    return create_literal_df(spark, results, schema)


def claim_total_assertions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the claims whose header amounts do not reconcile with their line items."""
    data = Dataset(spark, data_dir)
    return (
        data.warehouse(output)
        .test_results("unbalanced_claims")
        .replace(data.report(data_tests.unbalanced_claims))
    )


def critical_field_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null rates for the mart columns that reports depend on."""
    return integrity.compute_null_rates(
        Dataset(spark, data_dir).tables(integrity.CRITICAL_COLUMNS).__getitem__
    )


def referential_integrity_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count and store orphan fact rows, whose foreign keys have no matching parent row."""
    data = Dataset(spark, data_dir)
    tables = integrity.materialize_fact_keys(
        data.tables(integrity.PRIMARY_KEYS, sources=integrity.KEY_SOURCES)
    )
    return integrity.check_foreign_keys(
        tables.__getitem__, data.warehouse(output).test_results("orphan_rows")
    )


def resource_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table by resource type: volume, missing IDs and redelivery frequency."""
    return Dataset(spark, data_dir).report(loads.resource_inventory)


def layer_counts_and_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and freshness of the backlog and of the raw, staging and mart layers."""
    return Dataset(spark, data_dir).report(loads.layer_freshness)


def daily_row_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row count growth by load date for the raw, staging and mart tables."""
    return Dataset(spark, data_dir).report(loads.row_count_trend)


def recent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent load log rows. The latest one is the loader's watermark."""
    return Dataset(spark, data_dir).report(loads.recent_loads)


def reconcile_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the load log against the raw table by day, and log the five most recent loads."""
    log.info("newest loads: %s", recent_loads(spark, data_dir).collect())
    return Dataset(spark, data_dir).report(loads.reconcile_log)


def transform_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status counts and failed models per transform run, warning about missing or unreadable result files."""
    data = Dataset(spark, data_dir)
    if unreadable_count := data.report(runs.unreadable_results).count():
        log.warning("%d result files are missing or unreadable", unreadable_count)
    return data.report(runs.run_summary)


def model_run_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run times per model and pass/fail rates per test across all past transform runs."""
    return Dataset(spark, data_dir).report(runs.model_statistics)


def upload_to_marts_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loaded file's latency from upload to a successful mart build, flagging excessive delays."""
    return Dataset(spark, data_dir).report(runs.marts_latency)
