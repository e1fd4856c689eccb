"""Declarative data tests for the raw table and marts. Each test is a query that returns its failing rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from clinlake.models.declarations import reads
from clinlake.operators.columns import project
from clinlake.plans.steps import Outcome, run_steps, with_row_counts
from clinlake.plans.warehouse import Warehouse

AMOUNT_TOLERANCE = 0.005


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values of `column` with their `count`."""
    return (
        rows.filter(isnotnull(column)).groupBy(column).count().filter(col("count") > 1)
    )


def not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null."""
    return rows.filter(isnull(column))


@dataclass(frozen=True)
class DataTest:
    """A data quality check on a single column."""

    table: str
    column: str
    check: Callable[[DataFrame, str], DataFrame]

    @property
    def name(self) -> str:
        """The test name, also used for the table that stores its failing rows."""
        return f"{self.check.__name__}_{self.table}_{self.column}"


_KEY_COLUMNS = (
    ("fhir_bundles", "file_key"),
    ("dim_patients", "patient_id"),
    ("fct_encounters", "encounter_id"),
    ("fct_medications", "medication_key"),
    ("fct_procedures", "procedure_key"),
    ("fct_observations", "observation_key"),
)
_REQUIRED_COLUMNS = (
    ("fhir_bundles", "loaded_at"),
    ("fhir_bundles", "bundle_data"),
    ("fct_encounters", "patient_id"),
    ("fct_medications", "patient_id"),
    ("fct_procedures", "patient_id"),
    ("fct_observations", "patient_id"),
)
DECLARED_TESTS = (
    *(DataTest(table, column, unique) for table, column in _KEY_COLUMNS),
    *(
        DataTest(table, column, not_null)
        for table, column in _KEY_COLUMNS + _REQUIRED_COLUMNS
    ),
)


def run_data_tests(
    warehouse: Warehouse,
    read: Callable[[str], DataFrame],
    tests: Sequence[DataTest] = DECLARED_TESTS,
) -> list[Outcome]:
    """Run `tests` on the tables returned by `read` and overwrite each test's stored failing rows.

    Results are in the order of `tests`, with status `pass`, `fail`, or `error` if the test could not run.
    """
    tests_by_name = {test.name: test for test in tests}
    failure_tables = {name: warehouse.test_results(name) for name in tests_by_name}

    def store_failures(name: str) -> None:
        test = tests_by_name[name]
        failure_tables[name].replace(test.check(read(test.table), test.column))

    results = run_steps(warehouse.spark, "test", tests_by_name, store_failures)
    return [
        (
            result
            if result.status == "error"
            else replace(result, status="fail" if result.rows else "pass")
        )
        for result in with_row_counts(results, lambda name: failure_tables[name].read())
    ]


@reads(
    stg_claims="patientid outstanding1 outstandingp",
    stg_claims_transactions="claimid amount payments",
)
def unbalanced_claims(
    stg_claims: DataFrame, stg_claims_transactions: DataFrame
) -> DataFrame:
    """Return claims whose header total or payment differs from the sum of their line items by more than half a cent."""
    line_totals_df = stg_claims_transactions.groupBy(col("claimid").alias("id")).agg(
        count("*").alias("line_count"),
        F.sum("amount").alias("line_total"),
        F.sum("payments").alias("line_payment"),
    )
    comparison_df = project(
        stg_claims.join(line_totals_df, "id", "left").fillna(
            0, ["line_count", "line_total", "line_payment"]
        ),
        claim_id="id",
        patient_id="patientid",
        line_count="line_count",
        header_total="outstanding1",
        line_total="line_total",
        header_payment="outstandingp",
        line_payment="line_payment",
        total_differs=F.abs(col("outstanding1") - col("line_total")) > AMOUNT_TOLERANCE,
        payment_differs=F.abs(col("outstandingp") - col("line_payment"))
        > AMOUNT_TOLERANCE,
    )
    return comparison_df.filter(col("total_differs") | col("payment_differs"))
