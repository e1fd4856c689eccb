"""Test report edge cases, report options and the error bounds of approximate aggregations."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime

import pyarrow.compute as pc
import pytest

from clinlake.analytics import linkage, outcomes, payers, population
from clinlake.queries import reports
from tests.compare import assert_same_rows, index_by_key, run_reference_query, to_dicts
from tests.samples import make_df


def test_next_admission_starts_strictly_after_discharge(spark):
    def make_encounter_row(
        encounter_id, start, stop, patient="p", encounter_class="inpatient"
    ):
        return (
            encounter_id,
            patient,
            encounter_class,
            datetime(2026, *start),
            stop and datetime(2026, *stop),
        )

    encounters = [
        make_encounter_row("first", (1, 1), (1, 5)),
        make_encounter_row("at-discharge", (1, 5), (1, 5)),
        make_encounter_row("tie-b", (2, 4), (2, 5)),
        make_encounter_row("tie-a", (2, 4), None),
        make_encounter_row("reversed", (3, 7, 0, 0, 1), (3, 1)),
        make_encounter_row("last", (3, 20), (3, 21)),
        make_encounter_row("not-acute", (1, 6), (1, 7), encounter_class="Inpatient"),
        make_encounter_row("someone-else", (1, 6), (1, 7), patient="q"),
    ]
    schema = "id string, patient string, encounterclass string, start timestamp_ntz, stop timestamp_ntz"
    actual = index_by_key(
        outcomes.acute_readmissions(make_df(spark, schema, encounters)), "encounter_id"
    )
    assert {
        key: (row["next_encounter_id"], row["readmitted"])
        for key, row in actual.items()
    } == {
        "first": ("tie-a", True),
        "at-discharge": ("tie-a", True),
        "tie-b": ("reversed", False),
        "reversed": ("last", True),
        "last": (None, False),
        "someone-else": (None, False),
    }


def test_shared_identifiers_link_patients_transitively(spark):
    # The identifiers are synthetic.
    patients = [
        ("d", "1", None, None),
        ("c", "1", "S2", None),
        ("b", None, "S2", "X3"),
        ("e", "000-00", "", "X3"),
        ("other-column", None, "1", None),
        ("placeholder", "000-00", "", None),
    ]
    linked_df = linkage.link_duplicate_patients(
        make_df(
            spark, "id string, ssn string, drivers string, passport string", patients
        )
    )
    singletons = {
        patient_id: (patient_id, 1) for patient_id in ("other-column", "placeholder")
    }
    person_by_patient = {
        row.patient_id: (row.person_id, row.records) for row in linked_df.collect()
    }
    assert person_by_patient == dict.fromkeys("bcde", ("b", 4)) | singletons


def test_overlapping_coverage_counts_each_month_once(spark):
    periods = [
        ("p", "A", date(2025, 11, 30), date(2026, 2, 1)),
        ("p", "A", date(2026, 1, 15), date(2026, 3, 1)),
        ("q", "A", date(2026, 12, 31), None),
        ("q", "B", date(2026, 6, 2), date(2026, 6, 1)),
        ("q", "B", date(2027, 1, 1), date(2030, 1, 1)),
    ]
    coverage_df = make_df(
        spark, "patient string, payer string, first_day date, last_day date", periods
    )
    member_months_df = payers.payer_member_months(coverage_df, as_of=date(2027, 1, 1))
    assert sorted(map(tuple, member_months_df.collect())) == [
        ("A", 2025, 1, 2),
        ("A", 2026, 2, 4),
    ]


@pytest.mark.parametrize(
    "query", [reports.patient_visit_history, reports.patient_lab_results]
)
def test_history_reports_filter_by_patient(spark, tiny_sample, query):
    unfiltered = run_reference_query(query.__name__, tiny_sample)
    patient_id = pc.max(unfiltered["patient_id"]).as_py()
    assert_same_rows(
        query(spark, tiny_sample, patient_id),
        unfiltered.filter(pc.field("patient_id") == patient_id),
    )


def test_monthly_trend_year_is_configurable(spark, tiny_sample):
    start_times = (
        run_reference_query("stg_encounters", tiny_sample)["start"]
        .drop_null()
        .to_pylist()
    )
    trend = reports.monthly_encounter_trend(spark, tiny_sample, 2024).collect()
    assert (
        sum(row.encounter_count for row in trend)
        == sum(start.year == 2024 for start in start_times)
        > 0
    )


def assert_distinct_counts_within_tolerance(estimates_df, encounters):
    patients_by_month = defaultdict(list)
    for row in encounters:
        if row["patient"] is not None and row["start"] is not None:
            patients_by_month[row["start"].year * 12 + row["start"].month].append(
                row["patient"]
            )
    estimates_by_month = {
        month.year * 12 + month.month: row
        for month, row in index_by_key(estimates_df, "month").items()
    }
    assert set(estimates_by_month) == set(patients_by_month)
    for month, row in estimates_by_month.items():
        trailing_year_patients = {
            patient
            for window_month in range(month - 11, month + 1)
            for patient in patients_by_month.get(window_month, [])
        }
        assert row["encounters"] == len(patients_by_month[month])
        assert row["active_patients"] == pytest.approx(
            len(set(patients_by_month[month])), rel=0.05, abs=0.5
        )
        assert row["active_patients_12_months"] == pytest.approx(
            len(trailing_year_patients), rel=0.05, abs=0.5
        )


def test_approx_active_patients_on_sample_data(spark, sample):
    assert_distinct_counts_within_tolerance(
        reports.approx_active_patients(spark, sample),
        to_dicts(run_reference_query("stg_encounters", sample)),
    )


def test_approx_active_patients_beyond_exact_sketch_capacity(spark):
    high_cardinality_df = spark.range(150_000).selectExpr(
        "string(id % 90001) AS patient",
        "timestamp_ntz '2024-01-31 23:00:00' + make_ym_interval(0, id % 3 * 7) AS start",
    )
    encounters_df = high_cardinality_df.union(
        make_df(
            spark,
            "patient string, start timestamp_ntz",
            [("", datetime(2000, 1, 1)), ("p", None)],
        )
    )
    assert_distinct_counts_within_tolerance(
        population.approx_active_patients(encounters_df), to_dicts(encounters_df)
    )


def assert_quantile_ranks_within_tolerance(estimates_df, observations):
    values_by_group = defaultdict(list)
    for row in observations:
        if row["observation_code"] is not None and row["numeric_value"] is not None:
            values_by_group[row["observation_code"], row["observation_units"]].append(
                row["numeric_value"]
            )
    estimates_by_group = {
        (row["observation_code"], row["observation_units"]): row
        for row in to_dicts(estimates_df)
    }
    assert set(estimates_by_group) == set(values_by_group)
    for group, row in estimates_by_group.items():
        sorted_values, count = sorted(values_by_group[group]), len(
            values_by_group[group]
        )
        assert (row["measurements"], row["min_value"], row["max_value"]) == (
            count,
            sorted_values[0],
            sorted_values[-1],
        )
        for column, quantile in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            ranks = range(
                bisect_left(sorted_values, row[column]) + 1,
                bisect_right(sorted_values, row[column]) + 1,
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def test_approx_percentiles_on_sample_data(spark, sample):
    assert_quantile_ranks_within_tolerance(
        reports.approx_measurement_percentiles(spark, sample),
        to_dicts(run_reference_query("fct_observations", sample)),
    )


def test_approx_percentiles_beyond_exact_sketch_capacity(spark):
    observations_df = spark.range(120_000).selectExpr(
        "'code' AS observation_code",
        "if(id % 9 = 0, NULL, 'mg') AS observation_units",
        "exp(randn(1) * 3) AS numeric_value",
    )
    assert_quantile_ranks_within_tolerance(
        population.approx_measurement_percentiles(observations_df),
        to_dicts(observations_df),
    )
