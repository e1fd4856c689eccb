"""Test queries against hand-computed rows on a small synthetic dataset, covering ties, nulls and fallbacks."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from clinlake.queries import marts, quality, reports, staging
from tests import samples
from tests.compare import to_dicts
from tests.samples import (
    make_claim,
    make_concept,
    december_timestamp,
    load,
    ref,
    make_resource,
    make_encounter,
)


def make_practitioner(npi, family_name):
    identifiers = [{"system": "x/us-npi", "value": npi}]
    return make_resource(
        "Practitioner",
        family_name,
        identifier=identifiers,
        name=[{"family": family_name}],
    )


def with_provider_and_participant(
    encounter, organization_reference, practitioner_reference
):
    participant = {
        "type": [make_concept("PPRF")],
        "individual": {"reference": practitioner_reference},
    }
    return encounter | {
        "serviceProvider": {"reference": organization_reference},
        "participant": [participant],
    }


def make_weight_observation(observation_id, effective_date, value):
    measurement = {
        "effectiveDateTime": effective_date,
        "valueQuantity": {"value": value, "unit": "kg"},
    }
    return make_resource(
        "Observation",
        observation_id,
        subject=ref("a"),
        code=make_concept("W", observation_id[0]),
        **measurement,
    )


def make_condition(condition_id, patient_id, onset, abatement=None):
    date_fields = {"onsetDateTime": onset, "abatementDateTime": abatement}
    return make_resource(
        "Condition",
        condition_id,
        subject=ref(patient_id),
        code=make_concept("C"),
        **date_fields,
    )


def make_medication_request(request_id, medication, **dispense_request):
    return make_resource(
        "MedicationRequest",
        request_id,
        medicationCodeableConcept={"text": medication},
        dispenseRequest=dispense_request,
    )


ADDRESS = {"state": "MA", "postalCode": "01"}
PERIOD_SINCE_2020 = {"start": "2020-05-01"}
SSN_IDENTIFIERS = [{"type": make_concept("SS"), "value": ssn} for ssn in ("1", "9")]
REACTIONS = [
    {"manifestation": [make_concept("r1", None, "no fallback")], "severity": "mild"},
    {"severity": "severe"},
    {},
]
RESOURCES = (
    make_resource(
        "Patient",
        "a",
        gender="female",
        birthDate="1990-12-31",
        identifier=SSN_IDENTIFIERS,
    ),
    make_resource(
        "Patient",
        "b",
        gender="female",
        birthDate="1997-01-01",
        multipleBirthBoolean=True,
    ),
    make_resource(
        "Patient",
        "c",
        birthDate="1997-02-30",
        extension=[{"url": "any", "valueAddress": {"city": "Ulm"}}],
    ),
    make_resource("Patient", "dead", deceasedDateTime="2020-01-01"),
    make_resource("Patient", {"x": 1}),
    make_resource(
        "Organization", "o1", name="North", address=[ADDRESS], telecom=[{"value": 1e20}]
    ),
    make_resource("Organization", "o2", name="North"),
    make_resource("Organization", "unused"),
    make_practitioner("1", "Busy"),
    make_practitioner("2", "Idle"),
    with_provider_and_participant(
        make_encounter("v1", "a", "2025-11-30", "2025-12-02", "inpatient"),
        "Organization/o2",
        "urn:uuid:1",
    ),
    with_provider_and_participant(
        make_encounter(
            "v2", "a", "2026-01-05T10:00:00+09:00", "2026-01-04", "inpatient"
        ),
        "o1",
        "Practitioner/1",
    ),
    with_provider_and_participant(
        make_encounter("v3", "b", "2026-01-05", "2026-01", "Emergency"),
        "http://x/Organization/o1",
        "P?id=http://x|2",
    ),
    make_encounter("v4", "nobody", None, None, None),
    make_claim("c1", "a", "2025-11-30", 10, insurer="Aid"),
    make_claim("c2", "a", "2026-01-05", 20, insurer="Aid"),
    make_claim("c3", "b", "2026-01-05", 30),
    *(
        make_resource("Procedure", procedure_id, encounter=ref("v1"))
        for procedure_id in ("p1", "p2")
    ),
    make_medication_request("m1", "Zinc", numberOfRepeatsAllowed=2),
    make_medication_request("m2", "Zinc", numberOfRepeatsAllowed=0),
    *(make_medication_request(request_id, None) for request_id in ("m3", "m4")),
    make_weight_observation("y1", "2026-01-01", -1),
    make_weight_observation("x2", "2026-02-01", 72.50),
    make_resource("Observation", "bare", valueQuantity={}, valueString=""),
    make_resource("Observation", "flag", valueBoolean=False),
    *(make_condition(condition_id, "a", "2027-01-01") for condition_id in ("d1", "d2")),
    make_condition("over", "b", "2020-01-01", "2027-01-01"),
    make_condition("undated", "b", None),
    make_condition("d3", "c", "2020-01-01", "2027-01-02"),
    make_condition("d4", "dead", "2019-01-01"),
    make_resource(
        "AllergyIntolerance",
        "al",
        code={"text": "nuts"},
        category=["food", "other"],
        reaction=REACTIONS,
    ),
    make_resource(
        "CarePlan",
        "both",
        category=[
            make_concept("general", "General"),
            make_concept("special", None, "unused"),
        ],
    ),
    make_resource(
        "CarePlan", "one", category=[{"text": "Text"}], addresses=[ref("d1"), ref("d2")]
    ),
    make_resource(
        "SupplyDelivery",
        "half",
        suppliedItem={"quantity": {"value": 2.5}},
        destination=ref("v1"),
    ),
    make_resource("SupplyDelivery", "zero", suppliedItem={"quantity": {"value": "0"}}),
    make_resource(
        "SupplyDelivery", "none", occurrenceDateTime="2026-01-01T23:00:00-08:00"
    ),
    make_resource(
        "Coverage",
        "child",
        relationship=make_concept("child"),
        payor=[ref("x"), ref("y")],
        period=PERIOD_SINCE_2020,
    ),
    make_resource("Coverage", "cased", relationship=make_concept("Spouse")),
)
RUN_RESULTS = [
    {"unique_id": "m", "status": "success", "execution_time": 2},
    {"unique_id": "m", "status": "error", "execution_time": "9", "message": "no"},
    {"unique_id": "m", "status": "skipped", "execution_time": 50},
    {"status": "error"},
]
SUCCESSFUL_RUN_RESULTS_JSON = json.dumps({"results": [{"status": "success"}]})
PREVIOUS_LOAD = load(
    1, make_resource("Organization", "o2", name="Old", telecom=[{"value": "not kept"}])
)

CASES = {
    staging.stg_allergies: (
        "code description category reaction1 description1 severity1 reaction2 severity2",
        [(None, "nuts", "food", "r1", None, "mild", None, "severe")],
    ),
    staging.stg_careplans: (
        "code description reasoncode_ref",
        [("special", "General", None), (None, "Text", "d1")],
    ),
    staging.stg_supplies: (
        "date encounter quantity",
        [(None, "v1", 3), (None, None, 0), (date(2026, 1, 1), None, 1)],
    ),
    staging.stg_payer_transitions: (
        "start_year end_year payer secondary_payer ownership",
        [(2020, 9999, "x", "y", "Guardian"), (None, 9999, None, None, "Self")],
    ),
    staging.stg_organizations: (
        "id name zip phone",
        [
            ("o1", "North", "01", "1" + "0" * 20),
            ("o2", "North", None, None),
            ("unused", None, None, None),
        ],
    ),
    staging.extract_patient_demographics: (
        "id birth_date ssn birthplace multiple_birth",
        [
            ("a", date(1990, 12, 31), "1", None, False),
            ("b", date(1997, 1, 1), None, None, True),
            ("c", None, None, "Ulm", False),
            ("dead", None, None, None, False),
        ],
    ),
    staging.extract_observation_values: (
        "any_value simple_value value_type",
        [
            ("-1", "-1", "numeric"),
            ("72.5", "72.5", "numeric"),
            ("", "", "numeric"),
            ("false", None, "text"),
        ],
    ),
    staging.extract_periods: (
        "id period_start state",
        [
            ("v1", datetime(2025, 11, 30), "closed"),
            ("v2", datetime(2026, 1, 5, 10), "reversed"),
            ("v3", datetime(2026, 1, 5), "unreadable"),
            ("v4", None, "open"),
            ("child", datetime(2020, 5, 1), "open"),
        ],
    ),
    staging.code_usage_catalog: (
        "code display uses display_variants",
        [
            ("C", None, 6, 0),
            ("W", "x", 2, 2),
            ("Zinc", "Zinc", 2, 1),
            ("nuts", "nuts", 1, 1),
        ],
    ),
    staging.resolve_encounter_references: (
        "form target_id resolved",
        [
            *(("urn", target_id, True) for target_id in ("a", "a", "b", "1")),
            *(("relative", target_id, True) for target_id in ("o2", "1")),
            ("bare", "o1", True),
            ("url", "o1", True),
            ("search", "2", True),
            ("urn", "nobody", False),
        ],
    ),
    marts.encounter_summary_table: (
        "by_state state encounters patients total_cost",
        [(False, None, 4, 3, 60.0), (True, "MA", 1, 1, 20.0), (True, None, 3, 3, 40.0)],
        "NOT by_year AND NOT by_class",
    ),
    reports.top_patients_by_expenses: (
        "position patient_id age lifetime_healthcare_expenses",
        [(1, "a", 37, 30.0), (2, "b", 30, 30.0), (3, "c", None, 0.0)],
    ),
    reports.encounter_volume_by_class: (
        "*",
        [("Hospital Admission", 2, 1, 15.0, 30.0), ("Emergency", 1, 1, 30.0, 30.0)],
    ),
    reports.provider_performance: (
        "*",
        [(1, "Busy", "General Practice", "North", 2, 1, 30.0)],
    ),
    reports.top_medications_by_cost: (
        "*",
        [(1, "Zinc", 2, 20.0, 40.0), (2, None, 2, 20.0, 40.0)],
    ),
    reports.payer_cost_trend: (
        "month encounters billed previous_billed growth billed_12_months",
        [
            (date(2025, 11, 1), 1, 10.0, None, None, 10.0),
            (date(2025, 12, 1), 0, 0.0, 10.0, 0.0, 10.0),
            (date(2026, 1, 1), 1, 20.0, 0.0, None, 30.0),
        ],
    ),
    reports.provider_workload: (
        "*",
        [("1", "Busy", 2, 1, 2, 30.0, "o1"), ("2", "Idle", 0, 0, 0, 0.0, None)],
    ),
    reports.organization_utilization: (
        "organization_id utilization acute_encounters revenue mean_inpatient_days",
        [
            ("o1", 1, 1, 20.0, None),
            ("o2", 1, 1, 10.0, 2.0),
            ("unused", 0, 0, 0.0, None),
        ],
    ),
    reports.disease_prevalence: (
        "*",
        [("C", "female", 30, 1, 2, 0.5), ("C", None, None, 1, 1, 1.0)],
    ),
    reports.patient_cohort_activity: (
        "cohort_year years_since cohort_size total_cost",
        [(2025, 0, 1, 10.0), (2025, 1, 1, 20.0), (2026, 0, 1, 30.0)],
    ),
    reports.latest_patient_measurements: (
        "latest_value previous_at previous_value measurements min_value",
        [(72.5, datetime(2026, 1, 1), -1.0, 2, -1.0)],
    ),
    quality.resource_inventory: (
        "versions without_id distinct_ids resent_ids max_versions files",
        [(5, 1, 4, 0, 1, 1), (4, 0, 3, 1, 2, 2)],
        "resource_type IN ('Patient', 'Organization')",
    ),
    quality.daily_row_count_trend: (
        "table_name row_count added_rows",
        [
            ("fhir_bundles", 2, 2),
            ("fhir_bundles", 3, 1),
            ("dim_patients", 0, 0),
            ("dim_patients", 4, 4),
        ],
        "table_name IN ('fhir_bundles', 'dim_patients')",
    ),
    quality.reconcile_load_log: (
        "logged_files loaded_files repeated_rows difference last_processed_key max_delay_seconds",
        [(5, 1, 1, -4, "a", 60), (0, 1, 0, 1, None, 60)],
    ),
    quality.transform_run_summary: (
        "total successful failed skipped failed_models",
        [(4, 1, 2, 1, "m: no; unknown: No error message"), *[(1, 1, 0, 0, None)] * 3],
    ),
    quality.model_run_statistics: (
        "runs passed failed skipped failure_rate mean_seconds",
        [(3, 1, 1, 1, 0.5, 2.0)],
    ),
    quality.upload_to_marts_latency: (
        "invocation_id latency_seconds is_late",
        [(2, 4 * 86_400 + 60, True), (None, None, True)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per query. Queries run concurrently because a single one leaves most cores idle."""
    successful_runs = [
        (
            invocation_id,
            load_id,
            "marts",
            december_timestamp(5),
            SUCCESSFUL_RUN_RESULTS_JSON,
        )
        for invocation_id, load_id in ((3, 1), (2, 2), (4, 99))
    ]
    dataset_dir = samples.write_dataset(
        tmp_path_factory.mktemp("by-hand"),
        fhir_bundles=[PREVIOUS_LOAD, PREVIOUS_LOAD, load(3, *RESOURCES)],
        load_watermark=[
            (1, "z", december_timestamp(1), 2, december_timestamp(1)),
            (2, "a", december_timestamp(1.5), 3, december_timestamp(1.5)),
        ],
        run_results=[
            *[
                (
                    1,
                    1,
                    "marts",
                    december_timestamp(2),
                    json.dumps({"results": RUN_RESULTS}),
                )
            ]
            * 2,
            *successful_runs,
        ],
    )

    def run_query(query, columns, _expected, condition="true"):
        return [
            tuple(row.values())
            for row in to_dicts(
                query(spark, dataset_dir).filter(condition).select(*columns.split())
            )
        ]

    with ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(run_query, query, *case) for query, case in CASES.items()
        }


@pytest.mark.parametrize("query", CASES)
def test_query_returns_expected_rows(results, query):
    assert sorted(results[query].result(), key=str) == sorted(CASES[query][1], key=str)
