"""Tests for the staging, intermediate and mart models using small synthetic resources."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from clinlake.models.resources import flatten
from clinlake.plans import catalog
from clinlake.sources import inputs
from tests.compare import index_by_key, to_dicts
from tests.samples import (
    make_claim,
    make_concept,
    december_timestamp,
    load,
    raw,
    ref,
    make_resource,
    make_encounter,
)


def table(spark, name, *loads):
    return catalog.derive_tables(raw(spark, *loads), [name], as_of=date(2027, 1, 1))[
        name
    ]


def make_condition(condition_id, code):
    return make_resource("Condition", condition_id, code=make_concept(code))


def test_latest_version_is_selected_by_load_time_then_file_then_entry(spark):
    conditions_df = table(
        spark,
        "stg_conditions",
        load(
            2,
            make_condition("by-load", None),
            make_condition("by-file", "old"),
            key="a",
        ),
        load(1, make_condition("by-load", "old"), key="z"),
        load(
            2,
            make_condition("by-file", "new"),
            make_condition("by-entry", "old"),
            make_condition("by-entry", "new"),
            key="b",
        ),
        load(
            3,
            make_condition(None, "no id"),
            make_resource("Procedure", "by-load"),
            None,
            "not an object",
        ),
    )
    codes = {key: row["code"] for key, row in index_by_key(conditions_df, "id").items()}
    assert codes == {"by-load": None, "by-file": "new", "by-entry": "new"}


def test_claim_lines_omitted_from_correction_are_retained(spark):
    lines_df = table(
        spark,
        "stg_claims_transactions",
        load(
            1,
            make_claim("c", "p", "2026-01-01", 10, "20.50", "much"),
            make_claim(None, "p", "2026-01-01", 5),
        ),
        load(2, make_claim("c", "q", "2026-01-02", -1)),
    )
    actual = {
        key: (row["patientid"], row["amount"], row["units"])
        for key, row in index_by_key(lines_df, "chargeid").items()
    }
    assert actual == {0: ("q", -1.0, 1), 1: ("p", 20.5, 1), 2: ("p", 0.0, 1)}


def test_providers_are_keyed_by_npi(spark):
    def make_practitioner(resource_id, family, *npis):
        identifiers = [
            {"system": "http://host.example/us-npi", "value": npi} for npi in npis
        ]
        return make_resource(
            "Practitioner",
            resource_id,
            identifier=identifiers,
            name=[{"prefix": ["Dr."], "family": family}],
        )

    loads = load(
        1, make_practitioner("x", "Old", "2"), make_practitioner("y", "Nobody")
    ), load(2, make_practitioner(None, "New", "10", "2"))
    (row,) = to_dicts(table(spark, "stg_providers", *loads))
    assert (row["id"], row["name"], row["speciality"]) == (
        "2",
        "Dr. New",
        "General Practice",
    )


def test_device_start_falls_back_to_load_time(spark):
    (row,) = to_dicts(
        table(
            spark,
            "stg_devices",
            load(1.5, make_resource("Device", "d", manufactureDate="soon")),
        )
    )
    assert row["start"] == datetime(2026, 12, 1, 12)


def test_encounter_cost_includes_all_same_day_claim_lines(spark):
    resources = (
        make_resource("Patient", "p", birthDate="2019-12-31"),
        make_encounter(
            "morning", "p", "2026-03-01T10:59:00+09:00", "2026-03-01T11:01:00+09:00"
        ),
        make_encounter("night", "p", "2026-03-01T23:30:00-08:00"),
        make_encounter("undated", "p", "unknown"),
        make_claim("c1", "p", "2026-03-01T01:00:00Z", 100, 20),
        make_claim("late", "p", "2026-03-04", 999),
    )
    encounters = index_by_key(
        table(spark, "fct_encounters", load(1, *resources)), "encounter_id"
    )
    assert {key: row["total_claim_cost"] for key, row in encounters.items()} == {
        "morning": 120,
        "night": 120,
        "undated": 0,
    }
    assert (
        encounters["morning"]["start_date_key"],
        encounters["morning"]["encounter_duration_hours"],
    ) == (20260301, 1)
    (patient,) = to_dicts(table(spark, "dim_patients", load(1, *resources)))
    assert (
        patient["age"],
        patient["full_name"],
        patient["lifetime_healthcare_expenses"],
    ) == (8, "", 240)


def test_fact_costs_use_mean_unit_prices(spark):
    claim = make_claim("c", "p", "2026-01-01", 10, 30, 80)
    for line in claim["item"][:2]:
        line["productOrService"] = make_concept("X")
    resources = (
        claim,
        make_resource("Procedure", "billed", code=make_concept("X")),
        make_resource("Procedure", "uncoded"),
        make_resource("Immunization", "unbilled", vaccineCode=make_concept("V")),
        make_resource(
            "MedicationRequest", "thrice", dispenseRequest={"numberOfRepeatsAllowed": 3}
        ),
        make_resource(
            "MedicationRequest", "never", dispenseRequest={"numberOfRepeatsAllowed": 0}
        ),
    )
    costs = index_by_key(
        table(spark, "int_claims_enriched", load(1, *resources)), "resource_id"
    )
    totals = {key: row["total_cost"] for key, row in costs.items()}
    assert totals == {
        "billed": 20,
        "uncoded": 0,
        "unbilled": 50,
        "thrice": 120,
        "never": 0,
    }


def test_medication_reason_uses_latest_condition_version(spark):
    def make_medication_request(request_id, *condition_ids):
        return make_resource(
            "MedicationRequest",
            request_id,
            reasonReference=list(map(ref, condition_ids)),
        )

    loads = (
        load(
            1,
            make_condition("c", "old"),
            make_medication_request("found", "c"),
            make_medication_request("dangling", "gone"),
            make_medication_request("none"),
        ),
        load(2, make_condition("c", "new")),
    )
    reasons = index_by_key(
        table(spark, "int_medication_reasons", *loads), "medication_id"
    )
    assert {key: row["reasoncode"] for key, row in reasons.items()} == {
        "found": "new",
        "dangling": None,
    }


def test_staging_parses_once_and_reads_only_new_loads(spark, tiny_sample, settings):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    bundles_df = inputs.read_parquet(
        spark, f"{tiny_sample}/fhir_bundles.parquet", inputs.RAW_BUNDLES_SCHEMA
    )
    for name in ("stg_observations", "stg_claims_transactions"):
        df = flatten(
            bundles_df, [catalog.STAGING[name]], {name: december_timestamp(20)}
        )[name]
        plan = df._jdf.queryExecution().executedPlan().toString()
        # Expect one typed parse, plus one variant fallback for documents it cannot handle.
        assert sorted(re.findall(r"from_json\(StructField\(\w+,(\w+)", plan)) == [
            "ArrayType",
            "VariantType",
        ]
        assert plan.count("Exchange ") == 1
        assert "GreaterThan(loaded_at" in plan
        assert (
            "ReadSchema: struct<file_key:string,bundle_data:string,loaded_at:timestamp>"
            in plan
        )


def test_select_tables():
    assert catalog.select_tables(["dim_payer"], upstream=True) == [
        "stg_payers",
        "dim_payer",
    ]
    assert catalog.select_tables(["dim_date", "intermediate"]) == [
        *catalog.INTERMEDIATE,
        "dim_date",
    ]
    with pytest.raises(ValueError, match="dim_nothing"):
        catalog.select_tables(["dim_nothing"])
