"""Tests for parsing JSON with declared schemas. The edge-case and malformed values are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import col, struct, to_variant_object

from clinlake.functions import documents, fhir
from clinlake.models.resources import flatten_versions, flatten
from clinlake.models.staging.billing import (
    stg_claims,
    stg_claims_transactions,
    stg_payer_transitions,
)
from clinlake.models.staging.clinical import (
    stg_conditions,
    stg_medications,
    stg_observations,
)
from clinlake.models.staging.parties import stg_organizations, stg_providers
from tests.compare import assert_same_rows
from tests.samples import (
    bundle,
    make_concept,
    december_timestamp,
    make_df,
    load,
    raw,
    make_resource,
)

EDGE_CASE_VALUES = (
    *(
        "null",
        "true",
        "7",
        "-0",
        "5.0",
        "72.50",
        "1e3",
        "-1.5E-7",
        "1e999",
        "0.12345678901234567890123",
        "1" * 45,
    ),
    *(
        '""',
        '"72.50"',
        '"1e3"',
        '"31.12.2023"',
        '"{}"',
        '"[x"',
        '"\\"x"',
        '"2020-01-02"',
        '"urn:uuid:a"',
    ),
    *("[]", "[null]", '["x"]', "{}", '{"reference": "a", "reference": "b"}'),
)


def test_parse_with_schema_accepts_only_unambiguous_documents(spark):
    cases = {
        '{"a": [{"b": "x"}, null, {"b": 7}, {"b": true}, {"b": "1.2.3"}]}': [
            "x",
            None,
            "7",
            "true",
            "1.2.3",
        ],
        '{"a": [{"b": "x"}, {"b": 5.0}]}': None,
        '{"a": [{"b": "x"}, {"b": {}}]}': None,
        '{"a": [{"b": "x"}, 5]}': None,
        '{"a": [{"b": "x"}]},{}': None,
        '{"a": [{"b": "x"}]': None,
    }
    parsed = documents.parse_with_schema("source", {"a": [{"b": documents.TEXT}]})
    source_df = make_df(spark, "source string", [(text,) for text in cases])
    assert dict(source_df.select("source", parsed["a"]["b"]).collect()) == cases


def test_tables_flattened_together_match_tables_flattened_separately(spark):
    def make_eob(claim_id, line):
        return make_resource("ExplanationOfBenefit", claim_id, item=[line])

    templates = (
        make_resource("Condition", "ODD"),
        make_resource(
            "Condition", "ID", subject="ODD", code={"coding": "ODD", "text": "kept"}
        ),
        make_resource(
            "Condition",
            "ID",
            subject={"reference": "ODD"},
            code=make_concept("ODD"),
            onsetDateTime="ODD",
        ),
        make_eob("ID", {"net": {"value": "ODD"}, "diagnosisSequence": ["ODD", 2]}),
        make_eob("ID", "ODD"),
        make_eob("ODD", {}),
    )
    payloads = [
        bundle(template).replace('"ODD"', value)
        for template in templates
        for value in EDGE_CASE_VALUES
    ]
    bundles_df = raw(
        spark,
        *(
            (f"{n}.json", text.replace("ID", f"id{n}"), december_timestamp(1))
            for n, text in enumerate(payloads)
        ),
    )
    tables = [stg_conditions, stg_claims_transactions]
    combined_dfs = flatten(bundles_df, tables)
    for table in tables:
        assert_same_rows(
            combined_dfs[table.name], flatten(bundles_df, [table])[table.name]
        )
    assert combined_dfs["stg_conditions"].filter(
        col("description") == "kept"
    ).count() == len(EDGE_CASE_VALUES)


def test_declared_fields_are_not_parsed_as_variants(spark):
    versions_df = flatten_versions(
        raw(spark, load(1)), [stg_claims, stg_claims_transactions, stg_conditions]
    )
    parsed_fields = (
        versions_df._jdf.queryExecution().analyzed().child().schema().fields()
    )
    assert {
        field.name()
        for field in parsed_fields
        if field.dataType().typeName() == "variant"
    } == {"total", "type"}


def test_typed_parsing_is_consistent_for_edge_case_resources(spark):
    templates = (
        make_resource("Observation", "ID", valueQuantity="ODD", valueString="other"),
        make_resource(
            "Observation", "ID", valueQuantity={"value": "ODD"}, valueString="other"
        ),
        make_resource(
            "Observation",
            "ID",
            valueQuantity={"value": "ODD", "unit": "ODD"},
            valueString="other",
        ),
        make_resource(
            "Observation", "ID", valueCodeableConcept="ODD", valueString="other"
        ),
        make_resource("Observation", "ID", subject="ODD", valueString="other"),
        make_resource(
            "MedicationRequest", "ID", dispenseRequest={"numberOfRepeatsAllowed": "ODD"}
        ),
        make_resource(
            "Coverage",
            "ID",
            beneficiary="ODD",
            payor=["ODD", {"reference": "ODD"}],
            subscriber="ODD",
        ),
        make_resource(
            "Organization", "ID", address=[{"city": "ODD"}], telecom=[{"value": "ODD"}]
        ),
        make_resource("Organization", "ID", address="ODD"),
    )
    payloads = [
        bundle(template).replace('"ODD"', value)
        for template in templates
        for value in EDGE_CASE_VALUES
    ]
    bundles_df = raw(
        spark,
        *(
            (f"{n}.json", text.replace("ID", f"id{n}"), december_timestamp(1))
            for n, text in enumerate(payloads)
        ),
    )
    tables = [
        stg_observations,
        stg_medications,
        stg_payer_transitions,
        stg_organizations,
    ]
    combined_dfs = flatten(bundles_df, tables)
    for table in tables:
        assert_same_rows(
            combined_dfs[table.name], flatten(bundles_df, [table])[table.name]
        )


def test_reference_id_matches_for_typed_and_variant_inputs(spark):
    cases = {
        "urn:uuid:a/b": "a/b",
        "urn:uuid:": "",
        "Patient/é/_history/2": "é",
        "http://x/y": "",
        "a/": "",
        "a": "a",
    }
    typed_json = documents.TypedJson(struct("reference"), {"reference": documents.TEXT})
    references_df = make_df(
        spark, "reference string", [(reference,) for reference in (*cases, None)]
    )
    for value in (typed_json, to_variant_object(typed_json.column)):
        assert dict(
            references_df.select("reference", fhir.reference_id(value)).collect()
        ) == cases | {None: None}


def test_organization_and_provider_addresses_are_parsed_after_deduplication(spark):
    def make_load(day, city):
        npi = [{"system": "http://hl7.org/fhir/sid/us-npi", "value": "1"}]
        resource_types = "Organization", "Practitioner"
        return load(
            day,
            *(
                make_resource(
                    resource_type, "1", identifier=npi, address=[{"city": city}]
                )
                for resource_type in resource_types
            ),
        )

    bundles_df = raw(spark, make_load(2, "new"), make_load(1, "old"))
    tables = [stg_organizations, stg_providers]
    versions_df = flatten_versions(bundles_df, tables)
    latest_dfs = flatten(bundles_df, tables)
    for table in tables:
        assert not {"city", "lat"} & set(versions_df.schema[table.name].dataType.names)
        assert latest_dfs[table.name].select("id", "city").collect() == [("1", "new")]
