"""Tests for FHIR conformance validation, using synthetic bundles with known violations."""

from __future__ import annotations

import json

from clinlake.conformance.definitions import (
    ELEMENTS_SCHEMA,
    TYPES_SCHEMA,
    Definitions,
    published_definitions,
    stored_definitions,
)
from clinlake.conformance.validator import validate_conformance
from clinlake.sources import inputs
from tests.samples import bundle, december_timestamp, make_df, make_resource, write_tree


def collect_validation_findings(spark, definitions, **file_texts) -> dict[str, set]:
    files_df = make_df(
        spark,
        inputs.LANDING_FILES_SCHEMA,
        [
            ("f", f"{name}.json", december_timestamp(1), text)
            for name, text in file_texts.items()
        ],
    )
    findings = {name: set() for name in file_texts}
    for row in validate_conformance(files_df, definitions).collect():
        path = row.path.removeprefix("$.entry[0].resource")
        findings[row.file_name.removesuffix(".json")].add(
            (row.resource_id, path, row.rule)
        )
    return findings


def make_minimal_definitions(spark) -> Definitions:
    types = [
        *((name, "resource", None) for name in ("Bundle", "Note")),
        *(
            (name, "object", None)
            for name in ("Bundle.entry", "Part", "Concept", "Coding")
        ),
        ("string", "string", None),
        ("id", "string", "[a-z]{1,8}"),
        ("integer", "number", "-?[0-9]+"),
        ("boolean", "boolean", None),
    ]
    elements = [
        *(
            (resource_type, "resourceType", ["string"], True, False, None, None)
            for resource_type in ("Bundle", "Note")
        ),
        ("Bundle", "type", ["string"], True, False, None, None),
        ("Bundle", "entry", ["Bundle.entry"], False, True, None, None),
        ("Bundle.entry", "resource", ["Resource"], False, False, None, None),
        ("Note", "id", ["id", "integer"], True, False, None, None),
        ("Note", "tag", ["string"], False, True, 2, "colours"),
        ("Note", "topic", ["Concept"], False, True, None, "colours"),
        ("Note", "about", ["Concept"], False, False, None, None),
        ("Note", "value[x]", ["integer", "boolean"], False, False, None, None),
        ("Note", "part", ["Part"], False, False, None, None),
        ("Note", "extra", ["Undefined"], False, False, None, None),
        ("Part", "part", ["Part"], False, False, None, None),
        ("Concept", "coding", ["Coding"], True, True, None, None),
        ("Coding", "code", ["string"], True, False, None, None),
    ]
    value_sets_df = make_df(
        spark, "value_set string, code string", [("colours", "red")] * 2
    )
    return Definitions(
        make_df(spark, TYPES_SCHEMA, types * 2),
        spark.createDataFrame(elements * 2, ELEMENTS_SCHEMA),
        value_sets_df,
    )


def test_reports_each_violation_at_its_path(spark):
    nested_part = {"part": 7}
    for _ in range(6):
        nested_part = {"part": nested_part}
    red, blue = (
        {"coding": [{"code": "other"}, {"code": code}]} for code in ("red", "blue")
    )
    cases = {
        "fine": (
            {"tag": ["red"], "topic": [red], "valueInteger": 5.0, "valueBoolean": None},
            {},
        ),
        "required": (
            {
                "tag": [],
                "topic": [{"coding": [{"code": "red"}, {"code": None}]}],
                "about": {"coding": []},
            },
            {".topic[0].coding[1].code", ".about.coding"},
        ),
        "cardinality": (
            {
                "tag": ["red"] * 3,
                "topic": red,
                "part": [{}],
                "valueInteger": 1,
                "valueBoolean": True,
            },
            {".tag", ".topic", ".part", ".value[x]"},
        ),
        "type": (
            {"valueInteger": "7", "tag": [None]} | nested_part,
            {".valueInteger", ".tag[0]", ".part" * 7},
        ),
        "format": ({"valueInteger": 1.5}, {".valueInteger"}),
        "code": ({"tag": ["red", "Red"], "topic": [blue]}, {".tag[1]", ".topic[0]"}),
        "unknown_element": (
            {"valueString": "a", "part": {"bogus": 1}},
            {".valueString", ".part.bogus"},
        ),
        "unchecked_type": ({"extra": 1}, {".extra"}),
        "unknown_kind": ({"resourceType": "Part"}, {""}),
    }
    file_texts = {
        rule: bundle(make_resource("Note", "n") | fields)
        for rule, (fields, _) in cases.items()
    }
    expected = {
        rule: {("n", path, rule) for path in paths}
        for rule, (_, paths) in cases.items()
    }
    findings = collect_validation_findings(
        spark, make_minimal_definitions(spark), **file_texts, no_object="[]", cut="{"
    )
    assert findings == expected | {
        "no_object": {(None, "$", "type")},
        "cut": {(None, "$", "not_json")},
    }


def test_stored_definitions_cover_all_patient_elements(spark, tiny_sample):
    invalid_patient = make_resource(
        "Patient",
        "p",
        active="banana",
        meta=7,
        bogus=1,
        link=[{}],
        address=[{"use": "moon"}],
    )
    findings = collect_validation_findings(
        spark, stored_definitions(spark, tiny_sample), faulty=bundle(invalid_patient)
    )["faulty"]
    assert {(path, rule) for _, path, rule in findings} == {
        (".active", "type"),
        (".meta", "type"),
        (".bogus", "unknown_element"),
        (".link[0].other", "required"),
        (".link[0].type", "required"),
        (".address[0].use", "code"),
    }


def test_validates_against_published_definitions(spark, tmp_path):
    def make_element(path, min_occurs, max_occurs, *types, **extra_fields):
        return {
            "path": path,
            "min": min_occurs,
            "max": max_occurs,
            "type": [{"code": code} for code in types],
            **extra_fields,
        }

    binding = {"strength": "required", "valueSet": "http://host.example/states|4.0.1"}
    fhir_type = {
        "url": "http://host.example/structuredefinition-fhir-type",
        "valueUrl": "string",
    }
    elements = [
        make_element("Form", 0, "*"),
        make_element("Form.id", 0, "1")
        | {
            "type": [
                {"code": "http://host.example/System.String", "extension": [fhir_type]}
            ]
        },
        make_element("Form.state", 1, "1", "code", binding=binding),
        make_element("Form.item", 0, "*", "BackboneElement"),
        make_element("Form.item.answer[x]", 1, "1", "boolean", "date"),
        make_element("Form.item.item", 0, "*", contentReference="#Form.item"),
    ]
    structure = {
        "kind": "resource",
        "derivation": "specialization",
        "abstract": False,
        "snapshot": {"element": elements},
    }
    value_set = {
        "url": "http://host.example/states",
        "expansion": {"contains": [{"code": "open"}]},
    }
    definition_files = {
        "profiles.json": bundle(
            make_resource("StructureDefinition", "Form", type="Form", **structure)
        ),
        "expansions.json": bundle(make_resource("ValueSet", "states", **value_set)),
    }
    findings = collect_validation_findings(
        spark,
        published_definitions(spark, write_tree(tmp_path, definition_files)),
        fine=json.dumps(
            make_resource(
                "Form",
                "f",
                state="open",
                item=[{"answerBoolean": True, "item": [{"answerDate": "2020"}]}],
            )
        ),
        faulty=json.dumps(
            make_resource(
                "Form",
                "f",
                state="shut",
                colour="red",
                item=[{"answerDate": "2020", "item": [{}]}],
            )
        ),
        unknown=json.dumps(make_resource("Patient", "p")),
    )
    assert findings == {
        "fine": set(),
        "faulty": {
            ("f", "$.state", "code"),
            ("f", "$.colour", "unknown_element"),
            ("f", "$.item[0].item[0].answer[x]", "required"),
        },
        "unknown": {("p", "$", "unknown_kind")},
    }
