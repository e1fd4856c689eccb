"""Compare bundle transformations with plain Python equivalents on sample data plus synthetic edge cases."""

from __future__ import annotations

import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clinlake.ingest import ndjson, redaction
from clinlake.queries import ingest, staging
from clinlake.sources.tables import Table
from tests import samples
from tests.compare import run_reference_query, to_dicts
from tests.effort import collect_stage_metrics

EDGE_CASE_DOCUMENTS = (
    "{}",
    "[]",
    "null",
    '{"entry": null}',
    '{"entry": {"resource": {"resourceType": "Patient", "name": "not in an array"}}}',
    '{"entry": [null, 1, "x", [], {}, {"resource": null}, {"resource": {"resourceType": "Patient"}, "x": null}]}',
    '{"entry": [{"resource": {"resourceType": "Patient", "address": null, "telecom": []}}]}',
    '{"entry": [{"resource": {"resourceType": "Patient", "": {"é\\n": [1.10, 1e-3]}}}]}',
    '{"entry": [{"long": [\n 0.12345678901234567890123]}, "{\\"a text\\": 1}"], "\\"": null}',
    '{"entry": [{"tiny": 0.00000001, "large": 123456789012.25}]}',
    '{"entry": [1, 2, 3], "entry": [{"last": "counts"}]}',
    '{"big": 123456789012345678901234567890.123, "text": "\\u2028 \\ud83d\\ude00 \\"", "entry": [{"a": 1, "a": 2}]}',
)


def parsed(text):
    try:
        return json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return None


def get_bundle_entries(document) -> list:
    entries = document.get("entry") if isinstance(document, dict) else None
    return entries if isinstance(entries, list) else []


def get_patient_resources(document) -> list[dict]:
    resources = [
        entry.get("resource")
        for entry in get_bundle_entries(document)
        if isinstance(entry, dict)
    ]
    return [
        resource
        for resource in resources
        if isinstance(resource, dict) and resource.get("resourceType") == "Patient"
    ]


@pytest.fixture(scope="module")
def damaged(sample, tmp_path_factory):
    return samples.write_corrupted_copy(
        sample, tmp_path_factory.mktemp("damaged"), seed=2
    )


@pytest.fixture(scope="module")
def loads(damaged):
    sample_loads = [
        tuple(row.values())
        for row in pq.read_table(f"{damaged}/fhir_bundles.parquet").to_pylist()
    ]
    return (
        sample_loads
        + [
            (f"odd/{n}", text, samples.december_timestamp(1))
            for n, text in enumerate(EDGE_CASE_DOCUMENTS)
        ]
        * 2
    )


def test_deidentify_modifies_only_patient_resources(spark, loads, tmp_path):
    expected, invalid_loads = {}, set()
    for key, text, loaded_at, *_ in loads:
        document = parsed(text)
        if not isinstance(document, dict):
            invalid_loads.add((key, loaded_at))
            continue
        removed_count = 0
        for patient in get_patient_resources(document):
            patient["name"] = [{"text": "REDACTED"}]
            removed_count += len(
                [
                    patient.pop(field)
                    for field in ("address", "telecom", "identifier")
                    if field in patient
                ]
            )
        expected[key, loaded_at] = (
            len(get_bundle_entries(document)),
            len(get_patient_resources(document)),
            removed_count,
            document,
        )

    def collect_results(df):
        return {
            (row["file_key"], row["loaded_at"]): (
                *list(row.values())[2:5],
                parsed(row["bundle_json"]),
            )
            for row in to_dicts(df)
        }

    result = redaction.deidentify(
        samples.raw(spark, *loads), Table(spark, str(tmp_path / "once"))
    )
    assert result.rows.count() == len(expected)
    assert collect_results(result.rows) == expected
    assert {tuple(row.values()) for row in to_dicts(result.set_aside)} == invalid_loads

    redacted_df = result.rows.selectExpr(
        "file_key", "loaded_at", "bundle_json AS bundle_data"
    )
    second_pass = collect_results(
        redaction.deidentify(redacted_df, Table(spark, str(tmp_path / "twice"))).rows
    )
    assert second_pass == {
        key: (entry_count, patient_count, 0, document)
        for key, (entry_count, patient_count, _, document) in expected.items()
    }


def test_ndjson_export_round_trips_bundle_entries(spark, loads, tmp_path):
    expected = {
        (key, loaded_at): get_bundle_entries(parsed(text))
        for key, text, loaded_at, *_ in loads
    }
    expected = {load_key: entries for load_key, entries in expected.items() if entries}
    ndjson.export_lines(samples.raw(spark, *loads[:3]), str(tmp_path))
    rows = to_dicts(
        ndjson.export_lines(
            samples.raw(spark, *loads), str(tmp_path), bytes_per_shard=500_000
        )
    )

    actual = {}
    for row in sorted(rows, key=lambda row: row["line_no"]):
        actual.setdefault((row["file_key"], row["loaded_at"]), []).append(
            parsed(row["line"])
        )
    assert actual == expected

    shards = {}
    for folder in tmp_path.glob("lines/*/shard=*"):
        (file,) = folder.glob("part-*")
        shards[str(folder.relative_to(tmp_path))] = file.read_text("utf-8").split("\n")
    indexed_entries = {
        (row["file_key"], row["loaded_at"]): list(
            map(
                parsed,
                shards[row["folder"]][row["first_line"] - 1 :][: row["line_count"]],
            )
        )
        for row in to_dicts(Table(spark, str(tmp_path / "index")).read())
    }
    assert len(shards) > 3
    assert indexed_entries == expected
    assert Table(spark, str(tmp_path / "set_aside")).read().isEmpty()


def test_ndjson_export_shuffles_only_duplicate_payloads(spark, tmp_path):
    notes = [random.Random(seed).randbytes(25_000).hex() for seed in range(40)]
    files = [
        samples.load(1, samples.make_resource("Basic", "b", note=note), key=note[:8])
        for note in notes
    ]
    bundles_df = samples.raw(spark, *files, files[0])
    stages = collect_stage_metrics(
        spark,
        lambda: ndjson.export_lines(bundles_df, str(tmp_path), bytes_per_shard=100_000),
    )
    assert sum(stage.shuffled for stage in stages) < sum(map(len, notes)) / 10

    indexed_notes = []
    for row in to_dicts(Table(spark, str(tmp_path / "index")).read()):
        (file,) = (tmp_path / row["folder"]).glob("part-*")
        line = file.read_text().split("\n")[row["first_line"] - 1]
        indexed_notes.append((row["file_key"], parsed(line)["resource"]["note"]))
    assert sorted(indexed_notes) == sorted((note[:8], note) for note in notes)


def test_uploaded_bundles_differ_only_in_identifiers_and_metadata(
    spark, sample, tmp_path
):
    files = {
        (row["folder"], row["file_name"]): row["file_text"]
        for row in to_dicts(pq.read_table(f"{sample}/landing_files.parquet"))
    }
    validations = [
        row
        for row in to_dicts(run_reference_query("validate_bundles", sample))
        if (row["folder"], ".uploaded") not in files
    ]
    actual = {
        (row["folder"], row["file_name"]): row
        for row in to_dicts(ingest.upload_with_transforms(spark, sample, str(tmp_path)))
    }
    assert len(actual) == len(validations)

    for validation in validations:
        file = validation["folder"], validation["file_name"]
        *_, status, key, entry_count, removed_count, text = actual[file].values()
        if not validation["accepted"]:
            assert (status, key, entry_count, removed_count, text) == (
                "rejected",
                None,
                None,
                None,
                None,
            )
            continue
        document = parsed(files[file])
        identifier_count = sum(
            len(patient.pop("identifier", []))
            for patient in get_patient_resources(document)
        )
        document["metadata"] = {
            "processed_at": "2027-01-01T00:00:00",
            "source": "export",
            "version": "1.0",
        }
        assert (status, key) == ("uploaded", "raw/patients/" + "/".join(file))
        assert (entry_count, removed_count, parsed(text)) == (
            validation["entry_count"],
            identifier_count,
            document,
        )
        assert Path(tmp_path, "bucket", key).read_text("utf-8") == text


def test_jobs_handle_very_long_strings_without_truncation(spark, tmp_path):
    length = 21_000_000
    resources = samples.make_resource("Patient", "p"), samples.make_resource(
        "Binary", "b", data="A" * length
    )
    data_dir = samples.write_dataset(
        tmp_path / "data",
        landing_files=[
            ("f", "a.json", samples.december_timestamp(1), samples.bundle(*resources))
        ],
        fhir_bundles=[samples.load(1, *resources, "an entry of the wrong shape")],
    )

    def get_max_byte_length(df, column):
        return df.selectExpr(f"max(octet_length({column}))").first()[0]

    assert (
        get_max_byte_length(
            ingest.upload_with_transforms(spark, data_dir, str(tmp_path)), "bundle_json"
        )
        > length
    )
    assert (
        json.loads((tmp_path / "bucket/raw/patients/f/a.json").read_text())["entry"][1][
            "resource"
        ]
        == resources[1]
    )
    assert (
        get_max_byte_length(ingest.deidentify_bundles(spark, data_dir), "bundle_json")
        > length
    )
    assert get_max_byte_length(ingest.export_ndjson(spark, data_dir), "line") > length
    assert [row.id for row in staging.stg_patients(spark, data_dir).collect()] == ["p"]
