"""Tests for landing, retention, screening and upload on disk. Patients and malformed files are synthetic."""

from __future__ import annotations

import json
from datetime import timedelta

import pytest
from pyarrow import fs

from clinlake.conformance.definitions import stored_definitions
from clinlake.ingest import landing, screening, upload
from clinlake.queries import ingest
from clinlake.sources import files as file_access
from clinlake.sources import inputs, stores
from clinlake.sources.tables import KeyedTable
from tests.compare import index_by_key, to_dicts
from tests.samples import (
    bundle,
    december_timestamp,
    make_df,
    read_tree,
    make_resource,
    write_dataset,
    write_tree,
)

PATIENT = make_resource(
    "Patient",
    "p",
    identifier=[{"value": "1"}, {"value": "2"}],
    name=[{"given": ["A", "B"], "family": "C"}],
)


def read_quarantined_files(spark, path) -> dict:
    quarantine_df = KeyedTable(spark, str(path), key=["folder", "file_name"]).read()
    return {
        name: (row["verdict"], row["file_text"])
        for name, row in index_by_key(quarantine_df, "file_name").items()
    }


def test_exports_land_in_patient_folders(spark, tmp_path, caplog):
    exports_dir = tmp_path / "exports"
    landing_path = tmp_path / "landing"
    write_tree(
        exports_dir,
        {
            "1/Ann_Lee_p_1.json": "later",
            "1/hospitalInformation1.json": "h",
            "1/run.log": "",
        },
        december_timestamp(5),
    )
    write_tree(
        exports_dir,
        {
            "2/Ann_Lee_p_1.json": "earlier",
            "3/hospitalInformation3.json": "",
            "4/x_y.json": "{",
        },
        december_timestamp(4),
    )

    result = landing.land_exports(
        inputs.read_exports(spark, str(exports_dir)), str(landing_path)
    )
    assert read_tree(landing_path) == {
        "p_1_Ann_Lee/Ann_Lee_p_1.json": "later",
        "p_1_Ann_Lee/hospitalInformation1.json": "h",
        "x_y_unknown/x_y.json": "{",
    }
    landed_file = landing_path / "p_1_Ann_Lee/Ann_Lee_p_1.json"
    assert landed_file.stat().st_mtime == december_timestamp(5).timestamp()
    assert [row.run_id for row in result.set_aside.collect()] == [3]
    assert "4 export runs did not leave exactly 3 files" in caplog.text

    inode = landed_file.stat().st_ino
    for run_filter in ("true", "run_id = 2"):
        landing.land_exports(
            inputs.read_exports(spark, str(exports_dir)).filter(run_filter),
            str(landing_path),
        )
    assert (landed_file.read_text(), landed_file.stat().st_ino) == ("later", inode)


def list_landing_paths(spark, landing_path, **options) -> set[str]:
    return {
        f"{row.folder}/{row.file_name}"
        for row in inputs.list_landing(spark, landing_path, **options).collect()
    }


def test_retention_removes_expired_folders(spark, tmp_path):
    files = [
        ("old", "a.json", december_timestamp(1) - timedelta(microseconds=1), "1"),
        ("old", "b.json", december_timestamp(2), "2"),
        ("old", ".uploaded", december_timestamp(2), ""),
        ("edge", "a.json", december_timestamp(1), "3"),
        ("edge", ".uploaded", december_timestamp(0), ""),
        ("notes", "a.JSON", december_timestamp(0), "4"),
        ("..", "a.json", december_timestamp(2), "5"),
    ]
    landing_path = (
        write_dataset(tmp_path / "data", landing_files=files) + "/landing_files.parquet"
    )
    records_dir = str(tmp_path / "records")
    for folder_count, json_file_count in ((1, 2), (0, 0)):
        result = landing.expire_folders(
            spark,
            landing_path,
            december_timestamp(3),
            timedelta(2),
            records=records_dir,
        )
        assert result.totals == {
            "deleted_folders": folder_count,
            "deleted_files": json_file_count,
            "errors": 0,
        }
    assert list_landing_paths(spark, landing_path, records=records_dir) == {
        "edge/a.json",
        "edge/.uploaded",
        "notes/a.JSON",
        "../a.json",
    }
    assert read_tree(tmp_path / "records") == {}


@pytest.mark.parametrize("inventory", [None, stores.MANIFEST])
def test_uses_source_timestamps_when_filesystem_cannot_preserve_mtime(
    spark, tmp_path, monkeypatch, inventory
):
    def open_subtree_root(uri):
        return fs.SubTreeFileSystem("/", fs.LocalFileSystem()), uri.removeprefix(
            "file:"
        ).strip("/")

    def land_export(run_id, day, text):
        landing.land_exports(
            make_df(
                spark,
                inputs.EXPORT_FILES_SCHEMA,
                [(run_id, "A_B_p.json", december_timestamp(day), text)],
            ),
            landing_path,
        )

    monkeypatch.setattr(file_access, "open_root", open_subtree_root)
    landing_path = str(tmp_path)
    landed_file = tmp_path / "p_A_B/A_B_p.json"
    for run_id, (day, text) in enumerate([(2, "first"), (3, "later"), (1, "earlier")]):
        land_export(run_id, day, text)
    assert (
        landed_file.read_text() == "later"
        and landed_file.stat().st_mtime != december_timestamp(3).timestamp()
    )

    for day, expected_paths in ((3.6, {"p_A_B/A_B_p.json"}), (4.2, set())):
        landing.expire_folders(
            spark, landing_path, december_timestamp(day), inventory=inventory
        )
        assert (
            list_landing_paths(spark, landing_path, inventory=inventory)
            == expected_paths
        )
    assert landed_file.read_text() == "later"
    land_export(9, 5, "anew")
    assert list_landing_paths(spark, landing_path, inventory=inventory) == {
        "p_A_B/A_B_p.json"
    }


def test_exports_to_raw_avoids_directory_listing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "list_files", None)
    data_dir = write_dataset(
        tmp_path / "data", export_files=[(1, "A_B_p.json", december_timestamp(1), "{}")]
    )
    assert [
        row.status
        for row in ingest.exports_to_raw(
            spark, data_dir, str(tmp_path / "out")
        ).collect()
    ] == ["loaded"]


@pytest.mark.parametrize(
    "query",
    [
        ingest.land_export_files,
        ingest.validate_bundles,
        ingest.keep_bundles_with_conditions,
        ingest.upload_new_folders,
        ingest.upload_with_transforms,
    ],
)
def test_write_failure_raises_after_other_files_are_written(spark, tmp_path, query):
    text = bundle(make_resource("Condition", "c"))
    file_names = ("A_B_fine.json", f"A_B_{'x' * 300}.json")
    data_dir = write_dataset(
        tmp_path / "data",
        export_files=[
            (run_id, name, december_timestamp(1), text)
            for run_id, name in enumerate(file_names)
        ],
        landing_files=[("f", name, december_timestamp(1), text) for name in file_names],
    )
    with pytest.raises(OSError, match="1 files could not be written"):
        query(spark, data_dir, str(tmp_path / "out"))
    assert len(list((tmp_path / "out").rglob(file_names[0]))) == 1


def test_bundle_summary_reports_unparseable_files_separately(spark):
    files = [
        (1, "a.json", december_timestamp(1), bundle(None, PATIENT)),
        (1, "b.json", december_timestamp(1), "{}"),
        (2, "c.json", december_timestamp(1), "["),
    ]
    result = landing.summarize_bundles(
        make_df(spark, inputs.EXPORT_FILES_SCHEMA, files)
    )
    summaries = {
        name: (row["patient_name"], row["resource_count"])
        for name, row in index_by_key(result.rows, "file_name").items()
    }
    assert summaries == {"a.json": ("A B C", 2), "b.json": ("unknown", 0)}
    assert to_dicts(result.set_aside) == [{"run_id": 2, "file_name": "c.json"}]


def test_validation_splits_accepted_and_quarantined_files(spark, tmp_path):
    rejected = {
        "not_json": bundle(PATIENT) + "x",
        "not_bundle": "[]",
        "no_entry_array": '{"resourceType": "Bundle", "entry": {}}',
        "bad_entry": bundle(PATIENT, make_resource("Patient", 7), None),
    }
    accepted = {"f/ok.json": bundle(PATIENT, PATIENT), "f/empty.json": bundle()}
    landing_path = write_tree(
        tmp_path / "landing",
        accepted | {f"f/{verdict}.json": text for verdict, text in rejected.items()},
    )

    for _ in range(2):
        files_df = inputs.read_landing(spark, landing_path)
        result = screening.split_by_structure(
            files_df, str(tmp_path / "accepted"), str(tmp_path / "quarantine")
        )
    assert read_tree(tmp_path / "accepted") == accepted
    assert read_quarantined_files(spark, tmp_path / "quarantine") == {
        f"{name}.json": (name, text) for name, text in rejected.items()
    }
    invalid_row = index_by_key(result.rows, "file_name")["bad_entry.json"]
    assert (
        invalid_row["entry_count"],
        invalid_row["bad_entries"],
        invalid_row["first_bad_position"],
    ) == (3, 2, 1)


def test_filters_bundles_by_resource_type(spark, tmp_path):
    files = {
        "f/a.json": bundle(make_resource("Device", None)),
        "f/b.json": bundle(make_resource("Patient", "Device")),
        "f/c.json": "",
    }
    files_df = inputs.read_landing(spark, write_tree(tmp_path / "landing", files))
    result = screening.filter_bundles_by_resource_type(
        files_df, "Device", str(tmp_path / "kept")
    )
    assert read_tree(tmp_path / "kept") == {"f/a.json": files["f/a.json"]}
    assert result.totals == {"kept_files": 1, "skipped_files": 2, "errors": 0}


def test_folder_marker_is_written_only_after_all_files_upload(spark, tmp_path):
    files = {
        "new/a.json": "",
        "new/notes.txt": "n",
        "stuck/a.json": "1",
        "stuck/b.json": "2",
        "done/a.json": "3",
    }
    landing_path = write_tree(tmp_path / "landing", files | {"done/.uploaded": ""})
    bucket = tmp_path / "bucket"
    write_tree(bucket, {"raw/patients/new/a.json": "to be replaced"})
    conflicting_dir = bucket / "raw/patients/stuck/b.json"
    conflicting_dir.mkdir(parents=True)

    first_result = upload.upload_folders(
        spark, landing_path, str(bucket), now=december_timestamp(2)
    )
    assert first_result.totals == {
        "uploaded_folders": 1,
        "uploaded_files": 2,
        "errors": 1,
    }
    assert {(row.folder, row.folder_files) for row in first_result.rows.collect()} == {
        ("new", 1),
        ("stuck", 1),
    }
    assert not (tmp_path / "landing/stuck/.uploaded").exists()
    marker = json.loads((tmp_path / "landing/new/.uploaded").read_text())
    assert marker == {
        "uploaded_at": "2026-12-02T00:00:00+00:00",
        "s3_bucket": str(bucket),
    }

    conflicting_dir.rmdir()
    assert upload.upload_folders(spark, landing_path, str(bucket)).totals == {
        "uploaded_folders": 1,
        "uploaded_files": 2,
        "errors": 0,
    }
    assert read_tree(bucket / "raw/patients") == {
        "new/a.json": "",
        "stuck/a.json": "1",
        "stuck/b.json": "2",
    }
    assert upload.upload_folders(spark, landing_path, str(bucket)).rows.count() == 0


def test_transform_redacts_adds_metadata_and_quarantines_invalid_json(spark, tmp_path):
    clinic = make_resource("Organization", "o", identifier=[{"value": "stays"}])
    landing_path = write_tree(
        tmp_path / "landing",
        {"f/good.json": bundle(PATIENT, clinic), "g/bad.json": "{"},
    )
    options = {
        "markers": str(tmp_path / "markers"),
        "transform": upload.Transform(
            str(tmp_path / "quarantine"), {"environment": "test"}
        ),
        "now": december_timestamp(2),
    }
    result = upload.upload_folders(
        spark, landing_path, str(tmp_path / "bucket"), **options
    )

    assert (
        index_by_key(result.rows, "file_name")["good.json"]["identifiers_removed"] == 2
    )
    ((key, text),) = read_tree(tmp_path / "bucket").items()
    redacted = {name: value for name, value in PATIENT.items() if name != "identifier"}
    metadata = {
        "processed_at": "2026-12-02T00:00:00",
        "source": "export",
        "version": "1.0",
        "environment": "test",
    }
    assert (key, json.loads(text)) == (
        "raw/patients/f/good.json",
        json.loads(bundle(redacted, clinic)) | {"metadata": metadata},
    )
    assert read_quarantined_files(spark, tmp_path / "quarantine") == {
        "bad.json": ("not_json", "{")
    }
    assert set(read_tree(tmp_path / "markers")) == {"f/.uploaded", "g/.uploaded"}
    assert (
        upload.upload_folders(
            spark, landing_path, str(tmp_path / "bucket"), **options
        ).rows.count()
        == 0
    )


def test_transform_can_quarantine_nonconformant_bundles(spark, tiny_sample, tmp_path):
    files = {
        "f/good.json": bundle(PATIENT),
        "f/bad.json": bundle(PATIENT | {"active": "banana"}),
    }
    transform = upload.Transform(
        str(tmp_path / "quarantine"), definitions=stored_definitions(spark, tiny_sample)
    )
    upload.upload_folders(
        spark,
        write_tree(tmp_path / "landing", files),
        str(tmp_path / "bucket"),
        transform=transform,
    )
    assert set(read_tree(tmp_path / "bucket")) == {"raw/patients/f/good.json"}
    assert read_quarantined_files(spark, tmp_path / "quarantine") == {
        "bad.json": ("nonconformant", files["f/bad.json"])
    }
