"""Tests for exactly-once loading from an on-disk bucket. The malformed files are synthetic."""

from __future__ import annotations

import pytest

from clinlake.ingest import loader
from clinlake.plans.warehouse import Warehouse
from clinlake.sources.stores import INVENTORY_SCHEMA
from tests.compare import index_by_key, to_dicts
from tests.samples import bundle, december_timestamp, make_df, write_tree

FILES = {
    "raw/patients/p/bundle.json": bundle(None, None),
    "raw/patients/p/deep/er/no bundle.json": "[1]",
    "raw/patients/q/empty.json": "",
    "raw/patients/q/cut.json": '{"entry": [',
    "raw/patients/q/other.JSON": "{}",
    "raw/patients_old/q/a.json": "{}",
}


@pytest.fixture
def bucket(tmp_path):
    return write_tree(tmp_path / "bucket", FILES, december_timestamp(1))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def get_status_by_file(df) -> dict:
    return {
        key.rpartition("/")[2]: row["status"]
        for key, row in index_by_key(df, "file_key").items()
    }


def read_load_log(warehouse) -> list[tuple]:
    return sorted(
        map(
            tuple,
            warehouse.load_log.read().select("load_id", "files_processed").collect(),
        )
    )


def test_load_populates_raw_table_quarantine_and_load_log(warehouse, bucket):
    statuses = get_status_by_file(
        loader.load_bucket(warehouse, bucket, now=december_timestamp(2))
    )
    assert statuses == {
        "bundle.json": "loaded",
        "no bundle.json": "loaded",
        "empty.json": "rejected",
        "cut.json": "rejected",
    }
    assert index_by_key(warehouse.raw.read(), "record_count")[2] == {
        "file_key": "raw/patients/p/bundle.json",
        "bundle_data": FILES["raw/patients/p/bundle.json"],
        "loaded_at": december_timestamp(2),
        "s3_last_modified": december_timestamp(1),
        "record_count": 2,
        "patient_folder": "p",
        "load_id": 1,
    }
    assert {row.file_text for row in warehouse.quarantine.read().collect()} == {
        "",
        '{"entry": [',
    }
    (log_entry,) = to_dicts(warehouse.load_log.read())
    assert tuple(log_entry.values()) == (
        1,
        "raw/patients/q/empty.json",
        december_timestamp(2),
        4,
        december_timestamp(2),
    )


def test_rerun_loads_only_new_and_overwritten_objects(warehouse, bucket, tmp_path):
    loader.load_bucket(warehouse, bucket)
    assert set(get_status_by_file(loader.load_bucket(warehouse, bucket)).values()) == {
        "skipped"
    }
    assert read_load_log(warehouse) == [(1, 4)]

    write_tree(
        tmp_path / "bucket",
        {"raw/patients/q/cut.json": "{}", "raw/patients/a/old.json": "{}"},
        december_timestamp(-40),
    )
    statuses = get_status_by_file(loader.load_bucket(warehouse, bucket))
    assert {name for name, status in statuses.items() if status == "loaded"} == {
        "cut.json",
        "old.json",
    }
    assert read_load_log(warehouse) == [(1, 4), (2, 2)]


@pytest.mark.parametrize("stops_at", ["quarantine", "raw", "load_log"])
def test_restart_processes_each_file_exactly_once(
    spark, warehouse, bucket, monkeypatch, stops_at
):
    def raise_interrupt(_df):
        raise KeyboardInterrupt

    monkeypatch.setattr(getattr(warehouse, stops_at), "append", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        loader.load_bucket(warehouse, bucket)

    restarted = Warehouse(spark, warehouse.root)
    loader.load_bucket(restarted, bucket)
    assert len(index_by_key(loader.read_processed_files(restarted), "file_key")) == 4
    assert sum(file_count for _, file_count in read_load_log(restarted)) == 4


def test_inventory_replaces_bucket_listing(spark, warehouse, bucket, tmp_path):
    inventory_path = str(tmp_path / "inventory")
    make_df(
        spark,
        INVENTORY_SCHEMA,
        [("raw/patients/p/bundle.json", 100, december_timestamp(1))],
    ).write.parquet(inventory_path)
    assert get_status_by_file(
        loader.load_bucket(warehouse, bucket, inventory=inventory_path)
    ) == {"bundle.json": "loaded"}
    assert (
        get_status_by_file(loader.load_bucket(warehouse, bucket))["bundle.json"]
        == "skipped"
    )


def test_backlog_load_resumes_from_next_batch(warehouse, tmp_path):
    keys = [f"raw/patients/p/{n}.json" for n in range(7)]
    bucket = write_tree(tmp_path / "bucket", dict.fromkeys(keys, "{}") | {keys[4]: "{"})

    def load_batches(**options):
        return sorted(
            map(
                tuple,
                loader.load_backlog(
                    warehouse, bucket, batch_size=3, **options
                ).collect(),
            )
        )

    assert load_batches(max_batches=1) == [(1, 1, None, keys[2], 3, 0, 4)]
    assert load_batches() == [
        (1, 2, keys[2], keys[5], 3, 1, 1),
        (2, 3, keys[5], keys[6], 1, 0, 0),
    ]
    assert load_batches() == []
    assert read_load_log(warehouse) == [(1, 3), (2, 3), (3, 1)]
    assert (
        sorted(index_by_key(loader.read_processed_files(warehouse), "file_key")) == keys
    )


def test_interrupted_backlog_load_preserves_committed_batches(
    spark, warehouse, tmp_path, monkeypatch
):
    bucket = write_tree(
        tmp_path / "bucket", {f"raw/patients/p/{n}.json": "{}" for n in range(7)}
    )
    original_append = warehouse.raw.append
    allowed_appends = [True]
    monkeypatch.setattr(
        warehouse.raw,
        "append",
        lambda df: allowed_appends.pop() and original_append(df),
    )
    with pytest.raises(IndexError):
        loader.load_backlog(warehouse, bucket, batch_size=2, batches_per_commit=2)
    assert read_load_log(warehouse) == [(1, 2), (2, 2)]

    restarted = Warehouse(spark, warehouse.root)
    assert (
        loader.load_backlog(
            restarted, bucket, batch_size=2, batches_per_commit=1
        ).count()
        == 2
    )
    assert read_load_log(restarted) == [(1, 2), (2, 2), (3, 2), (4, 1)]


def test_backfills_missing_log_entry_after_compaction(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse.load_log, "append", None)
    with pytest.raises(TypeError):
        loader.load_bucket(
            warehouse, write_tree(tmp_path / "bucket", {"raw/patients/p/a.json": "{}"})
        )
    restarted = Warehouse(spark, warehouse.root)
    restarted.raw.compact()
    assert (loader.backfill_load_log(restarted), read_load_log(restarted)) == (
        1,
        [(1, 1)],
    )


def test_incremental_load_continues_after_compaction(spark, warehouse, tmp_path):
    def run_load(load_id):
        files = {
            f"raw/patients/p/{load_id}.json": "{}",
            f"raw/patients/p/cut{load_id}.json": "{",
        }
        return get_status_by_file(
            loader.load_bucket(
                warehouse,
                write_tree(tmp_path / "bucket", files, december_timestamp(load_id)),
            )
        )

    run_load(1)
    run_load(2)
    tables = warehouse.raw, warehouse.load_log, warehouse.quarantine
    original_folders = [folder for table in tables for folder in table.folders()]
    assert (
        warehouse.compact()
        == original_folders
        == [folder for table in tables for folder in table.superseded_folders()]
    )
    assert len(warehouse.load_log.folders()) == len(warehouse.quarantine.folders()) == 1
    assert warehouse.compact() == []

    assert {name for name, status in run_load(3).items() if status != "skipped"} == {
        "3.json",
        "cut3.json",
    }
    assert read_load_log(warehouse) == [(1, 2), (2, 2), (3, 2)]
    assert warehouse.quarantine.read().count() == 3
