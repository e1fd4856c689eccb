"""Tests for table storage, file I/O and scratch space."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clinlake.sources import scratch
from clinlake.sources.files import list_files, with_file_text, write_files
from clinlake.sources.tables import KeyedTable, Table
from tests.compare import index_by_key
from tests.samples import december_timestamp, make_df, read_tree, write_tree

ROW_SCHEMA = "id string, value int"


def read_sorted_rows(table: Table) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()), key=str)


def test_table_append_and_replace(spark, tmp_path):
    table = Table(spark, str(tmp_path), ROW_SCHEMA)
    assert not table.exists() and read_sorted_rows(table) == []
    table.append(make_df(spark, ROW_SCHEMA, [("a", 1)]))
    table.append(make_df(spark, ROW_SCHEMA, [("a", 2)]))
    snapshot_df = table.read()
    table.replace(make_df(spark, ROW_SCHEMA, [("b", 3)]))
    assert read_sorted_rows(table) == [("b", 3)]
    assert snapshot_df.count() == 2
    assert len(table.superseded_folders()) == 2


def test_reading_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path))
    table.replace(make_df(spark, ROW_SCHEMA, [("a", 1)]))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS id", "int(if(id = 7, raise_error('stopped'), id)) AS value"
    )
    for write in (table.replace, table.merge):
        with pytest.raises(Exception, match="stopped"):
            write(failing_df)
    assert read_sorted_rows(KeyedTable(spark, str(tmp_path))) == [("a", 1)]


def test_adopted_table_does_not_modify_source_files(spark, tmp_path):
    source_dir = tmp_path / "the origin"
    make_df(spark, ROW_SCHEMA, [("a", 1)]).write.parquet(str(source_dir))
    source_files = sorted(source_dir.iterdir())
    Table(spark, str(tmp_path / "copy")).adopt(str(source_dir))

    reopened = Table(spark, str(tmp_path / "copy"))
    reopened.append(make_df(spark, ROW_SCHEMA, [("b", 2)]))
    assert read_sorted_rows(reopened) == [("a", 1), ("b", 2)]
    reopened.replace(make_df(spark, ROW_SCHEMA, []))
    assert sorted(source_dir.iterdir()) == source_files
    assert not any(
        "origin" in Path(folder).name for folder in reopened.superseded_folders()
    )


@pytest.mark.parametrize("fold_after", [0, 2, 16])
def test_merge_keeps_last_write_per_key(spark, tmp_path, fold_after):
    table = KeyedTable(spark, str(tmp_path), fold_after=fold_after)
    table.replace(
        make_df(spark, ROW_SCHEMA, [("a", 1), ("a", 1), (None, 0), ("z", 9), ("z", 9)])
    )
    for updates in ([("a", 5), ("b", 5)], [("b", None)], [], [("c", 1), ("a", 2)]):
        table.merge(make_df(spark, ROW_SCHEMA, updates))
    assert read_sorted_rows(table) == [
        ("a", 2),
        ("b", None),
        ("c", 1),
        ("z", 9),
        ("z", 9),
        (None, 0),
    ]
    assert len(table.folders()) <= fold_after + 1


def test_small_merges_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), fold_after=2)
    table.replace(spark.range(50_000).selectExpr("string(id) AS id", "0 AS value"))
    (base_folder,) = table.folders()
    for value in range(1, 7):
        table.merge(make_df(spark, ROW_SCHEMA, [("7", value), (f"new {value}", 1)]))
        assert table.folders()[0] == base_folder and len(table.folders()) <= 3
    assert tuple(table.read().agg(count("*"), F.sum("value")).first()) == (50_006, 12)


@pytest.mark.parametrize("fold_after", [0, 16])
def test_merge_ignores_older_versions(spark, tmp_path, fold_after):
    table = KeyedTable(spark, str(tmp_path), version=["value"], fold_after=fold_after)
    for updates in ([("a", 5), ("b", 1)], [("a", 4), ("b", 3)], [("b", 2)]):
        table.merge(make_df(spark, ROW_SCHEMA, updates))
    assert read_sorted_rows(table) == [("a", 5), ("b", 3)]


def test_merge_evolves_table_schema(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path))
    table.merge(make_df(spark, "id string, retired int, value int", [("a", 0, 1)]))
    table.merge(make_df(spark, "id string, value int, added string", [("b", 2, "new")]))
    (folder,) = table.folders()
    assert spark.read.parquet(folder).columns == ["id", "value", "added"]
    assert read_sorted_rows(table) == [("a", 1, None), ("b", 2, "new")]


def test_directory_tree_is_copied_byte_for_byte(spark, tmp_path):
    files = {
        "top.json": b"{}",
        "a/.uploaded": b"",
        "_b/deep/er/empty.json": b"",
        "Zoë O'x 100%/line:breaks.json.gz": "ä\r\n\n".encode(),
        "a/latin.json": b"\xe4\xff",
    }
    files_df = with_file_text(
        list_files(spark, write_tree(tmp_path / "in put", files, december_timestamp(3)))
    )
    results_df = write_files(
        files_df,
        str(tmp_path / "out"),
        col("key"),
        col("file_text"),
        ["key"],
        col("modified_at"),
    )
    assert {row.key: row.error for row in results_df.collect()} == dict.fromkeys(files)
    for key, content in files.items():
        assert (tmp_path / "out" / key).read_bytes() == content
        assert (tmp_path / "out" / key).stat().st_mtime == december_timestamp(
            3
        ).timestamp()


def test_filtered_out_files_are_not_opened(spark, tmp_path):
    files_df = list_files(
        spark,
        write_tree(
            tmp_path, {"p/new.json": "1", "p/done.json": "2", "q/other.json": "3"}
        ),
        "p",
    )
    (tmp_path / "p/done.json").unlink()
    pending_df = files_df.join(
        make_df(spark, "key string", [("p/done.json",)]), "key", "left_anti"
    )
    assert [
        (row.key, row.file_text) for row in with_file_text(pending_df).collect()
    ] == [("p/new.json", "1")]


def test_list_files_returns_no_rows_for_missing_directory(spark, tmp_path):
    assert list_files(spark, str(tmp_path / "nothing")).count() == 0


def test_invalid_keys_are_reported_without_blocking_other_writes(spark, tmp_path):
    keys = ["../outside", "/absolute", "a//b", "x" * 300, "fine/file"]
    keys_df = make_df(spark, "key string", [(key,) for key in keys])
    results = index_by_key(
        write_files(keys_df, str(tmp_path / "root"), col("key"), lit("text"), ["key"]),
        "key",
    )
    assert [key for key in keys if results[key]["error"] is None] == ["fine/file"]
    assert read_tree(tmp_path) == {"root/fine/file": "text"}


def test_materialize_writes_to_shared_folder(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert scratch.get_shared_folder(spark).removeprefix("file:") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_null_content_reports_error_and_writes_no_file(spark, tmp_path):
    results_df = write_files(
        spark.range(1), str(tmp_path), lit("a.json"), lit(None).cast("string"), []
    )
    assert "no content" in results_df.first().error and read_tree(tmp_path) == {}


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = scratch.scratch_folder(spark, "test")
    with scratch.scratch_scope():
        scoped_folder = scratch.scratch_folder(spark, "test")
    assert [
        Path(folder.removeprefix("file:")).exists()
        for folder in (unscoped_folder, scoped_folder)
    ] == [True, False]
