"""Verify that streaming results match batch results regardless of batching, ordering, duplicates or restarts."""

from __future__ import annotations

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, spark_partition_id

from clinlake.ingest.loader import read_processed_files
from clinlake.models.staging.clinical import stg_imaging_studies
from clinlake.plans.warehouse import Warehouse
from clinlake.queries import streams
from clinlake.sources import inputs
from clinlake.sources.stores import MANIFEST, Store
from clinlake.sources.tables import KeyedTable
from clinlake.streaming import dashboards, loader, staging
from clinlake.streaming.streams import read_raw_stream, start
from tests import samples
from tests.compare import assert_same_rows, index_by_key, run_reference_query
from tests.samples import make_claim, december_timestamp, load, make_encounter


@pytest.fixture
def arriving(tmp_path):
    """Return a dataset path and a function that adds a Parquet file to its raw table directory."""
    raw_dir = tmp_path / "data" / "fhir_bundles.parquet"
    raw_dir.mkdir(parents=True)

    def add_file(rows):
        table = (
            samples.make_arrow_table(inputs.RAW_BUNDLES_SCHEMA, rows)
            if isinstance(rows, list)
            else rows
        )
        pq.write_table(table, tmp_path / "complete.parquet")
        (tmp_path / "complete.parquet").rename(
            raw_dir / f"{len(list(raw_dir.iterdir()))}.parquet"
        )

    return str(raw_dir.parent), add_file


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_upsert_observations,
        streams.stream_daily_encounter_costs,
        streams.stream_load_metrics,
    ],
)
def test_out_of_order_and_duplicate_input_matches_batch_result(
    spark, sample, arriving, tmp_path, query
):
    data_dir, add_file = arriving
    bundles = pq.read_table(f"{sample}/fhir_bundles.parquet")
    shuffled_indices = random.Random(7).sample(range(len(bundles)), len(bundles))
    for batch_index in range(3):
        add_file(bundles.take(shuffled_indices[batch_index::3] + shuffled_indices[:40]))
        result_df = query(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(result_df, run_reference_query(query.__name__, sample))


@pytest.mark.parametrize("merges_before_stop", [None, 1, 2, 3])
def test_correction_retracts_previous_values_from_daily_costs(
    spark, arriving, tmp_path, monkeypatch, merges_before_stop
):
    data_dir, add_file = arriving

    def run_daily_costs():
        rows = streams.stream_daily_encounter_costs(
            spark, data_dir, str(tmp_path / "out")
        ).collect()
        return {row.day.day: (row.encounters, row.total_cost) for row in rows}

    add_file(
        [
            load(
                5,
                make_encounter("moves", "p", "2026-01-01"),
                make_encounter("stays", "p", "2026-01-03"),
                make_claim("c", "p", "2026-01-03", 10),
            )
        ]
    )
    assert run_daily_costs() == {1: (1, 0), 3: (1, 10)}

    add_file(
        [
            load(
                6,
                make_encounter("moves", "p", "2026-01-02"),
                make_claim("c", "p", "2026-01-02", 7),
            ),
            load(4, make_encounter("stays", "p", "2026-01-09")),
        ]
    )
    if merges_before_stop is not None:
        original_merge = KeyedTable.merge
        allowed_merges = iter(range(merges_before_stop))
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(
                KeyedTable,
                "merge",
                lambda table, df: (next(allowed_merges), original_merge(table, df)),
            )
            run_daily_costs()
    assert run_daily_costs() == {2: (1, 7), 3: (1, 0)}


def test_staging_table_is_upserted_from_warehouse_raw_stream(spark, sample, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    bundles_df = inputs.read_parquet(
        spark, f"{sample}/fhir_bundles.parquet", inputs.RAW_BUNDLES_SCHEMA
    )
    for batch_index in range(3):
        warehouse.raw.append(
            bundles_df.filter(f"pmod(hash(file_key), 3) = {batch_index}")
        )
    table = staging.get_versioned_table(
        spark, str(tmp_path / "images"), stg_imaging_studies
    )
    stream_df = read_raw_stream(spark, warehouse.raw.location, per_batch=1)
    staging.start_upserting(
        stream_df, stg_imaging_studies, table, str(tmp_path / "progress")
    ).awaitTermination()
    assert len(table.folders()) == 3
    assert_same_rows(
        table.read().drop("file_key", "entry_no", "part_no"),
        run_reference_query("stg_imaging_studies", sample),
    )


def test_stream_reads_adopted_and_compacted_rows_but_skips_uncommitted(spark, tmp_path):
    raw_table = Warehouse(spark, str(tmp_path / "warehouse")).raw
    raw_table.adopt(
        samples.write_dataset(tmp_path / "data", fhir_bundles=[load(1, key="adopted")])
        + "/fhir_bundles.parquet"
    )
    raw_table.append(samples.raw(spark, load(1, key="appended")))
    samples.raw(spark, load(1, key="stopped")).write.parquet(
        f"{raw_table.location}/000000003-0123abcd-added"
    )

    def collect_streamed_keys(checkpoint_dir):
        keys = []
        stream_df = read_raw_stream(spark, raw_table.location).select("file_key")
        start(
            stream_df,
            lambda batch_df: keys.extend(key for (key,) in batch_df.collect()),
            checkpoint_dir,
            None,
        ).awaitTermination()
        return sorted(keys)

    assert collect_streamed_keys(str(tmp_path / "early")) == ["adopted", "appended"]
    (superseded_folder,) = raw_table.compact()
    assert collect_streamed_keys(str(tmp_path / "early")) == []
    shutil.rmtree(superseded_folder)
    assert set(collect_streamed_keys(str(tmp_path / "late"))) == {"adopted", "appended"}


def test_large_adopted_file_is_split_across_partitions(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 4096})
    loads = samples.make_arrow_table(
        inputs.RAW_BUNDLES_SCHEMA, [load(1, key=f"{n}.json") for n in range(400)]
    )
    pq.write_table(loads, tmp_path / "one.parquet", row_group_size=20)
    raw_table = Warehouse(spark, str(tmp_path / "warehouse")).raw
    partition_ids = []
    raw_table.adopt(str(tmp_path / "one.parquet"))
    stream_df = read_raw_stream(spark, raw_table.location).select(spark_partition_id())
    start(
        stream_df,
        lambda batch_df: partition_ids.extend(batch_df.collect()),
        str(tmp_path / "progress"),
        None,
    ).awaitTermination()
    assert len(partition_ids) == 400 and len(set(partition_ids)) > 1


@pytest.mark.parametrize(("max_lateness", "late"), [(None, {1: 1}), ("3 days", {})])
def test_warehouse_metrics_count_each_load_once(
    spark, tmp_path, monkeypatch, max_lateness, late
):
    raw_table = Warehouse(spark, str(tmp_path / "warehouse")).raw
    metrics_table = dashboards.get_metrics_table(spark, str(tmp_path / "metrics"))

    def run_load_metrics():
        stream_df = read_raw_stream(spark, raw_table.location)
        checkpoint_dir = str(tmp_path / "progress")
        dashboards.start_load_metrics(
            stream_df, metrics_table, checkpoint_dir, max_lateness=max_lateness
        ).awaitTermination()
        return {
            window_start.day: row["files"]
            for window_start, row in index_by_key(
                metrics_table.read(), "window_start"
            ).items()
        }

    raw_table.append(samples.raw(spark, load(10), load(20), load(20), load(21)))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(metrics_table, "merge", None)
        run_load_metrics()
    assert run_load_metrics() == {10: 1, 20: 1, 21: 1}
    raw_table.append(samples.raw(spark, load(1), load(20), load(20, key="b.json")))
    assert run_load_metrics() == {10: 1, 20: 2, 21: 1} | late


def test_daily_cost_recomputation_reads_only_affected_month_partition(
    spark, arriving, tmp_path
):
    data_dir, add_file = arriving
    days = "2025-06-01", "2026-01-03"
    add_file(
        [
            load(
                1,
                *(make_encounter(day, "p", day) for day in days),
                *(make_claim(day, "p", day, 10) for day in days),
            )
        ]
    )
    streams.stream_daily_encounter_costs(spark, data_dir, str(tmp_path / "out"))
    other_month_files = list((tmp_path / "out").rglob("month=2025-06-01/*.parquet"))
    for file in other_month_files:
        file.write_text("damaged on purpose, so that opening it would fail")

    add_file([load(2, make_claim("more", "p", days[1], 5))])
    costs = streams.stream_daily_encounter_costs(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    assert len(other_month_files) == 2 and {
        str(row.day): row.total_cost for row in costs
    } == dict(zip(days, (10, 15)))


def test_running_stream_picks_up_new_files(spark, arriving, tmp_path):
    data_dir, add_file = arriving
    costs = dashboards.DailyCosts(spark, str(tmp_path / "costs"))
    query = costs.start(
        read_raw_stream(spark, f"{data_dir}/fhir_bundles.parquet"),
        str(tmp_path / "progress"),
        "1 second",
    )
    try:
        for resource in (
            make_claim("c", "p", "2026-01-03", 10),
            make_encounter("v", "p", "2026-01-03"),
        ):
            add_file([load(1, resource)])
            query.processAllAvailable()
    finally:
        query.stop()
    assert [
        (row.encounters, row.total_cost) for row in costs.summary.read().collect()
    ] == [(1, 10)]


def test_metrics_with_watermark_drop_late_data(spark, arriving, tmp_path):
    data_dir, add_file = arriving
    metrics_table = dashboards.get_metrics_table(spark, str(tmp_path / "metrics"))
    for loads in ([load(20)], [load(21)], [load(1), load(20), load(20, key="b.json")]):
        add_file(loads)
        stream_df = read_raw_stream(spark, f"{data_dir}/fhir_bundles.parquet")
        dashboards.start_load_metrics(
            stream_df, metrics_table, str(tmp_path / "progress"), max_lateness="3 days"
        ).awaitTermination()
    assert {
        window_start.day: row["files"]
        for window_start, row in index_by_key(
            metrics_table.read(), "window_start"
        ).items()
    } == {20: 2, 21: 1}


def test_bucket_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    # These synthetic file names and malformed contents exercise file source edge cases.
    files = {f"raw/patients/p/{n}.json": '{\n"entry": []\n}' for n in range(3)} | {
        "raw/patients/Zoë O'x 100%/a+b.json": "{}",
        "raw/patients/p/cut.json": "{",
        "raw/patients/p/empty.json": "",
        "raw/patients/_unknown/a.json": "{}",
    }
    bucket = samples.write_tree(
        tmp_path / "the bucket",
        files | {"raw/patients/p/a.json.tmp": "{}", "raw/other.json": "{}"},
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def run_loader():
        loader.start_loading(
            warehouse, bucket, str(tmp_path / "progress"), files_per_batch=2
        ).awaitTermination()
        return {
            key: row["file_text"]
            for key, row in index_by_key(
                read_processed_files(warehouse), "file_key"
            ).items()
        }

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse.load_log, "append", None)
        run_loader()
    assert run_loader() == files
    load_log = warehouse.load_log.read().orderBy("load_id").collect()
    assert [row.files_processed for row in load_log] == [2, 2, 2, 1]

    backdated_files = {"raw/patients/a/old.json": "{}"}
    samples.write_tree(
        tmp_path / "the bucket", backdated_files, december_timestamp(-400)
    )
    loader.start_loading(
        warehouse, bucket, str(tmp_path / "progress")
    ).awaitTermination()
    assert set(index_by_key(read_processed_files(warehouse), "file_key")) == set(
        files | backdated_files
    )


def test_packed_bucket_is_batched_by_object_count(spark, sample, tmp_path):
    file_count = streams.stream_load_bundles(
        spark, sample, str(tmp_path), files_per_batch=10
    ).count()
    load_log = (
        Warehouse(spark, str(tmp_path)).load_log.read().orderBy("load_id").collect()
    )
    assert [row.files_processed for row in load_log] == [
        min(10, file_count - offset) for offset in range(0, file_count, 10)
    ]


def test_polling_stream_ingests_new_manifest_entries(spark, tmp_path):
    bucket = Store(spark, str(tmp_path / "bucket"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    uploads = [("raw/patients/_p/a.json", ""), ("raw/patients/_p/a.json", "{}")]
    checkpoint_dir = str(tmp_path / "progress")
    query = loader.start_loading(
        warehouse, bucket.root, checkpoint_dir, every="1 second", inventory=MANIFEST
    )
    try:
        for upload in uploads:
            bucket.write(
                samples.make_df(spark, "key string, text string", [upload]),
                col("key"),
                col("text"),
                [],
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        sorted(
            map(
                tuple,
                read_processed_files(warehouse)
                .select("file_key", "file_text")
                .collect(),
            )
        )
        == uploads
    )
