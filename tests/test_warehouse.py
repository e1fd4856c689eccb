"""Tests for building and incrementally refreshing a persisted warehouse."""

from __future__ import annotations

import random
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5

from clinlake.plans import catalog
from clinlake.plans.dictionary import build_data_dictionary
from clinlake.plans.incremental import compute_merge_statistics, refresh_staging
from clinlake.plans.refresh import refresh_warehouse
from clinlake.plans.snapshots import snapshot_patients
from clinlake.plans.steps import count_rows
from clinlake.plans.storage import reclaimable_storage
from clinlake.plans.transform import run_transform
from clinlake.plans.warehouse import Warehouse
from clinlake.quality import integrity, runs
from clinlake.queries import staging
from clinlake.queries import warehouse as jobs
from clinlake.queries.dataset import Dataset
from clinlake.sources.tables import KeyedTable
from tests import samples
from tests.compare import assert_same_rows, index_by_key, run_reference_query
from tests.effort import collect_stage_metrics
from tests.samples import make_concept, december_timestamp, load, raw, make_resource


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def make_condition(condition_id, code):
    return make_resource("Condition", condition_id, code=make_concept(code))


def codes(df) -> dict:
    return {key: row["code"] for key, row in index_by_key(df, "id").items()}


def get_status_by_name(outcomes) -> dict:
    return {outcome.name: outcome.status for outcome in outcomes}


def test_late_arriving_data_requires_lookback_or_full_refresh(spark, warehouse):
    def refresh(*loads, **options):
        warehouse.raw.append(raw(spark, *loads))
        run_transform(warehouse, ["stg_conditions"], test=False, **options)
        return codes(warehouse.read("stg_conditions"))

    assert refresh(load(10, make_condition("a", "first"))) == {"a": "first"}
    late_loads = load(
        9, make_condition("a", "older"), make_condition("b", "late")
    ), load(1, make_condition("c", "later"))
    assert refresh(*late_loads) == {"a": "first"}
    assert refresh(lookback_days=2) == {"a": "first", "b": "late"}
    assert refresh(staging_mode="replace") == {"a": "first", "b": "late", "c": "later"}


def test_each_table_has_its_own_watermark(spark, warehouse):
    table_names = ["stg_conditions", "stg_procedures"]
    for loads in (
        [
            load(1, make_resource("Procedure", "p1")),
            load(5, make_condition("c1", None)),
        ],
        [load(3, make_resource("Procedure", "p2"), make_condition("c2", None))],
    ):
        warehouse.raw.append(raw(spark, *loads))
        run_transform(warehouse, table_names, test=False)
    assert [sorted(codes(warehouse.read(name))) for name in table_names] == [
        ["c1"],
        ["p1", "p2"],
    ]


def test_merge_statistics_shuffle_each_stored_row_once(spark, warehouse):
    table = warehouse.table("stg_conditions")
    folders_by_run = [{"filled": [], "empty": []}]
    for day in (1, 2, 3):
        ids_df = spark.range(day * 3000, day * 3000 + 4000).select(
            md5(col("id").cast("string")).alias("id")
        )
        table.merge(
            ids_df.withColumn("loaded_at", lit(december_timestamp(day))).coalesce(1)
        )
        folders_by_run.append({"filled": table.folders(), "empty": []})
    stats_df = compute_merge_statistics(spark, [*folders_by_run, folders_by_run[-1]])
    stats_by_run = index_by_key(stats_df.filter("table_name = 'filled'"), "run_no")
    assert [list(stats_by_run[run_no].values())[2:] for run_no in (1, 2, 3, 4)] == [
        [4000, 0, 4000, december_timestamp(1)],
        [3000, 1000, 7000, december_timestamp(2)],
        [3000, 1000, 10000, december_timestamp(3)],
        [0, 0, 10000, december_timestamp(3)],
    ]
    assert [row[2:] for row in stats_df.filter("table_name = 'empty'").collect()] == [
        (0, 0, 0, None)
    ] * 4

    def measure_shuffle(df):
        return sum(stage.shuffled for stage in collect_stage_metrics(spark, df.collect))

    baseline_shuffle = measure_shuffle(
        table.read_written().groupBy("id").agg(F.max("loaded_at"))
    )
    assert (
        measure_shuffle(compute_merge_statistics(spark, folders_by_run))
        < 2 * baseline_shuffle
    )


def test_refresh_splits_parsing_into_small_tasks(spark, warehouse, tmp_path, settings):
    # Random padding does not compress, so each of the three files exceeds 16 MB.
    padding = random.Random(1).randbytes(9 * 2**20).hex()
    for day in (1, 2, 3):
        loads = [load(day, make_resource("Condition", f"c{day}", note=padding))]
        samples.write_dataset(tmp_path / f"day{day}", fhir_bundles=loads)
    settings({"spark.sql.files.minPartitionNum": 1})
    bundles_df = spark.read.parquet(f"{tmp_path}/day*/fhir_bundles.parquet")
    table_names = ["stg_conditions", "stg_procedures"]
    stages = collect_stage_metrics(
        spark, lambda: refresh_staging(warehouse, bundles_df, table_names, {})
    )
    assert max(stage.tasks for stage in stages) >= 3
    assert sorted(codes(warehouse.read("stg_conditions"))) == ["c1", "c2", "c3"]


def test_refresh_merges_new_load_even_if_clock_does_not_advance(warehouse, tmp_path):
    for name, now in (
        ("first", december_timestamp(9)),
        ("same-time", december_timestamp(9)),
        ("earlier", december_timestamp(8)),
    ):
        bucket = samples.write_tree(
            tmp_path / "bucket",
            {f"raw/patients/p/{name}.json": samples.bundle(make_condition(name, "x"))},
        )
        outcomes = refresh_warehouse(
            warehouse, bucket, selection=["stg_conditions", "stg_patients"], now=now
        )
    assert set(codes(warehouse.read("stg_conditions"))) == {
        "first",
        "same-time",
        "earlier",
    }
    assert [
        name
        for name, status in get_status_by_name(outcomes).items()
        if status == "fail"
    ] == ["has_rows_stg_patients"]


def test_pending_merges_are_applied_once_for_all_downstream_models(
    spark, warehouse, monkeypatch
):
    original_overlay = KeyedTable._overlay
    overlaid_tables = []

    def spy_overlay(table, base, changes):
        overlaid_tables.append(Path(table.location).name)
        return original_overlay(table, base, changes)

    monkeypatch.setattr(KeyedTable, "_overlay", spy_overlay)
    models = ["int_medication_reasons", "int_procedure_reasons"]
    resources = [
        make_resource(resource_type, "f", reasonReference=[samples.ref("a")])
        for resource_type in ("MedicationRequest", "Procedure")
    ]
    for bundle_load in (
        load(1, make_condition("a", "old"), *resources),
        load(2, make_condition("a", "new")),
    ):
        warehouse.raw.append(raw(spark, bundle_load))
        outcomes = run_transform(
            warehouse, catalog.select_tables(models, upstream=True), test=False
        )
    assert overlaid_tables.count("stg_conditions") == 1
    assert {outcome.rows for outcome in outcomes} == {1}
    assert [warehouse.read(name).first().reasoncode for name in models] == [
        "new",
        "new",
    ]


def test_layer_failure_skips_downstream_layers(spark, warehouse, monkeypatch):
    def failing_model(stg_procedures):
        raise ValueError("broken on purpose")

    warehouse.raw.append(raw(spark, load(1, make_condition("a", "x"))))
    selection = catalog.select_tables(
        ["int_procedure_reasons", "int_medication_reasons", "dim_date"], upstream=True
    )
    with monkeypatch.context() as patch:
        patch.setitem(catalog.MODELS, "int_procedure_reasons", failing_model)
        statuses = get_status_by_name(run_transform(warehouse, selection))
    assert [statuses[name] for name in selection[-3:]] == [
        "success",
        "error",
        "skipped",
    ]
    assert set(statuses) == set(selection)
    failures = (
        runs.run_summary(warehouse.read("run_results")).filter("failed > 0").collect()
    )
    assert [row.failed_models for row in failures] == [
        "int_procedure_reasons: broken on purpose"
    ]

    assert set(get_status_by_name(run_transform(warehouse, selection)).values()) == {
        "success",
        "pass",
    }


def test_staging_query_rerun_merges_only_newer_loads(spark, tmp_path):
    output_dir = str(tmp_path / "warehouse")
    first_dataset = samples.write_dataset(
        tmp_path / "first",
        fhir_bundles=[load(2, make_condition("a", "1"), make_condition("b", "1"))],
    )
    second_dataset = samples.write_dataset(
        tmp_path / "second",
        fhir_bundles=[
            load(2, make_condition("a", "equal")),
            load(3, make_condition("b", "2")),
        ],
    )
    staging.stg_conditions(spark, first_dataset, output_dir)
    assert codes(staging.stg_conditions(spark, second_dataset, output_dir)) == {
        "a": "1",
        "b": "2",
    }


def test_merge_prior_conditions_is_idempotent(spark, tmp_path):
    def make_prior_row(condition_id):
        return (
            condition_id,
            date(2020, 1, 1),
            None,
            "p",
            None,
            "prior",
            None,
            "active",
            december_timestamp(5),
        )

    data_dir = samples.write_dataset(
        tmp_path / "data",
        prior_conditions=[
            make_prior_row("twice"),
            make_prior_row("twice"),
            make_prior_row("stays"),
            make_prior_row("stays"),
            make_prior_row(None),
        ],
        fhir_bundles=[
            load(5, make_condition("equal", "x")),
            load(6, make_condition("twice", None), make_condition("new", "x")),
        ],
    )
    first_run_df = jobs.merge_prior_conditions(spark, data_dir, str(tmp_path / "out"))
    assert sorted(
        ((row.id, row.code, row.action) for row in first_run_df.collect()), key=str
    ) == [
        ("new", "x", "inserted"),
        ("stays", "prior", "kept"),
        ("stays", "prior", "kept"),
        ("twice", None, "updated"),
        (None, "prior", "kept"),
    ]
    second_run_df = jobs.merge_prior_conditions(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(second_run_df, first_run_df.withColumn("action", lit("kept")))


def test_incremental_snapshots_match_full_snapshot(spark, sample, warehouse):
    bundles_df = Dataset(spark, sample).read("fhir_bundles")
    history = warehouse.snapshot("patients")
    loaded_at = col("loaded_at")
    snapshot_patients(bundles_df.filter(loaded_at < december_timestamp(10)), history)
    snapshot_patients(
        bundles_df.filter(
            ~loaded_at.between(december_timestamp(15), december_timestamp(20))
        ),
        history,
    )
    snapshot_patients(bundles_df, history, lookback_days=18)
    assert_same_rows(
        snapshot_patients(bundles_df, history),
        run_reference_query("snapshot_patient_history", sample),
    )


def test_claim_line_selection_is_materialized_before_pricing(spark, tiny_sample):
    claims_df = Dataset(spark, tiny_sample).tables(["int_claims_enriched"])[
        "int_claims_enriched"
    ]
    assert "part_no" not in claims_df._jdf.queryExecution().optimizedPlan().toString()


def test_key_check_extracts_only_keys_and_materializes_fact_tables(spark, tiny_sample):
    dataset = Dataset(spark, tiny_sample)
    full_tables = dataset.tables(integrity.PRIMARY_KEYS)
    key_tables = integrity.materialize_fact_keys(
        dataset.tables(integrity.PRIMARY_KEYS, sources=integrity.KEY_SOURCES)
    )
    assert key_tables["dim_patients"].dropna(subset="gender").isEmpty()
    for name in {foreign_key.table for foreign_key in integrity.FOREIGN_KEYS}:
        assert (
            key_tables[name]._jdf.queryExecution().optimizedPlan().children().isEmpty()
        )
        assert_same_rows(
            key_tables[name], full_tables[name].select(*key_tables[name].columns)
        )


def test_scratch_file_count_depends_on_data_size_and_facts_are_clustered_by_patient(
    spark, sample, warehouse, settings
):
    bundles_df = Dataset(spark, sample).read("fhir_bundles").repartition(8)
    assert (
        len(
            catalog.derive_tables(bundles_df, ["stg_devices", "stg_supplies"])[
                "stg_devices"
            ].inputFiles()
        )
        == 2
    )

    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    warehouse.raw.append(bundles_df)
    run_transform(warehouse, ["stg_observations", "fct_observations"], test=False)
    grouped_by_file = warehouse.read("fct_observations").groupBy("_metadata.file_path")
    id_ranges = sorted(
        row[1:]
        for row in grouped_by_file.agg(
            F.min("patient_id"), F.max("patient_id")
        ).collect()
    )
    assert len(id_ranges) > 4 and all(
        previous[1] <= current[0] for previous, current in zip(id_ranges, id_ranges[1:])
    )


def test_parsed_resources_are_partitioned_by_type_without_sorting(spark):
    bundles_df = raw(
        spark, load(1, make_condition("a", "x"), make_resource("Procedure", "p"))
    )
    stages = collect_stage_metrics(
        spark,
        lambda: catalog.derive_tables(bundles_df, ["stg_conditions", "stg_procedures"]),
    )
    assert [stage.memory for stage in stages if stage.written] == [0]


def test_compaction_rewrites_only_partitions_with_new_rows(spark, warehouse):
    def get_partition_paths():
        return {
            folder.rpartition("=")[2]: Path(folder)
            for folder in warehouse.raw.folders()
        }

    loads = [
        load(1.1),
        load(1.1),
        load(1.99),
        ("null", None, december_timestamp(2)),
        *[load(3, key="hot")] * 40,
    ]
    for batch in (loads[:1], loads[1:3], loads[3:]):
        warehouse.raw.append(raw(spark, *batch))
    uncompacted_folders = warehouse.raw.folders()
    assert (
        warehouse.raw.compact(file_bytes=1000)
        == warehouse.raw.superseded_folders()
        == uncompacted_folders
    )
    paths_before = get_partition_paths()
    assert [
        len(list(folder.glob("*.parquet"))) for folder in paths_before.values()
    ] == [1, 1, 3]
    assert warehouse.raw.compact() == [] and get_partition_paths() == paths_before

    warehouse.raw.append(raw(spark, load(2.5)))
    assert str(paths_before["2026-12-02"]) in warehouse.raw.compact()
    assert [
        day for day in paths_before if get_partition_paths()[day] != paths_before[day]
    ] == ["2026-12-02"]
    assert_same_rows(
        warehouse.raw.read().drop("load_id"), raw(spark, *loads, load(2.5))
    )
    recent_df = warehouse.raw.read_after(december_timestamp(2.2))
    assert recent_df.count() == 41 and not any(
        "2026-12-01" in file for file in recent_df.inputFiles()
    )


def test_compaction_does_not_buffer_partitions_in_memory(spark, warehouse):
    loads = [
        load(1 + i / 10, make_condition("a", "x" * 10_000), key=f"{i}.json")
        for i in range(20)
    ]
    warehouse.raw.append(raw(spark, *loads))
    assert [
        stage.memory
        for stage in collect_stage_metrics(spark, warehouse.raw.compact)
        if stage.written
    ] == [0]
    assert_same_rows(warehouse.raw.read().drop("load_id"), raw(spark, *loads))
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("stops", [False, True])
def test_compaction_preserves_concurrent_appends(spark, warehouse, monkeypatch, stops):
    warehouse.raw.append(raw(spark, load(1)))
    write_commit = warehouse.raw._commits.write_text

    def append_before_commit(name, text):
        Warehouse(spark, warehouse.root).raw.append(raw(spark, load(1.5)))
        if not stops:
            write_commit(name, text)

    monkeypatch.setattr(warehouse.raw._commits, "write_text", append_before_commit)
    warehouse.raw.compact()
    assert_same_rows(
        warehouse.raw.read().drop("load_id"), raw(spark, load(1), load(1.5))
    )


@pytest.fixture(scope="module")
def rebuilt(spark, tiny_sample, tmp_path_factory):
    """Build a warehouse twice and return it with its reclaimable storage entries."""
    root = str(tmp_path_factory.mktemp("rebuilt"))
    return (
        Warehouse(spark, root),
        jobs.list_reclaimable_storage(spark, tiny_sample, root).collect(),
    )


def test_data_dictionary_matches_stored_tables(spark, tiny_sample, rebuilt):
    warehouse, _ = rebuilt
    entries = build_data_dictionary(warehouse).collect()
    row_counts = {
        row["table_name"]: row["row_count"]
        for row in run_reference_query("transform_warehouse", tiny_sample).to_pylist()
    }
    assert {(row.table_name, row.row_count) for row in entries} == set(
        row_counts.items()
    )
    assert {row.table_name for row in entries if row.is_key} == set(row_counts)
    assert all(
        row.table_description and (row.column_description or row.layer != "marts")
        for row in entries
    )
    assert sum(row.tested_unique + row.tested_not_null for row in entries) == 14

    comments = {
        row.column_name: row.column_description
        for row in entries
        if row.table_name == "dim_patients"
    }
    assert {
        column.name: column.description
        for column in spark.catalog.listColumns("marts.dim_patients")
    } == comments
    assert spark.catalog.getTable("marts.dim_patients").description.startswith(
        "One row per patient"
    )


def test_deleting_reclaimable_storage_preserves_row_counts(spark, tiny_sample, rebuilt):
    warehouse, initial_reclaimable = rebuilt
    expiration_plan = index_by_key(
        run_reference_query("expire_landing_folders", tiny_sample), "folder"
    )
    assert {row.name for row in initial_reclaimable if row.reason == "expired"} == {
        name for name in expiration_plan if expiration_plan[name]["expired"]
    }
    superseded = {
        row.name: row for row in initial_reclaimable if row.reason == "superseded"
    }
    early_bundles_df = (
        Dataset(spark, tiny_sample)
        .read("fhir_bundles")
        .filter(col("loaded_at") < december_timestamp(12))
    )
    assert (
        set(superseded) == set(catalog.CORE_TABLES)
        and superseded["dim_date"].size_bytes > 0
    )
    assert (
        superseded["fct_encounters"].item_count
        == catalog.derive_tables(early_bundles_df, ["stg_encounters"])[
            "stg_encounters"
        ].count()
    )

    abandoned_dir, in_progress_dir = (
        Path(warehouse.raw.location, f"00000000{version}-0123abcd-added")
        for version in (8, 9)
    )
    samples.write_tree(
        abandoned_dir, {"_temporary/part": "half"}, december_timestamp(-900)
    )
    samples.write_tree(in_progress_dir, {"_temporary/part": "half"})
    row_counts = count_rows(
        {name: warehouse.read(name) for name in catalog.CORE_TABLES}
    )
    all_reclaimable = reclaimable_storage(
        warehouse, f"{warehouse.root}-landing"
    ).collect()
    assert [row[2:] for row in all_reclaimable if row.reason == "abandoned"] == [
        (1, 4, str(abandoned_dir))
    ]
    for row in all_reclaimable:
        shutil.rmtree(row.location)
    assert (
        count_rows({name: warehouse.read(name) for name in catalog.CORE_TABLES})
        == row_counts
    )
    assert [
        row.name
        for row in reclaimable_storage(warehouse, f"{warehouse.root}-landing").collect()
    ] == ["reclaimable_storage"]
