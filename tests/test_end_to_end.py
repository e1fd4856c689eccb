"""End-to-end tests comparing a warehouse refreshed incrementally from the bucket with a full build."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clinlake.plans import catalog
from clinlake.plans.warehouse import Warehouse
from clinlake.quality import integrity, runs
from clinlake.queries import warehouse as jobs
from clinlake.queries.dataset import NOW
from clinlake.sources import inputs
from tests import samples
from tests.compare import assert_same_rows, index_by_key, run_reference_query, to_dicts


@pytest.fixture(scope="module")
def all_rows(sample, tmp_path_factory):
    """Create a dataset whose raw table also includes the bucket files pending load."""
    data_dir = tmp_path_factory.mktemp("all-rows")
    pending_files = [
        row
        for row in to_dicts(run_reference_query("bucket_files", sample))
        if row["doc"] and not row["known"]
    ]
    new_rows = [
        (row["file_key"], row["file_text"], NOW, row["last_modified"])
        for row in pending_files
    ]
    tables = [
        pq.read_table(f"{sample}/fhir_bundles.parquet"),
        samples.make_arrow_table(inputs.RAW_BUNDLES_SCHEMA, new_rows),
    ]
    pq.write_table(pa.concat_tables(tables), data_dir / "fhir_bundles.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def refreshed(spark, sample, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("refreshed"))
    return Warehouse(spark, root), jobs.bucket_to_marts(spark, sample, root).toArrow()


@pytest.mark.parametrize("name", catalog.CORE_TABLES)
def test_refreshed_table_matches_full_build(refreshed, all_rows, name):
    assert_same_rows(refreshed[0].read(name), run_reference_query(name, all_rows))


def test_reports_costs_before_and_after_refresh(refreshed, all_rows, sample):
    before, after = (
        index_by_key(run_reference_query("fct_encounters", data_dir), "encounter_id")
        for data_dir in (sample, all_rows)
    )
    report = index_by_key(refreshed[1], "encounter_id")
    assert set(report) == set(after) > set(before)
    for key, row in report.items():
        assert row["is_new"] == (key not in before)
        assert row["total_claim_cost"] == pytest.approx(after[key]["total_claim_cost"])
        assert row["previous_claim_cost"] == (
            None if row["is_new"] else pytest.approx(before[key]["total_claim_cost"])
        )


def test_failing_rows_are_stored(refreshed, all_rows):
    for data_test in to_dicts(run_reference_query("run_data_tests", all_rows)):
        name = "{test_name}_{table_name}_{column_name}".format(**data_test)
        assert refreshed[0].test_results(name).read().count() == data_test["failures"]


def test_orphan_rows_are_stored(refreshed, all_rows):
    orphans_table = refreshed[0].test_results("orphan_rows")
    report = integrity.check_foreign_keys(refreshed[0].read, orphans_table).toArrow()
    assert_same_rows(
        report, run_reference_query("referential_integrity_report", all_rows)
    )
    assert orphans_table.read().count() == sum(report["orphan_rows"].to_pylist())


def test_run_summary_reads_warehouse_run_results(refreshed):
    summary = (
        runs.run_summary(refreshed[0].read("run_results"))
        .orderBy("invocation_id")
        .collect()
    )
    layers = [("staging", 18, 18), ("intermediate", 4, 4), ("marts", 10, 10)]
    assert [(row.layer, row.total, row.successful) for row in summary] == [
        *layers,
        *layers,
        ("test", 18, 0),
        ("check", 9, 0),
    ]


def test_tables_can_be_queried_by_name(spark, refreshed):
    assert "encounter_payers" not in refreshed[0].register_views()
    assert spark.sql("SELECT * FROM fct_encounters").count() == refreshed[1].num_rows
    assert spark.sql(
        "SELECT DISTINCT payer, total_claim_cost FROM stg_encounters"
    ).collect() == [(None, 0.0)]


def test_tables_are_published_to_their_layer_schema(spark, refreshed):
    refreshed[0].publish()
    join_clause = "MARTS.FCT_ENCOUNTERS f JOIN intermediate.int_reference_map m ON m.resource_id = f.encounter_id"
    assert (
        spark.sql(
            f"SELECT 1 FROM {join_clause} WHERE resource_type = 'Encounter'"
        ).count()
        == refreshed[1].num_rows
    )
