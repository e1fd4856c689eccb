"""Test the CLI commands end to end, from a synthetic export run to a report."""

from __future__ import annotations

import pytest

from clinlake.cli import REPORTS, main
from clinlake.models.declarations import get_input_tables
from clinlake.plans.warehouse import Warehouse
from clinlake.sources.tables import Table
from tests.samples import (
    bundle,
    make_claim,
    december_timestamp,
    read_tree,
    make_resource,
    make_encounter,
    write_tree,
)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a CLI runner that replaces `{}` with a temporary directory containing a prebuilt warehouse."""
    root = tmp_path_factory.mktemp("cli")

    def run_command(line: str, *extra_args: str) -> int:
        return main(
            [
                "--now",
                "2026-12-02",
                *(arg.replace("{}", str(root)) for arg in line.split()),
                *extra_args,
            ]
        )

    resources = (
        make_resource("Patient", "p"),
        make_encounter("v", "p", "2026-03-01"),
        make_claim("c", "p", "2026-03-01", 40, 2, insurer="Medicare"),
    )
    write_tree(
        root / "exports",
        {"1/Ann_Lee_p.json": bundle(*resources)},
        december_timestamp(1.5),
    )
    assert run_command("land {}/exports {}/landing") == 0
    assert (
        run_command(
            "upload {}/landing {}/bucket --transform {}/rejected --metadata environment=test"
        )
        == 0
    )
    assert run_command("refresh {}/bucket {}/warehouse") == 0
    run_command.root = root
    return run_command


def test_report_writes_parquet_output(spark, run):
    assert run("report {}/warehouse payer_analysis --output {}/payers") == 0
    (row,) = spark.read.parquet(str(run.root / "payers")).collect()
    assert (row.payer_name, row.ownership, row.total_billed) == (
        "Medicare",
        "Government",
        42,
    )


def test_all_report_input_tables_exist(spark, run):
    warehouse = Warehouse(spark, str(run.root / "warehouse"))
    assert all(
        warehouse.table(name).exists()
        for report in REPORTS.values()
        for name in get_input_tables(report)
    )


@pytest.mark.parametrize(
    ("arguments", "shown"),
    [
        (
            [
                "sql {}/warehouse",
                "SELECT sum(total_claim_cost) * 100 FROM fct_encounters",
            ],
            "4200.0",
        ),
        (["report {}/warehouse monthly_encounter_trend"], "March"),
        (["status {}/bucket {}/warehouse"], "BACKLOG"),
        (["summarize {}/exports"], "Ann_Lee_p.json"),
        (["load {}/bucket {}/warehouse"], "skipped"),
        (["load {}/bucket {}/second --batch-size 5"], "backlog_after"),
        (["audit {}/warehouse"], "orphan_values"),
        (["report {}/warehouse marts_latency"], "latency_seconds"),
        (["document {}/warehouse"], "table_description"),
        (["compact {}/warehouse"], "-added"),
        (
            ["reclaimable {}/landing {}/warehouse --hours 6 --inventory manifest"],
            "p_Ann_Lee",
        ),
    ],
)
def test_command_prints_expected_output(run, capsys, arguments, shown):
    assert run(*arguments) == 0
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("snapshot {}/warehouse", "warehouse/snapshots/patient_history"),
        ("deidentify {}/warehouse {}/redacted", "redacted"),
        (
            "stream-load {}/bucket {}/streamed {}/progress/load",
            "streamed/raw/fhir_bundles",
        ),
        (
            "stream-staging stg_claims {}/warehouse/raw/fhir_bundles {}/claims {}/progress/claims",
            "claims",
        ),
        (
            "stream-costs {}/warehouse/raw/fhir_bundles {}/costs {}/progress/costs",
            "costs/summary",
        ),
        (
            "stream-metrics {}/warehouse/raw/fhir_bundles {}/metrics {}/progress/metrics",
            "metrics",
        ),
        (
            "transform {}/warehouse --select dim_payer --upstream --full-refresh",
            "warehouse/marts/dim_payer",
        ),
    ],
)
def test_command_writes_table(spark, run, line, table):
    assert run(line) == 0
    assert Table(spark, str(run.root / table)).read().count() == 1


@pytest.mark.parametrize(
    ("line", "target", "files"),
    [
        ("validate {}/landing {}/accepted {}/quarantine", "accepted", 1),
        ("keep {}/landing {}/visits --kind Encounter", "visits", 1),
    ],
)
def test_command_copies_files(run, line, target, files):
    assert run(line) == 0
    assert len(read_tree(run.root / target)) == files


def test_expired_directories_are_not_uploaded(run):
    for line in (
        "land {}/exports {}/brief",
        "expire {}/brief --hours 6",
        "upload {}/brief {}/nothing",
    ):
        assert run(line) == 0
    assert read_tree(run.root / "nothing") == {}


def test_trains_model_and_writes_predictions(spark, run):
    assert run("train {}/warehouse cost --test-days 30") == 0
    assert run("score {}/warehouse cost --output {}/scores") == 0
    assert list(map(tuple, spark.read.parquet(str(run.root / "scores")).collect())) == [
        ("v", 42)
    ]


def test_failed_step_returns_nonzero_exit_code(run):
    assert run("transform {}/unbuilt --select marts") == 1
