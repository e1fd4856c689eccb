"""Command-line interface with one command per job, for use by a scheduler. Exits with status 1 if a step errors."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clinlake.analytics import (
    linkage,
    outcomes,
    patients,
    payers,
    population,
    utilization,
)
from clinlake.conformance.definitions import (
    Definitions,
    published_definitions,
    stored_definitions,
)
from clinlake.conformance.validator import validate_conformance
from clinlake.functions.clock import utc_now
from clinlake.ingest import landing, loader, ndjson, redaction, screening, upload
from clinlake.ingest.layout import BUNDLE_PREFIX
from clinlake.ingest.results import JobResult
from clinlake.ml import cost, readmission, segments
from clinlake.models import extracts, intermediate
from clinlake.models.declarations import evaluate
from clinlake.plans import catalog
from clinlake.plans.dictionary import build_data_dictionary
from clinlake.plans.refresh import refresh_warehouse
from clinlake.plans.snapshots import snapshot_patients
from clinlake.plans.steps import Outcome, record_outcomes
from clinlake.plans.storage import reclaimable_storage
from clinlake.plans.transform import run_transform
from clinlake.plans.warehouse import Warehouse
from clinlake.quality import data_tests, integrity, loads, runs
from clinlake.session import build_session, configure_session
from clinlake.sources.inputs import list_bucket, read_exports, read_landing
from clinlake.sources.tables import COMPACT_FILE_BYTES, Table
from clinlake.streaming import dashboards, staging
from clinlake.streaming.loader import start_loading
from clinlake.streaming.streams import read_raw_stream

REPORTS = {
    report.__name__: report
    for report in (
        patients.top_patients_by_expenses,
        patients.patient_visit_history,
        patients.patient_lab_results,
        patients.latest_patient_measurements,
        utilization.encounter_volume_by_class,
        utilization.monthly_encounter_trend,
        utilization.provider_performance,
        utilization.provider_workload,
        utilization.organization_utilization,
        utilization.top_medications_by_cost,
        utilization.cost_per_encounter_type,
        payers.payer_analysis,
        payers.payer_cost_trend,
        payers.payer_member_months,
        population.disease_prevalence,
        population.patient_cohort_activity,
        population.approx_active_patients,
        population.approx_measurement_percentiles,
        outcomes.acute_readmissions,
        linkage.link_duplicate_patients,
        linkage.care_episodes,
        intermediate.claim_summary,
        intermediate.careplan_reasons,
        extracts.patient_demographics,
        extracts.observation_values,
        extracts.periods,
        extracts.code_usage,
        extracts.encounter_references,
        loads.resource_inventory,
        loads.row_count_trend,
        loads.reconcile_log,
        loads.recent_loads,
        runs.run_summary,
        runs.model_statistics,
        runs.unreadable_results,
        runs.marts_latency,
    )
}
MODEL_MODULES = {"readmission": readmission, "cost": cost, "segments": segments}

# A job returns True if it had errors. Jobs that only fail by raising an exception return None.
Job = Callable[[SparkSession, Namespace], bool | None]
Argument = tuple[str, dict[str, Any]]

_COMMANDS: dict[str, tuple[Job, Sequence[Argument]]] = {}


def _argument(name: str, description: str, **options: Any) -> Argument:
    return name, {"help": description, **options}


def _command(name: str, *arguments: Argument) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _COMMANDS[name] = job, arguments
        return job

    return register


_WAREHOUSE_ARG = _argument("warehouse", "the warehouse's root folder")
_BUCKET_ARG = _argument("bucket", "the bucket's root")
_LANDING_ARG = _argument("landing", "the landing store")
_EXPORTS_ARG = _argument("exports", "the export runs, one numbered folder each")
_TARGET_ARG = _argument("target", "where to write")
_PREFIX_ARG = _argument(
    "--prefix", "the start of the bundles' keys", default=BUNDLE_PREFIX
)
_OUTPUT_ARG = _argument(
    "--output",
    "write the rows to this new Parquet folder instead of printing the first ones",
)
_LOOKBACK_ARG = _argument(
    "--lookback-days",
    "also merge again what was loaded this long before",
    type=float,
    default=0,
)
_INVENTORY_ARG = _argument(
    "--inventory",
    "read this Parquet inventory, or 'manifest', instead of listing the files",
)
_RETENTION_HOURS_ARG = _argument(
    "--hours", "how long landing folders are kept", type=float, default=24
)
_DEFINITIONS_HELP = (
    "the folder with the three tables of definitions, or HL7's .json files"
)
_MODEL_ARG = _argument("model", "which model", choices=MODEL_MODULES)
_STAGING_MODE_ARGS = (
    _argument(
        "--full-refresh",
        "replace all staging tables",
        dest="mode",
        action="store_const",
        const="replace",
    ),
    _argument(
        "--merge-all",
        "merge into all staging tables",
        dest="mode",
        action="store_const",
        const="merge",
    ),
)
_STREAM_ARGS = (
    _argument("checkpoint", "where the stream keeps its progress"),
    _argument(
        "--every",
        "keep polling at this interval, such as '5 minutes', instead of stopping when caught up",
    ),
)
_RAW_STREAM_ARGS = (
    _argument("raw", "the raw table's folder"),
    _TARGET_ARG,
    *_STREAM_ARGS,
)


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=60)


def _load_definitions(spark: SparkSession, paths: Sequence[str]) -> Definitions:
    reader = published_definitions if paths[0].endswith(".json") else stored_definitions
    return reader(spark, *paths)


def _read_landing_files(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_landing(spark, args.landing, args.inventory)


def _has_file_errors(result: JobResult) -> bool:
    return result.totals["errors"] > 0


def _has_step_errors(steps: Iterable[Outcome]) -> bool:
    return any(step.status == "error" for step in steps)


@_command("land", _EXPORTS_ARG, _LANDING_ARG, _INVENTORY_ARG)
def _land(spark: SparkSession, args: Namespace) -> bool:
    """Organize exported files into one landing folder per patient."""
    return _has_file_errors(
        landing.land_exports(
            read_exports(spark, args.exports, args.inventory), args.landing
        )
    )


@_command("summarize", _EXPORTS_ARG, _OUTPUT_ARG, _INVENTORY_ARG)
def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Report the patient and size of each exported bundle."""
    _write_or_show(
        landing.summarize_bundles(
            read_exports(spark, args.exports, args.inventory)
        ).rows,
        args.output,
    )


@_command("expire", _LANDING_ARG, _RETENTION_HOURS_ARG, _INVENTORY_ARG)
def _expire(spark: SparkSession, args: Namespace) -> None:
    """Expire landing folders past the retention period; `reclaimable` then lists them."""
    landing.expire_folders(
        spark, args.landing, args.now, timedelta(hours=args.hours), args.inventory
    )


@_command(
    "validate",
    _LANDING_ARG,
    _TARGET_ARG,
    _argument("quarantine", "the table of rejected files"),
    _INVENTORY_ARG,
)
def _validate(spark: SparkSession, args: Namespace) -> bool:
    """Copy well-formed bundles and quarantine malformed ones."""
    return _has_file_errors(
        screening.split_by_structure(
            _read_landing_files(spark, args), args.target, args.quarantine
        )
    )


@_command(
    "conformance",
    _LANDING_ARG,
    _argument("definitions", _DEFINITIONS_HELP, nargs="+"),
    _OUTPUT_ARG,
    _INVENTORY_ARG,
)
def _conformance(spark: SparkSession, args: Namespace) -> None:
    """List FHIR conformance violations."""
    _write_or_show(
        validate_conformance(
            _read_landing_files(spark, args), _load_definitions(spark, args.definitions)
        ),
        args.output,
    )


@_command(
    "keep",
    _LANDING_ARG,
    _TARGET_ARG,
    _argument("--kind", "the kind of resource", default="Condition"),
    _INVENTORY_ARG,
)
def _keep(spark: SparkSession, args: Namespace) -> bool:
    """Copy bundles that contain the given resource type."""
    return _has_file_errors(
        screening.filter_bundles_by_resource_type(
            _read_landing_files(spark, args), args.kind, args.target
        )
    )


@_command(
    "upload",
    _LANDING_ARG,
    _BUCKET_ARG,
    _PREFIX_ARG,
    _argument(
        "--markers", "keep the upload markers here instead of in the landing folders"
    ),
    _argument(
        "--transform",
        "validate and redact, keeping rejected files in this table",
        metavar="QUARANTINE",
    ),
    _argument(
        "--metadata",
        "fields to attach when transforming",
        nargs="*",
        default=[],
        metavar="NAME=VALUE",
    ),
    _argument(
        "--definitions",
        f"when transforming, reject what breaches {_DEFINITIONS_HELP}",
        nargs="+",
    ),
    _INVENTORY_ARG,
)
def _upload(spark: SparkSession, args: Namespace) -> bool:
    """Upload pending landing folders to the bucket and mark them as uploaded."""
    metadata = dict(field.split("=", 1) for field in args.metadata)
    definitions = (
        _load_definitions(spark, args.definitions) if args.definitions else None
    )
    transform_config = (
        upload.Transform(args.transform, metadata, definitions)
        if args.transform
        else None
    )
    options = {
        "prefix": args.prefix,
        "markers": args.markers,
        "transform": transform_config,
        "now": args.now,
    }
    return _has_file_errors(
        upload.upload_folders(
            spark, args.landing, args.bucket, inventory=args.inventory, **options
        )
    )


@_command(
    "adopt",
    _WAREHOUSE_ARG,
    _argument("raw", "its raw table"),
    _argument("log", "its load log"),
)
def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from a legacy loader's Parquet tables."""
    Warehouse(spark, args.warehouse).adopt(args.raw, args.log)


@_command(
    "load",
    _BUCKET_ARG,
    _WAREHOUSE_ARG,
    _PREFIX_ARG,
    _argument("--batch-size", "log one load per this many files", type=int),
    _argument("--max-batches", "stop after this many batches", type=int),
    _INVENTORY_ARG,
)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load new files from the bucket into the raw table."""
    warehouse = Warehouse(spark, args.warehouse)
    options = {"prefix": args.prefix, "now": args.now, "inventory": args.inventory}
    if args.batch_size is None and args.max_batches is None:
        _write_or_show(
            loader.load_bucket(warehouse, args.bucket, **options)
            .groupBy("status")
            .count()
        )
    else:
        options |= {
            "batch_size": args.batch_size or loader.BATCH_SIZE,
            "max_batches": args.max_batches,
        }
        _write_or_show(loader.load_backlog(warehouse, args.bucket, **options))


@_command(
    "transform",
    _WAREHOUSE_ARG,
    _argument(
        "--select",
        "layers and tables to build",
        nargs="+",
        default=list(catalog.LAYERS),
    ),
    _argument("--upstream", "also build all that they need", action="store_true"),
    *_STAGING_MODE_ARGS,
    _LOOKBACK_ARG,
)
def _transform(spark: SparkSession, args: Namespace) -> bool:
    """Build the staging, intermediate and mart tables and run the data tests."""
    selected_tables = catalog.select_tables(args.select, args.upstream)
    options = {
        "staging_mode": args.mode or "declared",
        "lookback_days": args.lookback_days,
        "as_of": args.now.date(),
    }
    return _has_step_errors(
        run_transform(Warehouse(spark, args.warehouse), selected_tables, **options)
    )


@_command(
    "refresh",
    _BUCKET_ARG,
    _WAREHOUSE_ARG,
    _PREFIX_ARG,
    *_STAGING_MODE_ARGS,
    _LOOKBACK_ARG,
    _INVENTORY_ARG,
)
def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Load, transform and test data from the bucket through to the marts, parsing only new loads by default."""
    warehouse = Warehouse(spark, args.warehouse)
    options = {
        "now": args.now,
        "staging_mode": args.mode or "merge",
        "lookback_days": args.lookback_days,
    }
    return _has_step_errors(
        refresh_warehouse(
            warehouse, args.bucket, args.prefix, inventory=args.inventory, **options
        )
    )


@_command(
    "compact",
    _WAREHOUSE_ARG,
    _argument(
        "--file-bytes", "the bundle text per file", type=int, default=COMPACT_FILE_BYTES
    ),
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the raw table (partitioned by load date) and the logs, and print the folders that become reclaimable."""
    for folder in Warehouse(spark, args.warehouse).compact(args.file_bytes):
        print(folder)


@_command(
    "reclaimable",
    _LANDING_ARG,
    _WAREHOUSE_ARG,
    _RETENTION_HOURS_ARG,
    _INVENTORY_ARG,
    _OUTPUT_ARG,
)
def _reclaimable(spark: SparkSession, args: Namespace) -> None:
    """List expired folders, superseded tables and aborted writes that are eligible for storage cleanup."""
    warehouse = Warehouse(spark, args.warehouse)
    retention = timedelta(hours=args.hours)
    _write_or_show(
        reclaimable_storage(
            warehouse, args.landing, args.now, retention, args.inventory
        ),
        args.output,
    )


@_command("document", _WAREHOUSE_ARG, _OUTPUT_ARG)
def _document(spark: SparkSession, args: Namespace) -> None:
    """Save a data dictionary for the current tables and publish them with their comments."""
    _write_or_show(build_data_dictionary(Warehouse(spark, args.warehouse)), args.output)


@_command("publish", _WAREHOUSE_ARG)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Register the current tables in the metastore's intermediate and marts schemas."""
    Warehouse(spark, args.warehouse).publish()


@_command("snapshot", _WAREHOUSE_ARG, _LOOKBACK_ARG)
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Update the patient history snapshot from new loads."""
    warehouse = Warehouse(spark, args.warehouse)
    snapshot_patients(
        warehouse.raw.read(), warehouse.snapshot("patient_history"), args.lookback_days
    )


@_command("audit", _WAREHOUSE_ARG)
def _audit(spark: SparkSession, args: Namespace) -> bool:
    """Run the data tests, check foreign keys and claim totals, and measure null rates."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.test_results("unbalanced_claims").replace(
        evaluate(data_tests.unbalanced_claims, warehouse.read)
    )
    _write_or_show(
        integrity.check_foreign_keys(
            warehouse.read, warehouse.test_results("orphan_rows")
        )
    )
    _write_or_show(integrity.compute_null_rates(warehouse.read))
    test_results = data_tests.run_data_tests(warehouse, warehouse.read)
    record_outcomes(warehouse, test_results)
    return _has_step_errors(test_results)


@_command("status", _BUCKET_ARG, _WAREHOUSE_ARG, _INVENTORY_ARG)
def _status(spark: SparkSession, args: Namespace) -> None:
    """Show the size and age of the backlog and of each layer."""
    warehouse = Warehouse(spark, args.warehouse)
    bucket_objects = list_bucket(spark, args.bucket, BUNDLE_PREFIX, args.inventory)

    def read_table(name: str) -> DataFrame:
        return bucket_objects if name == "bucket_objects" else warehouse.read(name)

    _write_or_show(evaluate(loads.layer_freshness, read_table, now=args.now))


@_command(
    "report",
    _WAREHOUSE_ARG,
    _argument("name", "one of: %(choices)s", choices=REPORTS, metavar="name"),
    _argument("--patient-id", "narrow a patient's history to one patient"),
    _argument(
        "--year", "the year of a monthly trend, by default the present one", type=int
    ),
    _OUTPUT_ARG,
)
def _report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on the warehouse tables."""
    options = {
        "patient_id": args.patient_id,
        "year": args.year or args.now.year,
        "as_of": args.now.date(),
    }
    _write_or_show(
        evaluate(
            REPORTS[args.name],
            Warehouse(spark, args.warehouse).read,
            now=args.now,
            **options,
        ),
        args.output,
    )


@_command(
    "sql",
    _WAREHOUSE_ARG,
    _argument("query", "Spark SQL over the tables by their names"),
    _OUTPUT_ARG,
)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run an ad hoc SQL query on the warehouse tables."""
    Warehouse(spark, args.warehouse).register_views()
    _write_or_show(spark.sql(args.query), args.output)


@_command(
    "train",
    _WAREHOUSE_ARG,
    _MODEL_ARG,
    _argument("--test-days", "how many recent days to hold out", type=int, default=365),
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the warehouse tables and save it."""
    warehouse = Warehouse(spark, args.warehouse)
    today = args.now.date()
    options = {
        "store": warehouse.model(args.model),
        "as_of": today,
        "test_from": today - timedelta(args.test_days),
    }
    evaluate(MODEL_MODULES[args.model].train_and_score, warehouse.read, **options)


@_command("score", _WAREHOUSE_ARG, _MODEL_ARG, _OUTPUT_ARG)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score warehouse data with a saved model."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        evaluate(
            MODEL_MODULES[args.model].score,
            warehouse.read,
            store=warehouse.model(args.model),
        ),
        args.output,
    )


@_command("deidentify", _WAREHOUSE_ARG, _TARGET_ARG)
def _deidentify(spark: SparkSession, args: Namespace) -> None:
    """Write the raw bundles with direct patient identifiers removed."""
    redaction.deidentify(
        Warehouse(spark, args.warehouse).raw.read(), Table(spark, args.target)
    )


@_command("ndjson", _WAREHOUSE_ARG, _TARGET_ARG)
def _ndjson(spark: SparkSession, args: Namespace) -> None:
    """Export the raw bundles as NDJSON, one entry per line."""
    ndjson.export_lines(Warehouse(spark, args.warehouse).raw.read(), args.target)


@_command(
    "stream-load",
    _BUCKET_ARG,
    _WAREHOUSE_ARG,
    *_STREAM_ARGS,
    _PREFIX_ARG,
    _argument("--batch-size", "files per batch", type=int, default=loader.BATCH_SIZE),
    _INVENTORY_ARG,
)
def _stream_load(spark: SparkSession, args: Namespace) -> None:
    """Stream files from the bucket into the raw table."""
    load_args = (
        Warehouse(spark, args.warehouse),
        args.bucket,
        args.checkpoint,
        args.prefix,
        args.batch_size,
    )
    start_loading(*load_args, args.every, args.inventory).awaitTermination()


@_command(
    "stream-staging",
    _argument("table", "a staging table", choices=catalog.STAGING, metavar="table"),
    *_RAW_STREAM_ARGS,
)
def _stream_staging(spark: SparkSession, args: Namespace) -> None:
    """Upsert records from the raw bundle stream into a staging table."""
    flattener = catalog.STAGING[args.table]
    raw_stream = read_raw_stream(spark, args.raw)
    table = staging.get_versioned_table(spark, args.target, flattener)
    staging.start_upserting(
        raw_stream, flattener, table, args.checkpoint, args.every
    ).awaitTermination()


@_command("stream-costs", *_RAW_STREAM_ARGS)
def _stream_costs(spark: SparkSession, args: Namespace) -> None:
    """Update daily encounter counts and costs from the raw bundle stream."""
    daily_costs = dashboards.DailyCosts(spark, args.target)
    daily_costs.start(
        read_raw_stream(spark, args.raw), args.checkpoint, args.every
    ).awaitTermination()


@_command(
    "stream-metrics",
    *_RAW_STREAM_ARGS,
    _argument("--max-lateness", "forget files older than this, such as '7 days'"),
)
def _stream_metrics(spark: SparkSession, args: Namespace) -> None:
    """Update load metrics in five-minute windows from the raw bundle stream."""
    raw_stream = read_raw_stream(spark, args.raw)
    table = dashboards.get_metrics_table(spark, args.target)
    dashboards.start_load_metrics(
        raw_stream, table, args.checkpoint, args.every, args.max_lateness
    ).awaitTermination()


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, reusing the active Spark session if there is one."""
    parser = argparse.ArgumentParser(prog="clinlake", description=__doc__)
    parser.add_argument(
        "--now",
        type=_instant,
        default=utc_now(),
        help="act as of this ISO time, UTC unless stated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name, options in arguments:
            subparser.add_argument(arg_name, **options)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = configure_session(SparkSession.getActiveSession() or build_session())
    return 1 if args.job(spark, args) else 0
