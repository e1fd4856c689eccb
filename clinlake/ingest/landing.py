"""The landing store: one folder per patient, populated from export runs and retained for one day."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    octet_length,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from clinlake.functions.clock import utc_now
from clinlake.functions.documents import is_present, items, parse_fields, text
from clinlake.ingest.layout import JSON_SUFFIX, file_key, file_kind, is_json
from clinlake.ingest.results import JobResult, report
from clinlake.models.resources import build_entry_schema
from clinlake.operators.columns import project, with_column_once
from clinlake.operators.joins import lookup_join
from clinlake.operators.latest import get_latest_records
from clinlake.sources.inputs import is_packed, list_landing
from clinlake.sources.scratch import materialize
from clinlake.sources.stores import Store

log = logging.getLogger(__name__)

# An export run normally produces a patient, a hospital and a practitioner file.
FILES_PER_RUN = 3
RETENTION = timedelta(hours=24)
UNKNOWN = "unknown"


def list_export_runs(exports: DataFrame) -> DataFrame:
    """Return one row per export run, deriving its folder from the patient file name `<given>_<family>_<id>.json`.

    If a run has several patient files, the name that sorts first is used. If it has none, the patient and folder
    columns are null.
    """
    patient_file = F.min(when(is_json() & (file_kind() == "patient"), col("file_name")))
    runs = exports.groupBy("run_id").agg(
        left(patient_file, length(patient_file) - len(JSON_SUFFIX)).alias("stem"),
        count_if(is_json()).alias("run_files"),
    )
    has_patient_name = size(split("stem", "_")) >= 3
    patient_id = when(has_patient_name, get(split("stem", "_", 3), 2)).otherwise(
        col("stem")
    )
    patient_name = when(has_patient_name, substring_index("stem", "_", 2)).when(
        isnotnull("stem"), UNKNOWN
    )
    return project(
        runs,
        run_id="run_id",
        patient_id=patient_id,
        patient_name=patient_name,
        folder=concat(patient_id, lit("_"), patient_name),
        run_files="run_files",
        complete=col("run_files") == FILES_PER_RUN,
    )


def land_exports(exports: DataFrame, landing_path: str) -> JobResult:
    """Copy each run's JSON files to its patient folder in `landing_path`, preserving content and modification time.

    When files share a destination path, the latest is kept, both within and across calls, so reruns are idempotent.
    The result rows give each file's destination. Runs without a patient file are returned in `set_aside`.
    """
    runs = list_export_runs(exports)
    routed_files = lookup_join(
        exports.filter(is_json()).drop("file_text"),
        runs.dropna(subset="folder"),
        "run_id",
        "inner",
    )
    target = Store(exports.sparkSession, landing_path)
    latest_files = target.later_than_stored(
        get_latest_records(
            routed_files, ["folder", "file_name"], ["modified_at", "run_id"]
        ),
        file_key(),
    )
    # Join the file contents last so they are shuffled at most once.
    files = exports.join(
        latest_files.select("run_id", "file_name", "folder"), ["run_id", "file_name"]
    )
    write_results = target.write(
        files, file_key(), col("file_text"), [], modified_at=col("modified_at")
    )

    totals = report(
        "landing",
        runs.agg(
            count("*").alias("runs"),
            count_if(isnull("folder")).alias("runs_without_patient"),
            count_if(~col("complete")).alias("incomplete_runs"),
        ),
        write_results.agg(
            count_if(isnull("error")).alias("landed_files"),
            count("error").alias("errors"),
        ),
    )
    if totals["runs_without_patient"]:
        log.warning(
            "%d export runs left no patient file", totals["runs_without_patient"]
        )
    if totals["incomplete_runs"]:
        log.warning(
            "%d export runs did not leave exactly %d files",
            totals["incomplete_runs"],
            FILES_PER_RUN,
        )
    rows = routed_files.select(
        "run_id", "file_name", file_kind().alias("kind"), *runs.columns[1:]
    )
    return JobResult(
        rows, runs.filter(isnull("folder")).select("run_id", "run_files"), totals
    )


def build_retention_plan(landing: DataFrame, cutoff: datetime) -> DataFrame:
    """Return one row per folder, flagged as expired if any JSON file predates `cutoff`, regardless of upload status."""
    oldest_modified_at = F.min(when(is_json(), col("modified_at")))
    is_expired = coalesce(oldest_modified_at < cutoff, lit(False))
    return landing.groupBy("folder").agg(
        count_if(is_json()).alias("json_files"),
        oldest_modified_at.alias("oldest_modified_at"),
        is_expired.alias("expired"),
        when(is_expired, count_if(is_json())).otherwise(0).alias("deleted_files"),
        when(is_expired, 0).otherwise(count("*")).alias("kept_files"),
    )


def expire_folders(
    spark: SparkSession,
    landing_path: str,
    now: datetime | None = None,
    retention: timedelta = RETENTION,
    inventory: str | None = None,
    records: str | None = None,
) -> JobResult:
    """Soft-delete entire expired folders from a landing store without reading, copying or deleting their files.

    The files are marked as expired in a single commit, after which they are hidden from all jobs and listed by
    `reclaimable_storage` for cleanup. A packed store requires a separate `records` location. The result rows
    come from `build_retention_plan`, and the expired files are returned in `set_aside`.
    """
    if records is None and is_packed(landing_path):
        raise ValueError(
            "a packed landing store needs a separate place for its records"
        )
    files = list_landing(spark, landing_path, inventory, records).select(
        "folder", "file_name", "modified_at"
    )
    plan = materialize(
        build_retention_plan(files, (now or utc_now()) - retention), "retention"
    )
    expired_files = lookup_join(
        files, plan.filter("expired").select("folder"), "folder", "left_semi"
    )
    counts = plan.agg(
        count_if("expired").alias("deleted_folders"),
        F.sum("deleted_files").alias("deleted_files"),
    )
    if not plan.filter("expired").isEmpty():
        Store(spark, landing_path, records).expired.merge(
            project(expired_files, key=file_key(), modified_at="modified_at")
        )
    # A soft delete does not touch the files, so there are no per-file errors.
    return JobResult(
        plan, expired_files, report("retention", counts.withColumn("errors", lit(0)))
    )


def summarize_bundles(exports: DataFrame) -> JobResult:
    """Summarize the demographics, entry count and size of each exported patient file.

    Unreadable files are returned in `set_aside`.
    """
    files = exports.filter(is_json() & (file_kind() == "patient"))
    bundles = with_column_once(
        files,
        "bundle",
        parse_fields("file_text", build_entry_schema(["name", "gender", "birthDate"]))[
            "body"
        ],
    )
    patients = F.filter(
        "bundle.entry.resource", lambda resource: resource["resourceType"] == "Patient"
    )
    given_names = array_join(
        transform(items("patient.name", "[0].given"), lambda name: text(name)), " ", ""
    )
    family_name = coalesce(text("patient.name", "[0].family"), lit(""))

    def default_to_unknown(value: Column) -> Column:
        return coalesce(value, lit(UNKNOWN))

    summaries = project(
        bundles.withColumn("patient", get(patients, 0)),
        run_id="run_id",
        file_name="file_name",
        patient_id=default_to_unknown(text("patient.id")),
        patient_name=default_to_unknown(
            when(
                is_present("patient.name", "[0]"),
                trim(concat_ws(" ", given_names, family_name)),
            )
        ),
        gender=default_to_unknown(text("patient.gender")),
        birth_date=default_to_unknown(text("patient.birthDate")),
        resource_count=coalesce(array_size("bundle.entry"), lit(0)).cast("bigint"),
        size_kb=octet_length("file_text") / 1024,
        readable=isnotnull("bundle"),
    )
    materialized = materialize(summaries, "summaries")
    is_readable = col("readable")
    totals = report(
        "summaries",
        materialized.agg(
            count_if(is_readable).alias("bundles"),
            count_if(~is_readable).alias("unreadable_files"),
        ),
    )
    return JobResult(
        materialized.filter(is_readable).drop(is_readable),
        materialized.filter(~is_readable).select("run_id", "file_name"),
        totals,
    )
