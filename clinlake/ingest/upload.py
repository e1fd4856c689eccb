"""Upload new landing folders to the bucket."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    md5,
    octet_length,
    when,
)

from clinlake.conformance.definitions import Definitions
from clinlake.conformance.validator import validate_conformance
from clinlake.functions.clock import utc_now
from clinlake.ingest.layout import BUNDLE_PREFIX, UPLOAD_MARKER, file_key, is_json
from clinlake.ingest.redaction import count_patient_items, rewrite_patients
from clinlake.ingest.results import JobResult, report
from clinlake.ingest.screening import (
    quarantine_rejected,
    reject_where,
    rejected_text,
    with_validation_result,
)
from clinlake.operators.joins import lookup_join, union_all
from clinlake.sources.files import with_file_text
from clinlake.sources.hadoop import HadoopFolder
from clinlake.sources.inputs import is_packed, list_landing
from clinlake.sources.stores import MANIFEST, Store

DEFAULT_METADATA = {"source": "export", "version": "1.0"}


@dataclass(frozen=True)
class Transform:
    """Settings for validating bundles, removing patient identifiers and attaching `metadata` during upload.

    Invalid files are written to the table at `quarantine`. `metadata`, such as an environment or run ID, is merged
    with the processing timestamp and `DEFAULT_METADATA`. If `definitions` is set, bundles with any conformance finding
    are rejected as `nonconformant`. Bundles over the 128 MiB rewrite limit are rejected as `too_large`.
    """

    quarantine: str
    metadata: Mapping[str, str] = field(default_factory=dict)
    definitions: Definitions | None = None


def pending_files(
    landing: DataFrame, external_markers: DataFrame | None = None
) -> DataFrame:
    """Return the JSON files in folders that have no upload marker, regardless of age."""
    listings = (
        landing if external_markers is None else union_all([landing, external_markers])
    )
    uploaded_folders = listings.filter(col("file_name") == UPLOAD_MARKER).select(
        "folder"
    )
    return lookup_join(
        landing.filter(is_json()), uploaded_folders, "folder", "left_anti"
    )


def upload_folders(
    spark: SparkSession,
    landing_path: str,
    bucket: str,
    *,
    prefix: str = BUNDLE_PREFIX,
    markers: str | None = None,
    transform: Transform | None = None,
    now: datetime | None = None,
    inventory: str | None = None,
) -> JobResult:
    """Upload folders that have no upload marker to `prefix` in `bucket`, then mark them as uploaded.

    Files are copied unchanged unless `transform` is given. A folder is marked only after all its files are processed,
    so the next run retries interrupted or failed uploads. Markers are written to the folders themselves, or under
    `markers` if the landing store is packed or read-only. Files that failed to upload are returned in `set_aside`.
    """
    if markers is None and is_packed(landing_path):
        raise ValueError(
            "a packed landing store needs a separate place for its markers"
        )
    now = (now or utc_now()).astimezone(timezone.utc)
    external_markers = (
        list_landing(spark, markers, MANIFEST)
        if markers and HadoopFolder(spark, markers).exists()
        else None
    )
    records_path = markers if is_packed(landing_path) else None
    pending = pending_files(
        list_landing(spark, landing_path, inventory, records_path), external_markers
    )
    files = with_file_text(pending).withColumn("object_key", file_key(prefix))
    target = Store(spark, bucket)
    write_results = (
        _upload_files(files, target)
        if transform is None
        else _upload_transformed_files(files, target, transform, now)
    )

    uploaded_count = count_if(isnotnull("object_key") & isnull("error"))
    folder_stats = write_results.groupBy("folder").agg(
        uploaded_count.alias("folder_files"), count("error").alias("errors")
    )
    marker_json = lit(json.dumps({"uploaded_at": now.isoformat(), "s3_bucket": bucket}))
    completed_folders = folder_stats.filter(col("errors") == 0).withColumn(
        "file_name", lit(UPLOAD_MARKER)
    )
    marker_results = Store(spark, markers or landing_path).write(
        completed_folders, file_key(), marker_json, []
    )

    error_count = count("error").alias("errors")
    totals = report(
        "upload",
        marker_results.agg(
            count_if(isnull("error")).alias("uploaded_folders"), error_count
        ),
        write_results.agg(uploaded_count.alias("uploaded_files"), error_count),
    )
    rows = lookup_join(
        write_results.filter(isnull("error")).drop("error"),
        folder_stats.drop("errors"),
        "folder",
    )
    return JobResult(
        rows,
        write_results.dropna(subset="error").select("folder", "file_name", "error"),
        totals,
    )


def _upload_files(files: DataFrame, bucket: Store) -> DataFrame:
    size_bytes = octet_length("file_text").cast("bigint")
    digest = md5("file_text")
    columns = [
        "folder",
        "file_name",
        "object_key",
        size_bytes.alias("size_bytes"),
        digest.alias("content_md5"),
    ]
    return bucket.write(files, col("object_key"), col("file_text"), columns)


def _upload_transformed_files(
    files: DataFrame, bucket: Store, transform: Transform, now: datetime
) -> DataFrame:
    is_accepted = col("accepted")
    metadata = {
        "processed_at": f"{now:%Y-%m-%dT%H:%M:%S}",
        **DEFAULT_METADATA,
        **transform.metadata,
    }
    accepted_text = when(is_accepted, col("file_text"))
    validated = with_validation_result(files)
    if transform.definitions is not None:
        finding_counts = (
            validate_conformance(files, transform.definitions)
            .groupBy("folder", "file_name")
            .count()
        )
        with_finding_counts = validated.join(
            finding_counts, ["folder", "file_name"], "left"
        )
        validated = reject_where(with_finding_counts, col("count") > 0, "nonconformant")
    rewritten = rewrite_patients(
        validated,
        accepted_text,
        ["identifier"],
        assign_to_bundle={"metadata": metadata},
    )
    rewritten = reject_where(rewritten, isnull("bundle_json"), "too_large")
    result_columns = {
        "status": when(is_accepted, "uploaded").otherwise("rejected"),
        "object_key": when(is_accepted, col("object_key")),
        "entry_count": when(is_accepted, col("entry_count")),
        "identifiers_removed": when(is_accepted, count_patient_items("identifier")),
    }
    columns = ["folder", "file_name", *result_columns, "bundle_json"]
    write_results = bucket.write(
        rewritten.withColumns(result_columns),
        col("object_key"),
        col("bundle_json"),
        [*columns, "accepted", "verdict", rejected_text()],
    )
    quarantine_rejected(write_results, transform.quarantine)
    return write_results.select(*columns, "error")
