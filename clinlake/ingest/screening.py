"""Structural validation and content filtering of landing files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    md5,
    transform,
    when,
)

from clinlake.functions.documents import is_string, parse_fields
from clinlake.ingest.layout import file_key, is_json
from clinlake.ingest.results import JobResult, report
from clinlake.models.resources import build_entry_schema
from clinlake.operators.columns import with_column_once
from clinlake.sources.stores import Store
from clinlake.sources.tables import KeyedTable

_FILE_COLUMNS = ("folder", "file_name")
_BUNDLE_SCHEMA = "resourceType: string, entry: array<struct<resource: struct<resourceType: variant, id: variant>>>"


def with_validation_result(files: DataFrame) -> DataFrame:
    """Validate each file and add `verdict`, `accepted`, `entry_count`, `bad_entries` and `first_bad_position`.

    A file is `ok` if it is a Bundle with an entry array in which every element has a resource with a string
    `resourceType` and `id`. Otherwise `verdict` is the first failed check: `not_json`, `not_bundle`,
    `no_entry_array` or `bad_entry`.
    """

    def is_invalid_resource(resource: Column) -> Column:
        return ~(is_string(resource["resourceType"]) & is_string(resource["id"]))

    parsed = with_column_once(
        files, "parsed", parse_fields("file_text", _BUNDLE_SCHEMA)
    )
    is_bundle = col("parsed.body.resourceType").eqNullSafe("Bundle")
    validated = parsed.withColumn(
        "bad",
        when(is_bundle, transform("parsed.body.entry.resource", is_invalid_resource)),
    )
    first_invalid_index = array_position("bad", True) - 1
    verdict = (
        when(~col("parsed.valid"), "not_json")
        .when(~is_bundle, "not_bundle")
        .when(isnull("bad"), "no_entry_array")
        .when(first_invalid_index >= 0, "bad_entry")
        .otherwise("ok")
    )
    validation_columns = {
        "verdict": verdict,
        "accepted": verdict == "ok",
        "entry_count": array_size("bad").cast("bigint"),
        "bad_entries": array_size(array_remove("bad", False)).cast("bigint"),
        "first_bad_position": when(first_invalid_index >= 0, first_invalid_index),
    }
    return validated.withColumns(validation_columns).drop("parsed", "bad")


def reject_where(files: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Reject files accepted by `with_validation_result` that match `condition`, setting `verdict` to `reason`."""
    updated_verdict = when(col("accepted") & condition, reason).otherwise(
        col("verdict")
    )
    return files.withColumns(
        {"verdict": updated_verdict, "accepted": updated_verdict == "ok"}
    )


def rejected_text() -> Column:
    """Return `file_text` only for files rejected by `with_validation_result`, for use in `quarantine_rejected`."""
    return when(~col("accepted"), col("file_text")).alias("file_text")


def quarantine_rejected(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Merge rejected files, with their `verdict` and contents, into a quarantine table with one row per file."""
    rejected = files.filter(~col("accepted")).select(
        *_FILE_COLUMNS, "verdict", "file_text"
    )
    KeyedTable(files.sparkSession, quarantine_path, key=_FILE_COLUMNS).merge(rejected)
    return rejected


def split_by_structure(
    landing: DataFrame, accepted_path: str, quarantine_path: str
) -> JobResult:
    """Copy the well-formed bundles unchanged to `accepted_path` and quarantine the other JSON files."""
    validated = with_validation_result(landing.filter(is_json()))
    columns = [*_FILE_COLUMNS, *validated.columns[len(landing.columns) :]]
    is_accepted = col("accepted")
    write_results = Store(landing.sparkSession, accepted_path).write(
        validated,
        when(is_accepted, file_key()),
        col("file_text"),
        [*columns, rejected_text()],
    )
    rejected = quarantine_rejected(write_results, quarantine_path)
    counts = write_results.agg(
        count_if(is_accepted & isnull("error")).alias("accepted_files"),
        count_if(~is_accepted).alias("rejected_files"),
        count("error").alias("errors"),
    )
    return JobResult(
        write_results.filter(isnull("error")).select(*columns),
        rejected,
        report("validation", counts),
    )


def filter_bundles_by_resource_type(
    landing: DataFrame, resource_type: str, output_path: str
) -> JobResult:
    """Copy bundles containing `resource_type` unchanged to `output_path` and return the rest in `set_aside`."""
    resource_types = parse_fields("file_text", build_entry_schema())["body"]["entry"][
        "resource"
    ]["resourceType"]
    files = with_column_once(
        landing.filter(is_json()), "kinds", resource_types
    ).withColumns(
        {
            "match_count": array_size(
                F.filter("kinds", lambda entry_type: entry_type == resource_type)
            ).cast("bigint"),
            "entry_count": array_size("kinds").cast("bigint"),
        }
    )
    has_match = coalesce(col("match_count") > 0, lit(False))
    columns = [
        *_FILE_COLUMNS,
        "match_count",
        "entry_count",
        when(has_match, md5("file_text")).alias("content_md5"),
    ]
    store = Store(landing.sparkSession, output_path)
    write_results = store.write(
        files, when(has_match, file_key()), col("file_text"), columns
    )
    is_copied = has_match & isnull("error")
    counts = write_results.agg(
        count_if(is_copied).alias("kept_files"),
        count_if(~has_match).alias("skipped_files"),
        count("error").alias("errors"),
    )
    return JobResult(
        write_results.filter(is_copied).drop("error"),
        write_results.filter(~has_match).select(*_FILE_COLUMNS),
        report("selection", counts),
    )
