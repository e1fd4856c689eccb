"""Exactly-once loading of bucket objects into the raw table.

The raw and quarantine tables are the source of truth for load state: an object is pending until one of them contains
its key and modification time. Files are never missed because of their age or key order, and overwritten objects are
reloaded. Stored rows include their `load_id` and the load log is derived from them, so if a load is interrupted
between two writes, the next load backfills its log entry.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    split_part,
    timestamp_micros,
    unix_micros,
    when,
)

from clinlake.functions.clock import utc_now
from clinlake.ingest.layout import BUNDLE_PREFIX, is_json
from clinlake.models.resources import summarize_bundle
from clinlake.operators.columns import project, with_column_once
from clinlake.operators.joins import union_all
from clinlake.operators.ordered import with_row_number
from clinlake.plans.warehouse import Warehouse
from clinlake.sources.files import with_file_text
from clinlake.sources.inputs import list_bucket
from clinlake.sources.scratch import materialize, scratch_scope

BATCH_SIZE = 100
BATCHES_PER_COMMIT = 10_000

_FILE_VERSION_COLUMNS = ["file_key", "s3_last_modified"]


def select_loadable_files(objects: DataFrame, prefix: str = BUNDLE_PREFIX) -> DataFrame:
    """Select the JSON objects under `prefix` and rename their key and timestamp columns to match the raw table."""
    json_objects = objects.filter(
        col("object_key").startswith(prefix) & is_json("object_key")
    )
    return json_objects.withColumnsRenamed(
        {"object_key": "file_key", "last_modified": "s3_last_modified"}
    )


def waiting(files: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Anti-join the output of `select_loadable_files` with `processed_files` on key and modification time."""
    return files.join(
        processed_files.select(*_FILE_VERSION_COLUMNS).distinct(),
        _FILE_VERSION_COLUMNS,
        "left_anti",
    )


def read_processed_files(warehouse: Warehouse) -> DataFrame:
    """Union the raw and quarantine tables, with `status` set to `loaded` and `rejected` respectively."""
    loaded = (
        warehouse.raw.read()
        .withColumnRenamed("bundle_data", "file_text")
        .withColumn("status", lit("loaded"))
    )
    rejected = warehouse.quarantine.read().withColumn("status", lit("rejected"))
    return loaded.unionByName(rejected, allowMissingColumns=True)


def with_load_status(files: DataFrame) -> DataFrame:
    """Read the file contents and add `record_count` and `status` (`loaded` for any valid JSON, else `rejected`)."""
    status_columns = {
        "status": when(col("outline.valid"), "loaded").otherwise("rejected"),
        "record_count": col("outline.entry_count"),
    }
    return (
        with_column_once(
            with_file_text(files), "outline", summarize_bundle("file_text")
        )
        .withColumns(status_columns)
        .drop("outline")
    )


def backfill_load_log(warehouse: Warehouse) -> int:
    """Add missing log entries for stored loads and return the latest load ID.

    Every load calls this before and after writing, so only the last write to each table can be missing from the log.
    """
    last_logged_id = warehouse.load_log.read().agg(F.max("load_id")).first()[0] or 0
    last_writes = union_all(
        table.read_last() for table in (warehouse.raw, warehouse.quarantine)
    )
    unlogged = last_writes.filter(col("load_id") > last_logged_id)
    if (last_stored_id := unlogged.agg(F.max("load_id")).first()[0]) is None:
        return last_logged_id
    warehouse.load_log.append(
        unlogged.groupBy("load_id").agg(
            F.max("file_key").alias("last_processed_key"),
            F.max("loaded_at").alias("last_processed_time"),
            count("*").alias("files_processed"),
            F.max("loaded_at").alias("load_timestamp"),
        )
    )
    return last_stored_id


class LoadRun:
    """One run of the loader against a warehouse."""

    def __init__(self, warehouse: Warehouse, now: datetime | None = None):
        self._warehouse = warehouse
        self._now = now or utc_now()
        self._last_id = backfill_load_log(warehouse)

    def waiting(self, files: DataFrame) -> DataFrame:
        """Filter the output of `select_loadable_files` to files the warehouse has not processed yet."""
        # Rows older than the oldest input file cannot match, and row group statistics let the scan skip them.
        min_modified_micros = (
            files.agg(unix_micros(F.min("s3_last_modified"))).first()[0] or 0
        )
        is_recent = col("s3_last_modified") >= timestamp_micros(
            lit(min_modified_micros)
        )
        return waiting(files, read_processed_files(self._warehouse).filter(is_recent))

    def stamp(self, files: DataFrame, batch_no: Column | int = 1) -> DataFrame:
        """Add this run's `loaded_at` timestamp and the `load_id` for `batch_no`."""
        load_id = lit(self._last_id).cast("bigint") + batch_no
        return files.withColumns({"loaded_at": lit(self._now), "load_id": load_id})

    def store(self, files: DataFrame) -> None:
        """Append each file to the raw or quarantine table, then update the load log.

        `files` must have the columns added by `with_load_status` and `stamp`. It is scanned up to three times, so
        it should be materialized or cached.
        """
        is_loaded = col("status") == "loaded"
        valid_count, rejected_count = files.agg(
            count_if(is_loaded), count_if(~is_loaded)
        ).first()
        if rejected_count:
            self._warehouse.quarantine.append(
                files.filter(~is_loaded).select(
                    "file_key", "file_text", "loaded_at", "s3_last_modified", "load_id"
                )
            )
        if valid_count:
            self._warehouse.raw.append(
                project(
                    files.filter(is_loaded),
                    file_key="file_key",
                    bundle_data="file_text",
                    loaded_at="loaded_at",
                    s3_last_modified="s3_last_modified",
                    record_count="record_count",
                    patient_folder=split_part("file_key", lit("/"), lit(-2)),
                    load_id="load_id",
                )
            )
        backfill_load_log(self._warehouse)

    def queue(self, files: DataFrame, batch_size: int) -> DataFrame:
        """Return the keys and timestamps of pending `files`, numbered in key order (1-based `place` and `batch_no`)."""
        if batch_size < 1:
            raise ValueError("a batch has at least one file")
        numbered = with_row_number(
            self.waiting(files).select(*_FILE_VERSION_COLUMNS),
            [],
            _FILE_VERSION_COLUMNS,
            "place",
        )
        return materialize(
            numbered.withColumn("batch_no", ceil(col("place") / batch_size)), "backlog"
        )

    def work_off(
        self,
        files: DataFrame,
        queue: DataFrame,
        batches_per_commit: int = BATCHES_PER_COMMIT,
    ) -> None:
        """Load the `files` in `queue`, with one load ID per batch. An interruption loses at most one commit's work."""
        last_batch = queue.agg(F.max("batch_no")).first()[0] or 0
        for start_batch in range(1, last_batch + 1, batches_per_commit):
            commit_files = files.join(
                queue.filter(
                    col("batch_no").between(
                        start_batch, start_batch + batches_per_commit - 1
                    )
                ),
                _FILE_VERSION_COLUMNS,
            )
            with scratch_scope():
                self.store(
                    materialize(
                        self.stamp(with_load_status(commit_files), col("batch_no")),
                        "load",
                    )
                )


def load_bucket(
    warehouse: Warehouse,
    bucket: str,
    prefix: str = BUNDLE_PREFIX,
    now: datetime | None = None,
    inventory: str | None = None,
) -> DataFrame:
    """Load all pending files in one load and return each JSON object's status: `loaded`, `rejected` or `skipped`."""
    files = select_loadable_files(
        list_bucket(warehouse.spark, bucket, prefix, inventory), prefix
    )
    run = LoadRun(warehouse, now)
    validated = materialize(run.stamp(with_load_status(run.waiting(files))), "load")
    run.store(validated)

    is_loaded = col("status") == "loaded"
    load_results = files.select(*_FILE_VERSION_COLUMNS).join(
        validated, _FILE_VERSION_COLUMNS, "left"
    )
    return load_results.select(
        *_FILE_VERSION_COLUMNS,
        coalesce("status", lit("skipped")).alias("status"),
        *(
            when(is_loaded, col(column)).alias(column)
            for column in ("loaded_at", "record_count", "load_id")
        ),
    )


def load_backlog(
    warehouse: Warehouse,
    bucket: str,
    prefix: str = BUNDLE_PREFIX,
    batch_size: int = BATCH_SIZE,
    max_batches: int | None = None,
    now: datetime | None = None,
    inventory: str | None = None,
    batches_per_commit: int = BATCHES_PER_COMMIT,
) -> DataFrame:
    """Load pending files in key order, with one load ID per `batch_size` files, and return one row per batch.

    Up to `batches_per_commit` batches are written in parallel. `max_batches` limits the batches loaded per call;
    the next call resumes with the remaining files.
    """
    files = select_loadable_files(
        list_bucket(warehouse.spark, bucket, prefix, inventory), prefix
    )
    run = LoadRun(warehouse, now)
    last_processed_key = (
        warehouse.load_log.read().agg(max_by("last_processed_key", "load_id")).scalar()
    )
    backlog = run.queue(files, batch_size)
    queue = (
        backlog
        if max_batches is None
        else backlog.filter(col("batch_no") <= max_batches)
    )
    run.work_off(files, queue, batches_per_commit)

    rejected = warehouse.quarantine.read().select(
        *_FILE_VERSION_COLUMNS, "load_id", lit(True).alias("rejected")
    )
    load_results = run.stamp(queue, col("batch_no")).join(
        rejected, [*_FILE_VERSION_COLUMNS, "load_id"], "left"
    )
    batches = load_results.groupBy("batch_no", "load_id").agg(
        F.max("file_key").alias("last_processed_key"),
        count("*").alias("files_processed"),
        count("rejected").alias("files_rejected"),
        F.max("place").alias("place"),
    )
    previous_keys = project(
        batches, batch_no=col("batch_no") + 1, previous_key="last_processed_key"
    )
    return batches.join(previous_keys, "batch_no", "left").select(
        "batch_no",
        "load_id",
        coalesce("previous_key", last_processed_key).alias("previous_key"),
        "last_processed_key",
        "files_processed",
        "files_rejected",
        (backlog.agg(count("*")).scalar() - col("place")).alias("backlog_after"),
    )
