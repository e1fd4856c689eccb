"""Streaming ingestion of bucket objects into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clinlake.ingest.layout import BUNDLE_PREFIX
from clinlake.ingest.loader import BATCH_SIZE, LoadRun, select_loadable_files
from clinlake.operators.latest import get_latest_records
from clinlake.plans.warehouse import Warehouse
from clinlake.sources.inputs import (
    BUCKET_OBJECTS_SCHEMA,
    as_objects,
    is_packed,
    list_bucket,
)
from clinlake.sources.stores import MANIFEST, MANIFEST_SCHEMA, Store
from clinlake.streaming import streams


def start_loading(
    warehouse: Warehouse,
    bucket: str,
    checkpoint: str,
    prefix: str = BUNDLE_PREFIX,
    files_per_batch: int = BATCH_SIZE,
    every: str | None = None,
    inventory: str | None = None,
) -> StreamingQuery:
    """Append new objects to the raw or quarantine table, writing one load log row per `files_per_batch` files.

    If `inventory` is `MANIFEST`, the stream reads the keys recorded on upload and skips listing. For any other
    directory tree, each trigger lists it on the executors or reads its inventory. Spark's built-in file source is not
    used for directory trees: it lists on a single machine and misses empty files, names that start with `_`, and
    re-uploads to an existing key. Without a trigger interval (`every`), the stream stops once it has caught up.
    """
    spark = warehouse.spark

    def load_objects(objects_df: DataFrame) -> None:
        load_run = LoadRun(warehouse)
        files_df = select_loadable_files(objects_df, prefix)
        load_run.work_off(files_df, load_run.queue(files_df, files_per_batch))

    def load_latest_objects(objects_df: DataFrame) -> None:
        load_objects(get_latest_records(objects_df, ["object_key"], ["last_modified"]))

    def list_and_load_objects(_trigger_df: DataFrame) -> None:
        load_objects(list_bucket(spark, bucket, prefix, inventory))

    if is_packed(bucket):
        return streams.start(
            streams.parquet_stream(spark, bucket, BUCKET_OBJECTS_SCHEMA),
            load_latest_objects,
            checkpoint,
            every,
        )
    if inventory == MANIFEST:
        store = Store(spark, bucket)
        manifest_stream = streams.table_stream(
            spark, store.manifest.location, MANIFEST_SCHEMA
        ).transform(store.referenced)
        return streams.start(
            manifest_stream.transform(as_objects),
            load_latest_objects,
            checkpoint,
            every,
        )
    trigger_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return streams.start(trigger_stream, list_and_load_objects, checkpoint, every)
