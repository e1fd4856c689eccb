"""Readers and schemas for the lakehouse's inputs.

A file collection is either a directory tree or a packed Parquet table with one row per file. A location that ends
in `.parquet` is treated as packed; both formats read as the same DataFrame.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get, lit, split

from clinlake.session import configure_session
from clinlake.sources.files import with_file_text
from clinlake.sources.stores import Store

RAW_BUNDLES_SCHEMA = (
    "file_key string, bundle_data string, loaded_at timestamp, s3_last_modified timestamp, "
    "record_count bigint, patient_folder string"
)
LOAD_LOG_SCHEMA = (
    "load_id bigint, last_processed_key string, last_processed_time timestamp, files_processed bigint, "
    "load_timestamp timestamp"
)
BUCKET_OBJECTS_SCHEMA = "object_key string, last_modified timestamp, file_text string"
LANDING_FILES_SCHEMA = (
    "folder string, file_name string, modified_at timestamp, file_text string"
)
EXPORT_FILES_SCHEMA = (
    "run_id bigint, file_name string, modified_at timestamp, file_text string"
)
RUN_RESULTS_SCHEMA = "invocation_id bigint, load_id bigint, layer string, finished_at timestamp, file_text string"


def is_packed(location: str) -> bool:
    """Return whether `location` is a Parquet table with one row per file."""
    return location.rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a plain Parquet table with one of the schemas above."""
    return configure_session(spark).read.schema(schema).parquet(location)


def as_objects(files: DataFrame) -> DataFrame:
    """Rename the columns of a `Store` listing to match the bucket object schema."""
    return files.withColumnsRenamed(
        {"key": "object_key", "modified_at": "last_modified"}
    )


def list_bucket(
    spark: SparkSession, location: str, prefix: str = "", inventory: str | None = None
) -> DataFrame:
    """List the bucket objects whose key starts with `prefix`. Use `with_file_text` to read their contents.

    If the tree is too large to list, pass an `inventory` (see `Store.files`). The functions below accept one too.
    """
    if is_packed(location):
        objects_df = read_parquet(spark, location, BUCKET_OBJECTS_SCHEMA)
    else:
        objects_df = as_objects(
            Store(spark, location).files(posixpath.dirname(prefix), inventory)
        )
    return objects_df.filter(col("object_key").startswith(prefix))


def list_landing_with_expiry(
    spark: SparkSession,
    location: str,
    inventory: str | None = None,
    records: str | None = None,
) -> DataFrame:
    """List all files in a landing store, laid out as `<folder>/<file name>`, with an `expired` flag."""
    store = Store(spark, location, records)
    if is_packed(location):
        files_df = read_parquet(spark, location, LANDING_FILES_SCHEMA)
        if records is None:
            return files_df.withColumn("expired", lit(False))
    else:
        folder, file_name = (get(split("key", "/", 2), index) for index in (0, 1))
        listing_df = store.files(inventory=inventory).filter(col("key").contains("/"))
        files_df = listing_df.select(
            folder.alias("folder"),
            file_name.alias("file_name"),
            "modified_at",
            "file_ref",
        )
    return store.with_expiry(files_df, concat_ws("/", "folder", "file_name"))


def list_landing(
    spark: SparkSession,
    location: str,
    inventory: str | None = None,
    records: str | None = None,
) -> DataFrame:
    """List the unexpired files in a landing store. Use `with_file_text` to read their contents."""
    return (
        list_landing_with_expiry(spark, location, inventory, records)
        .filter(~col("expired"))
        .drop("expired")
    )


def read_landing(
    spark: SparkSession, location: str, inventory: str | None = None
) -> DataFrame:
    """Return the files from `list_landing` with their contents in `file_text`."""
    return with_file_text(list_landing(spark, location, inventory))


def read_exports(
    spark: SparkSession, location: str, inventory: str | None = None
) -> DataFrame:
    """Read the output files of export runs, laid out as `<run id>/<file name>`."""
    if is_packed(location):
        return read_parquet(spark, location, EXPORT_FILES_SCHEMA)
    exports_df = read_landing(spark, location, inventory).withColumn(
        "folder", col("folder").try_cast("bigint")
    )
    return exports_df.withColumnRenamed("folder", "run_id").filter(
        col("run_id").isNotNull()
    )
