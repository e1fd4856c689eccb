"""A directory tree of files and the metadata tables that jobs maintain for it.

The manifest has one row for each file that a job wrote. It preserves the source modification time, which object
stores cannot, and lets later jobs avoid listing a tree with millions of folders. A second table tracks expired
files, which are excluded from listings until storage-level cleanup deletes them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from clinlake.operators.columns import project
from clinlake.session import configure_session
from clinlake.sources.files import METADATA_DIR, file_ref, list_files, write_files
from clinlake.sources.hadoop import HadoopFolder
from clinlake.sources.tables import KeyedTable

# Pass as `inventory` to use the store's own manifest, which is complete as long as only these jobs write to the store.
MANIFEST = "manifest"

MANIFEST_SCHEMA = "key string, size bigint, stored_at timestamp, modified_at timestamp"
INVENTORY_SCHEMA = "key string, size bigint, last_modified_date timestamp"


class Store:
    """The files under `root`. Metadata is stored there too, or under `records` if `root` is packed or read-only."""

    def __init__(self, spark: SparkSession, root: str, records: str | None = None):
        self.spark = configure_session(spark)
        self.root = root
        meta_dir = f"{records or root}/{METADATA_DIR}"
        self.manifest = KeyedTable(
            spark, f"{meta_dir}/manifest", key=["key"], schema=MANIFEST_SCHEMA
        )
        self.expired = KeyedTable(
            spark,
            f"{meta_dir}/expired",
            key=["key"],
            schema="key string, modified_at timestamp",
        )

    def files(self, under: str = "", inventory: str | None = None) -> DataFrame:
        """Return `key`, `modified_at` and `file_ref` for the files in the subfolder `under`, including expired ones.

        `inventory` is either `MANIFEST` or the location of an object store's Parquet bucket inventory. Without one,
        the tree is listed directly, and all direct children of a folder are handled by a single task.
        """
        if inventory == MANIFEST:
            return self.referenced(
                self.manifest.read().filter(col("key").startswith(under))
            )
        if inventory:
            inventory_df = (
                self.spark.read.schema(INVENTORY_SCHEMA)
                .parquet(inventory)
                .filter(col("key").startswith(under))
            )
            listing_df = self.referenced(
                inventory_df.withColumnRenamed("last_modified_date", "modified_at")
            )
        else:
            listing_df = list_files(self.spark, self.root, under)
        # If a file's modification time still equals `stored_at`, no other writer has overwritten it.
        source_times_df = project(
            self.manifest.read(),
            key="key",
            modified_at="stored_at",
            source_time="modified_at",
        )
        joined_df = listing_df.join(source_times_df, ["key", "modified_at"], "left")
        return joined_df.select(
            "key",
            coalesce("source_time", "modified_at").alias("modified_at"),
            "file_ref",
        )

    def referenced(self, files: DataFrame) -> DataFrame:
        """Convert rows of `key`, `size` and `modified_at` to the schema returned by `Store.files`."""
        return files.select(
            "key",
            "modified_at",
            file_ref(HadoopFolder(self.spark, self.root).uri()).alias("file_ref"),
        )

    def with_expiry(self, files: DataFrame, key: Column) -> DataFrame:
        """Add an `expired` flag based on `modified_at`. A file rewritten after it expired is no longer expired."""
        expired_df = project(
            self.expired.read(), expired_key="key", expired_at="modified_at"
        )
        joined_df = files.join(expired_df, key == col("expired_key"), "left")
        is_expired = coalesce(col("modified_at") <= col("expired_at"), lit(False))
        return joined_df.select(*files.columns, is_expired.alias("expired"))

    def later_than_stored(self, files: DataFrame, key: Column) -> DataFrame:
        """Return the rows that are not in the manifest or have a later `modified_at` than their manifest entry."""
        manifest_df = project(
            self.manifest.read(), stored_key="key", stored_time="modified_at"
        )
        is_superseded = (key == col("stored_key")) & (
            col("modified_at") <= col("stored_time")
        )
        return files.join(manifest_df, is_superseded, "left_anti")

    def write(
        self,
        rows: DataFrame,
        key: Column,
        text: Column,
        keep_cols: Iterable[Column | str],
        modified_at: Column | None = None,
    ) -> DataFrame:
        """Write files to the store with `write_files` and upsert the successful writes into the manifest."""
        source_time = (
            lit(None).cast("timestamp") if modified_at is None else modified_at
        )
        results_df = write_files(
            rows,
            self.root,
            key,
            text,
            [*keep_cols, source_time.alias("source_time")],
            modified_at,
        )
        modified_time = coalesce("source_time", "written.stored_at").alias(
            "modified_at"
        )
        if not (
            written_df := results_df.dropna(subset="written").select(
                "written.*", modified_time
            )
        ).isEmpty():
            self.manifest.merge(written_df)
        return results_df.drop("source_time", "written")
