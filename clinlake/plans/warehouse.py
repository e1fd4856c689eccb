"""Warehouse storage layout: one folder per layer, with one subfolder per table."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from clinlake.models.descriptions import (
    TABLE_DESCRIPTIONS,
    describe_column,
    with_column_comments,
)
from clinlake.models.staging.placeholders import with_placeholders
from clinlake.plans import catalog
from clinlake.session import configure_session
from clinlake.sources import inputs
from clinlake.sources.hadoop import HadoopFolder
from clinlake.sources.tables import (
    COMPACT_FILE_BYTES,
    KeyedTable,
    LogTable,
    RawTable,
    Table,
)

_QUARANTINE_SCHEMA = "file_key string, file_text string, loaded_at timestamp, s3_last_modified timestamp, load_id bigint"

# Replacing a view is a non-atomic drop and create, so threads must not do it concurrently.
_PUBLISH_LOCK = threading.Lock()


def _format_comment_clause(description: str | None) -> str:
    return (
        ""
        if description is None
        else " COMMENT '{}'".format(description.replace("'", r"\'"))
    )


class Warehouse:
    """Provides access to the tables under `root`. Each table is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = root
        self.raw = RawTable(
            spark,
            f"{root}/raw/{catalog.RAW_TABLE}",
            f"{inputs.RAW_BUNDLES_SCHEMA}, load_id bigint",
        )
        self.load_log = LogTable(
            spark, f"{root}/raw/load_watermark", inputs.LOAD_LOG_SCHEMA
        )
        self.quarantine = LogTable(spark, f"{root}/raw/quarantine", _QUARANTINE_SCHEMA)
        self.run_results = LogTable(
            spark, f"{root}/logs/run_results", inputs.RUN_RESULTS_SCHEMA
        )
        self.dictionary = Table(spark, f"{root}/docs/data_dictionary")
        self.reclaimable = Table(spark, f"{root}/logs/reclaimable_storage")
        self._tables = {
            catalog.RAW_TABLE: self.raw,
            "load_watermark": self.load_log,
            "quarantine": self.quarantine,
            "run_results": self.run_results,
            "data_dictionary": self.dictionary,
            "reclaimable_storage": self.reclaimable,
        }

    def adopt(self, raw_path: str, load_log_path: str) -> None:
        """Migrate from a previous loader by shallow-cloning its raw table and load log, sharing their data files."""
        self.raw.adopt(raw_path)
        self.load_log.adopt(load_log_path)

    def compact(self, file_bytes: int = COMPACT_FILE_BYTES) -> list[str]:
        """Compact the raw, quarantine and log tables, and return the superseded folders."""
        log_tables = self.load_log, self.quarantine, self.run_results
        return [
            *self.raw.compact(file_bytes),
            *(folder for table in log_tables for folder in table.compact()),
        ]

    def table(self, name: str) -> Table:
        """Return a catalog table, or an internal table of the loader or transform, by name."""
        if name not in self._tables:
            table_class = KeyedTable if name in catalog.STAGING else Table
            self._tables[name] = table_class(
                self.spark, f"{self.root}/{catalog.LAYER_BY_TABLE[name]}/{name}"
            )
        return self._tables[name]

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(name).read()

    def test_results(self, name: str) -> Table:
        """Return the table that stores the failing rows from a check's latest run."""
        return Table(self.spark, f"{self.root}/test_results/{name}")

    def snapshot(self, name: str) -> KeyedTable:
        """Return the snapshot table that stores SCD Type 2 history."""
        return KeyedTable(
            self.spark, f"{self.root}/snapshots/{name}", key=("id", "valid_from")
        )

    def model(self, name: str) -> Table:
        """Return the table that stores a trained model."""
        return Table(self.spark, f"{self.root}/models/{name}")

    def register_views(self) -> list[str]:
        """Register every existing table as a temporary view for `spark.sql` and return the view names."""
        existing_names = [
            name
            for name in dict.fromkeys([*self._tables, *catalog.LAYER_BY_TABLE])
            if self.table(name).exists()
        ]
        for name in existing_names:
            with_placeholders(
                name, with_column_comments(name, self.read(name))
            ).createOrReplaceTempView(name)
        return existing_names

    def publish(self) -> None:
        """Point views such as `marts.dim_patients` in the session's catalog at the tables as they are now.

        The views and their columns carry their descriptions as comments. With a metastore, other tools can then read
        the intermediate and mart layers. Call it after each transform.
        """
        for name in catalog.MODELS:
            layer = catalog.LAYER_BY_TABLE[name]
            for folder in self.table(name).folders():
                database_uri, data_uri = (
                    HadoopFolder(self.spark, path).uri()
                    for path in (f"{self.root}/_catalog/{layer}", folder)
                )
                column_defs = (
                    f"`{column}`{_format_comment_clause(describe_column(name, column))}"
                    for column in self.read(name).columns
                )
                view_def = f"{layer}.{name} ({', '.join(column_defs)}){_format_comment_clause(TABLE_DESCRIPTIONS[name])}"
                with _PUBLISH_LOCK:
                    self.spark.sql(
                        f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION :home",
                        {"home": database_uri},
                    )
                    self.spark.sql(
                        f"CREATE OR REPLACE VIEW {view_def} AS SELECT * FROM parquet.`{data_uri}`"
                    )
