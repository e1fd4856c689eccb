"""A dataset: a directory containing each lakehouse input table as `<name>.parquet`."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clinlake.models.declarations import Model, evaluate, get_input_tables
from clinlake.plans import catalog
from clinlake.plans.incremental import get_changes_since_watermark
from clinlake.plans.warehouse import Warehouse
from clinlake.session import configure_session
from clinlake.sources import inputs
from clinlake.sources.hadoop import HadoopFolder
from clinlake.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Fixed reference time for the queries, so that ages, retention and load times are reproducible.
NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)

_SCHEMAS = {
    catalog.RAW_TABLE: inputs.RAW_BUNDLES_SCHEMA,
    "load_watermark": inputs.LOAD_LOG_SCHEMA,
    "bucket_objects": inputs.BUCKET_OBJECTS_SCHEMA,
    "landing_files": inputs.LANDING_FILES_SCHEMA,
    "export_files": inputs.EXPORT_FILES_SCHEMA,
    "run_results": inputs.RUN_RESULTS_SCHEMA,
}


class Dataset:
    """Reads the input tables in `folder` and derives warehouse tables from them. Never writes to `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        if not HadoopFolder(spark, str(folder)).exists():
            raise FileNotFoundError(f"no dataset at {folder}")
        self.spark = configure_session(spark)
        self.folder = folder

    def location(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return inputs.read_parquet(self.spark, self.location(name), _SCHEMAS[name])

    def tables(
        self,
        names: Iterable[str],
        consumer: Model | None = None,
        sources: Mapping[str, Iterable[str]] | None = None,
    ) -> dict[str, DataFrame]:
        """Return input and catalog tables by name, parsing the bundles only once for all catalog tables."""
        names = set(names)
        tables = {name: self.read(name) for name in names if name in _SCHEMAS}
        if derived_names := names - set(tables):
            tables |= catalog.derive_tables(
                self.read(catalog.RAW_TABLE),
                derived_names,
                consumer,
                sources,
                as_of=NOW.date(),
            )
        return tables

    def report(self, model: Model, **options: Any) -> DataFrame:
        """Evaluate a report model against its declared input tables."""
        tables = self.tables(get_input_tables(model), model)
        return evaluate(
            model, tables.__getitem__, **({"now": NOW, "as_of": NOW.date()} | options)
        )

    def output(self, location: str | None) -> str:
        """Return `location`, defaulting to a new path in the cluster's shared scratch directory."""
        location = location or new_scratch_path(self.spark, "output")
        log.info("writing to %s", location)
        return location

    def warehouse(self, location: str | None) -> Warehouse:
        """Return a warehouse at `output(location)`, seeded with the dataset's raw table and load log if present."""
        warehouse = Warehouse(self.spark, self.output(location))
        for name in (catalog.RAW_TABLE, "load_watermark"):
            if HadoopFolder(self.spark, self.location(name)).exists():
                warehouse.table(name).adopt(self.location(name))
        return warehouse

    def store(self, name: str, location: str | None) -> DataFrame:
        """Materialize a table and read it back. Incremental tables are merged; all others are overwritten."""
        table = Warehouse(self.spark, self.output(location)).table(name)
        staging_model = catalog.STAGING.get(name)
        if staging_model and staging_model.incremental:
            table.merge(
                get_changes_since_watermark(
                    table, staging_model, self.read(catalog.RAW_TABLE)
                )
            )
            return table.read()
        return table.replace(self.tables([name])[name])
