"""Watermark-based incremental refresh of staging tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    element_at,
    explode,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from clinlake.models.resources import Flattener, flatten
from clinlake.models.staging.clinical import stg_conditions
from clinlake.operators.joins import lookup_join, union_all
from clinlake.plans import catalog
from clinlake.plans.steps import Outcome, run_steps
from clinlake.plans.warehouse import Warehouse
from clinlake.sources.scratch import materialize
from clinlake.sources.tables import KeyedTable

_EPOCH = datetime.fromtimestamp(0, timezone.utc)


def get_watermarks(
    tables: Mapping[str, KeyedTable],
    column: str = "loaded_at",
    lookback_days: float = 0,
) -> dict[str, datetime]:
    """Return the maximum of `column` minus `lookback_days` for each non-empty table.

    A load that commits after a later one has been merged falls behind the watermark. A lookback window picks up this
    late-arriving data, and is safe because the merge is idempotent.
    """
    watermark_dfs = [
        table.read_written().agg(
            lit(name).alias("name"), unix_micros(F.max(column)).alias("micros")
        )
        for name, table in tables.items()
        if table.exists()
    ]
    watermark_rows = (
        union_all(watermark_dfs).dropna().collect() if watermark_dfs else []
    )
    return {
        name: _EPOCH + timedelta(microseconds=micros, days=-lookback_days)
        for name, micros in watermark_rows
    }


def get_changes_since_watermark(
    table: KeyedTable, flattener: Flattener, raw_df: DataFrame
) -> DataFrame:
    """Return the rows to merge into a staging table from bundles loaded after its watermark."""
    return flatten(raw_df, [flattener], get_watermarks({flattener.name: table}))[
        flattener.name
    ]


def refresh_staging(
    warehouse: Warehouse,
    raw_df: DataFrame,
    table_names: Sequence[str],
    watermarks: Mapping[str, datetime],
) -> list[Outcome]:
    """Merge rows loaded after each staging table's watermark, and fully refresh tables without one.

    If every table has a watermark, the scan of `raw_df` skips everything loaded before the earliest.
    """
    staging_dfs = flatten(
        raw_df, [catalog.STAGING[name] for name in table_names], watermarks
    )

    def write_table(name: str) -> None:
        table = warehouse.table(name)
        if name in watermarks:
            table.merge(staging_dfs[name])
        else:
            table.replace(staging_dfs[name])

    return run_steps(warehouse.spark, "staging", table_names, write_table)


def compute_merge_statistics(
    spark: SparkSession, snapshots: Sequence[Mapping[str, Sequence[str]]]
) -> DataFrame:
    """Return the `inserted` and `updated` id counts and resulting `row_count` and `watermark` per refresh and table.

    Each snapshot maps table names to their `folders`, with one taken before the first refresh and one after each.
    `run_no` numbers the refreshes from 1. Each stored row is read and shuffled once, however many snapshots contain it.
    """
    reader = spark.read.schema("id string, loaded_at timestamp")
    versions = range(len(snapshots))

    def read_with_version_range(name: str, folder: str) -> DataFrame:
        folder_versions = [
            version for version in versions if folder in snapshots[version][name]
        ]
        metadata = {
            "table_name": lit(name),
            "first": lit(folder_versions[0]),
            "last": lit(folder_versions[-1]),
        }
        return reader.parquet(folder).withColumns(metadata)

    def get_max_loaded_at(version: int) -> Column:
        in_snapshot = lit(version).between(col("first"), col("last"))
        return F.max(when(in_snapshot, col("loaded_at"))).alias(f"newest_{version}")

    def aggregate_run_stats(run_no: int) -> Column:
        before = col(f"newest_{run_no - 1}")
        after = col(f"newest_{run_no}")
        id_exists = col("first") <= run_no
        return struct(
            count_if(id_exists & isnull(before)).alias("inserted"),
            count_if(after > before).alias("updated"),
            count_if(id_exists).alias("row_count"),
            F.max(after).alias("watermark"),
        )

    table_folders = dict.fromkeys(
        (name, folder)
        for snapshot in snapshots
        for name in snapshot
        for folder in snapshot[name]
    )
    table_stats_df = (
        union_all(
            read_with_version_range(name, folder) for name, folder in table_folders
        )
        .groupBy("table_name", "id")
        .agg(F.min("first").alias("first"), *map(get_max_loaded_at, versions))
        .groupBy("table_name")
        .agg(array(*map(aggregate_run_stats, versions[1:])).alias("effects"))
    )
    runs_df = spark.range(1, len(snapshots), numPartitions=1).select(
        col("id").cast("int").alias("run_no"),
        explode(lit(list(snapshots[-1]))).alias("table_name"),
    )
    run_stats_df = runs_df.join(table_stats_df, "table_name", "left").withColumn(
        "effect", element_at("effects", col("run_no"))
    )
    return run_stats_df.select("run_no", "table_name", "effect.*").fillna(0)


def upgrade_conditions(table: KeyedTable, raw_df: DataFrame) -> DataFrame:
    """Merge newly loaded conditions into a legacy table, evolving its schema to include the current columns.

    The legacy table names its dates `start_date` and `stop_date`, and may contain duplicates and null ids, which are
    retained unless replaced. Returns the table with each row's `action`: `inserted`, `updated` or `kept`.
    """
    existing_ids_df = (
        table.read().select("id").distinct().withColumn("known", lit(True))
    )
    watermarks = get_watermarks({stg_conditions.name: table})
    changes_df = flatten(raw_df, [stg_conditions], watermarks)[stg_conditions.name]
    table.merge(
        materialize(
            changes_df.withColumnsRenamed({"start": "start_date", "stop": "stop_date"}),
            "changes",
        )
    )

    is_unchanged = (
        col("loaded_at") <= watermarks[stg_conditions.name]
        if watermarks
        else lit(False)
    )
    action = (
        when(is_unchanged, "kept").when(col("known"), "updated").otherwise("inserted")
    )
    return (
        lookup_join(table.read(), existing_ids_df, "id")
        .withColumn("action", action)
        .drop("known")
    )
