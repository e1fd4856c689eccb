"""Identify storage that an external cleanup job can reclaim. The library itself never deletes anything."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    every,
    lit,
    octet_length,
    regexp_extract_all,
    some,
    try_element_at,
)

from clinlake.functions.clock import utc_now
from clinlake.ingest.landing import RETENTION
from clinlake.ingest.layout import is_json
from clinlake.operators.columns import project
from clinlake.operators.joins import union_all
from clinlake.plans import catalog
from clinlake.plans.warehouse import Warehouse
from clinlake.sources.files import list_files
from clinlake.sources.hadoop import HadoopFolder
from clinlake.sources.inputs import is_packed, list_landing_with_expiry
from clinlake.sources.literals import create_literal_df
from clinlake.sources.tables import SEGMENT_PATTERN, Table

log = logging.getLogger(__name__)

# An uncommitted write is considered abandoned once none of its files has been modified for this long.
ABANDONED_AFTER = timedelta(days=1)


def _find_expired_folders(
    files_df: DataFrame, landing: str, cutoff: datetime
) -> DataFrame:
    """Return landing folders that have expired and received no new files since, or that are now due to expire."""
    size = octet_length("file_text") if is_packed(landing) else col("file_ref.size")
    is_past_retention = ~col("expired") & is_json() & (col("modified_at") < cutoff)
    folders_df = files_df.groupBy("folder").agg(
        count("*").alias("files"),
        F.sum(size).alias("size"),
        (every("expired") | some(is_past_retention)).alias("free"),
    )
    return project(
        folders_df.filter("free"),
        reason=lit("expired"),
        name="folder",
        item_count="files",
        size_bytes="size",
        location=concat(lit(f"{landing}/"), "folder"),
    )


def _tables(warehouse: Warehouse) -> Iterator[tuple[str, Table]]:
    for layer in HadoopFolder(warehouse.spark, warehouse.root).names():
        for name in HadoopFolder(warehouse.spark, f"{warehouse.root}/{layer}").names():
            yield name, Table(warehouse.spark, f"{warehouse.root}/{layer}/{name}")


def _extract_segment_name(path_column: str) -> Column:
    return try_element_at(
        regexp_extract_all(path_column, lit(SEGMENT_PATTERN.pattern), 0), lit(-1)
    ).alias("piece")


def _find_superseded_data(warehouse: Warehouse) -> DataFrame:
    spark = warehouse.spark
    segments = [
        {
            "reason": "superseded" if name in catalog.LAYER_BY_TABLE else "replaced",
            "name": name,
            "location": folder,
        }
        for name, table in _tables(warehouse)
        for folder in table.superseded_folders()
        if HadoopFolder(spark, folder).exists()
    ]
    reader = spark.read.schema("unread int").option("recursiveFileLookup", True)
    rows_by_file = reader.parquet(
        *(segment["location"] for segment in segments)
    ).groupBy("_metadata.file_path", "_metadata.file_size")
    sizes_df = (
        rows_by_file.count()
        .groupBy(_extract_segment_name("file_path"))
        .agg(F.sum("count"), F.sum("file_size"))
    )
    segments_df = create_literal_df(
        spark, segments, "reason string, name string, location string"
    ).select("*", _extract_segment_name("location"))
    return (
        segments_df.join(
            sizes_df.toDF("piece", "item_count", "size_bytes"), "piece", "left"
        )
        .fillna(0)
        .drop("piece")
    )


def _find_abandoned_writes(
    warehouse: Warehouse, cutoff: datetime
) -> Iterator[DataFrame]:
    for name, table in _tables(warehouse):
        for folder in table.uncommitted_folders():
            totals_df = list_files(warehouse.spark, folder).agg(
                count("*").alias("item_count"),
                F.sum("file_ref.size").alias("size_bytes"),
                F.max("modified_at").alias("touched_at"),
            )
            labels = {
                "reason": lit("abandoned"),
                "name": lit(name),
                "location": lit(folder),
            }
            yield totals_df.filter(col("touched_at") < cutoff).drop(
                "touched_at"
            ).withColumns(labels)


def reclaimable_storage(
    warehouse: Warehouse,
    landing: str,
    now: datetime | None = None,
    retention: timedelta = RETENTION,
    inventory: str | None = None,
    abandoned_after: timedelta = ABANDONED_AFTER,
) -> DataFrame:
    """Write and return every `location` that can be deleted without affecting a current table or retained folder.

    `reason` is `expired` for a landing folder, `superseded` for an old segment of a staging, intermediate or mart
    table, `replaced` for an old segment of any other table, and `abandoned` for files left by an interrupted write.
    Abandoned writes are detected using the system clock, not `now`. `item_count` is a row count for `superseded`
    and `replaced` segments and a file count otherwise.
    """
    files_df = list_landing_with_expiry(warehouse.spark, landing, inventory)
    expired_df = _find_expired_folders(
        files_df, landing, (now or utc_now()) - retention
    )
    dfs = (
        expired_df,
        _find_superseded_data(warehouse),
        *_find_abandoned_writes(warehouse, utc_now() - abandoned_after),
    )
    reclaimable_df = warehouse.reclaimable.replace(union_all(dfs))
    for reason, item_count, size_bytes in (
        reclaimable_df.groupBy("reason").sum("item_count", "size_bytes").collect()
    ):
        log.info("%s: %d items in %d bytes", reason, item_count, size_bytes)
    return reclaimable_df
