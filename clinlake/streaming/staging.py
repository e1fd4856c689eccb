"""Streaming upserts from raw bundles into staging tables."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from clinlake.models.resources import (
    Flattener,
    flatten_versions,
    get_latest_staging_rows,
)
from clinlake.sources.tables import KeyedTable
from clinlake.streaming import streams


def get_versioned_table(
    spark: SparkSession, location: str, flattener: Flattener
) -> KeyedTable:
    """Return a staging table that tracks row versions, so late-arriving older rows never overwrite newer ones."""
    return KeyedTable(spark, location, version=flattener.version)


def start_upserting(
    raw_stream: streams.Stream,
    flattener: Flattener,
    table: KeyedTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch by id into a table from `get_versioned_table`. Arrival order does not matter."""
    versions_stream = raw_stream.transform(lambda df: flatten_versions(df, [flattener]))
    return streams.start(
        versions_stream,
        lambda batch_df: table.merge(get_latest_staging_rows(batch_df, flattener)),
        checkpoint,
        every,
    )
