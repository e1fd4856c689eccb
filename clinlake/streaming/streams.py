"""File-based streaming sources and helpers for starting streaming queries."""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clinlake.session import configure_session
from clinlake.sources.hadoop import HadoopFolder
from clinlake.sources.inputs import RAW_BUNDLES_SCHEMA, is_packed
from clinlake.sources.scratch import scratch_scope
from clinlake.sources.tables import COMMITS_DIR, ORIGIN, REPLACED_MARKER

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Default micro-batch limits, so that a large backlog is processed incrementally.
BATCH_BYTES = 64 * 2**30
COMMITS_PER_BATCH = 300


def _build_file_source_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Build file source options. Spark's default `maxFileAge` would skip files a week older than the newest one."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BATCH_BYTES}
    )
    return {"maxFileAge": "36500d", "recursiveFileLookup": "true", **rate_limit}


def parquet_stream(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from the Parquet files at or under `location` as they arrive."""
    # Use a glob pattern so that the location can also be a single file.
    parent, name = posixpath.split(location.rstrip("/"))
    reader = (
        configure_session(spark)
        .readStream.schema(schema)
        .options(**_build_file_source_options(files_per_batch))
    )
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))


@dataclass(frozen=True)
class TableStream:
    """A stream of a table's `commits`, with a `rows` function that reads the data for each micro-batch of commits."""

    commits: DataFrame
    rows: Callable[[DataFrame], DataFrame]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> TableStream:
        """Apply `func` to the rows of each micro-batch."""
        return TableStream(self.commits, lambda commits_df: func(self.rows(commits_df)))

    def select(self, *columns: Column | str) -> TableStream:
        """Select `columns` from the rows of each micro-batch."""
        return self.transform(lambda df: df.select(*columns))


Stream = DataFrame | TableStream


def _get_added_folders(spark: SparkSession, location: str, commit: str) -> list[str]:
    """Return the folders added by a commit. A compaction adds none, unless a folder it replaced has been deleted."""
    lines = commit.splitlines()
    replaced = [
        line.removeprefix(REPLACED_MARKER)
        for line in lines
        if line.startswith(REPLACED_MARKER)
    ]
    if replaced and all(
        folder == ORIGIN or HadoopFolder(spark, f"{location}/{folder}").exists()
        for folder in replaced
    ):
        return []
    added = (
        line if ":/" in line else f"{location}/{line}"
        for line in lines
        if not line.startswith(REPLACED_MARKER)
    )
    return [folder for folder in added if HadoopFolder(spark, folder).exists()]


def table_stream(
    spark: SparkSession,
    location: str,
    schema: str,
    commits_per_batch: int | None = None,
) -> TableStream:
    """Stream a `Table`'s rows as they are committed, including adopted data. Delivery is at-least-once."""

    def read_added_rows(commits_df: DataFrame) -> DataFrame:
        # Safe to collect: the number of commits per trigger is bounded.
        folders = [
            folder
            for (commit,) in commits_df.collect()
            for folder in _get_added_folders(spark, location, commit)
        ]
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    reader = configure_session(spark).readStream.options(
        **_build_file_source_options(commits_per_batch or COMMITS_PER_BATCH)
    )
    return TableStream(
        reader.text(f"{location}/{{{COMMITS_DIR}}}", wholetext=True), read_added_rows
    )


def read_raw_stream(
    spark: SparkSession, location: str, per_batch: int | None = None
) -> Stream:
    """Stream raw bundles from a warehouse's raw table or from plain Parquet, depending on the path name.

    `per_batch` limits the commits (for a table) or files (for Parquet) in each micro-batch.
    """
    return (parquet_stream if is_packed(location) else table_stream)(
        spark, location, RAW_BUNDLES_SCHEMA, per_batch
    )


def deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming `dropDuplicates` has no map-side deduplication, so it would shuffle every copy of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def start(
    stream: Stream,
    handler: Callable[[DataFrame], None],
    checkpoint: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch, cached during the call so it is read and parsed once."""
    source_df, read_rows = (
        (stream.commits, stream.rows)
        if isinstance(stream, TableStream)
        else (stream, lambda df: df)
    )

    def process_batch(source_batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = read_rows(source_batch_df).persist()
        try:
            with scratch_scope():
                handler(batch_df)
        finally:
            batch_df.unpersist()

    writer = (
        source_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
    )
    return (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    ).start()
