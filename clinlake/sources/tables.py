"""Parquet tables with atomic writes.

Each write goes to a new subfolder (a segment) and is committed by creating a file of the same name in `_commits`.
A job that fails midway therefore leaves the table unchanged, and a DataFrame read earlier keeps its snapshot.
Nothing is ever overwritten or deleted. A table supports one writer at a time.

A commit file has one line per added segment. A compaction commit also has one line, prefixed with
`REPLACED_MARKER`, for each segment that it replaces.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod
from pyspark.sql.types import StructType

from clinlake.functions.clock import utc_date
from clinlake.operators.joins import lookup_join
from clinlake.operators.latest import get_latest_records
from clinlake.session import unsorted_writes
from clinlake.sources.hadoop import HadoopFolder
from clinlake.sources.literals import typed_literal

COMMITS_DIR = "_commits"
REPLACED_MARKER = "-"
ORIGIN = "000000000-origin"

# Matches a segment's folder name, followed by a `load_date` partition if it was compacted by day.
SEGMENT_PATTERN = re.compile(r"\d{9}-[0-9a-f]{8}-[a-z]+(?:/load_date=[^/]+)?")

_WHOLE = "whole"
_ADDED = "added"
_FOLDED = "folded"
_COMPACTED = "compacted"

# A keyed table is rewritten once its pending changes reach this fraction of the base size.
_REWRITE_THRESHOLD = 0.2

# JSON compresses about 10x, so this produces files of roughly 100 MB.
COMPACT_FILE_BYTES = 2**30


class Table:
    """A table that supports overwrite and append. With a `schema`, it reads as empty before its first write."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        if partition_by and schema is None:
            raise ValueError("a partitioned table needs a declared schema")
        self.spark = spark
        self.location = location
        self._schema = schema
        self._partition_by = list(partition_by)
        self._commits = HadoopFolder(spark, f"{location}/{COMMITS_DIR}")

    def adopt(self, source_location: str) -> None:
        """Initialize a new table as a shallow clone of existing Parquet data. The source files are never modified."""
        if not self.exists():
            self._commits.write_text(
                ORIGIN, HadoopFolder(self.spark, source_location).uri()
            )

    def folders(self) -> list[str]:
        """Return the Parquet folders in the current snapshot, oldest first."""
        return self._locate(self._pieces()[0])

    def superseded_folders(self) -> list[str]:
        """Return the folders replaced by later writes, for storage-level cleanup once their readers have finished."""
        active, committed = self._pieces()
        return self._locate(sorted(committed - {ORIGIN, *active}))

    def uncommitted_folders(self) -> list[str]:
        """Return the folders of aborted or in-progress writes."""
        segments = filter(
            SEGMENT_PATTERN.fullmatch, HadoopFolder(self.spark, self.location).names()
        )
        return self._locate(sorted(set(segments) - set(self._commits.names())))

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._commits.count() > 0

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._scan(self.folders())

    def read_last(self) -> DataFrame:
        """Read the latest append. The result may also include rows from other appends that were compacted."""
        active = [segment for segment in self._pieces()[0] if segment != ORIGIN]
        commits = [segment.partition("/")[0] for segment in active]
        latest_commits = {
            commit.rpartition("-")[2]: commit for commit in commits
        }.values()
        return self._scan(
            self._locate(
                segment
                for segment, commit in zip(active, commits)
                if commit in latest_commits
            )
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema with `rows` and return a scan of the written data."""
        written_df = self._write(rows, _WHOLE)
        self._schema = written_df.schema
        return written_df

    def append(self, rows: DataFrame) -> DataFrame:
        """Append `rows` and return a scan of the written data."""
        return self._write(rows, _ADDED)

    def _pieces(self) -> tuple[list[str], set[str]]:
        """Replay the commit log and return the active segments, oldest first, and all segments ever committed."""
        active, committed, replaced = [], set(), set()
        for name in self._commits.names():
            if name.endswith(_WHOLE):
                active = []
            elif name.endswith(_FOLDED):
                active = active[:1]
            for line in (
                self._commits.read_text(name).splitlines()
                if name.endswith(_COMPACTED)
                else [name]
            ):
                if line.startswith(REPLACED_MARKER):
                    replaced.add(line.removeprefix(REPLACED_MARKER))
                else:
                    active.append(line)
                    committed.add(line)
        return [segment for segment in active if segment not in replaced], committed

    def _locate(self, segments: Iterable[str]) -> list[str]:
        return [
            (
                self._commits.read_text(name)
                if name == ORIGIN
                else f"{self.location}/{name}"
            )
            for name in segments
        ]

    def _scan(
        self, folders: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = self._schema if schema is None else schema
        if folders:
            reader = (
                self.spark.read if schema is None else self.spark.read.schema(schema)
            )
            # This option allows partition discovery across multiple root folders.
            return reader.option("ignoreInvalidPartitionPaths", True).parquet(*folders)
        if schema is None:
            raise FileNotFoundError(f"no table at {self.location}")
        return self.spark.createDataFrame([], schema).limit(0)

    def _new_name(self, commit_type: str) -> str:
        return f"{self._commits.count() + 1:09d}-{uuid.uuid4().hex[:8]}-{commit_type}"

    def _write(self, rows: DataFrame, commit_type: str) -> DataFrame:
        name = self._new_name(commit_type)
        folder = f"{self.location}/{name}"
        if self._partition_by:
            rows = rows.hint("rebalance", *self._partition_by)
        rows.write.parquet(folder, partitionBy=self._partition_by, compression="zstd")
        self._commits.write_text(name, name)
        return self._scan([folder], rows.schema)

    def _commit_compaction(
        self, name: str, added: Iterable[str], replaced: Sequence[str]
    ) -> list[str]:
        if not set(replaced) <= set(self._pieces()[0]):
            raise RuntimeError("another compaction of the table finished first")
        self._commits.write_text(
            name,
            "\n".join([*added, *(REPLACED_MARKER + segment for segment in replaced)]),
        )
        return self._locate(segment for segment in replaced if segment != ORIGIN)


class LogTable(Table):
    """A table to which every run appends a few rows."""

    def compact(self) -> list[str]:
        """Compact the appends since the last compaction into one segment and return the superseded folders.

        No rows change and no files are deleted. This can run concurrently with the writer, as it only replaces the
        segments it read.
        """
        uncompacted = [
            segment for segment in self._pieces()[0] if segment.endswith(_ADDED)
        ]
        if len(uncompacted) < 2:
            return []
        name = self._new_name(_COMPACTED)
        self._scan(self._locate(uncompacted)).hint("rebalance").write.parquet(
            f"{self.location}/{name}", compression="zstd"
        )
        return self._commit_compaction(name, [name], uncompacted)


class RawTable(Table):
    """The table of ingested files. Frequent appends create many small segments, which `compact` repartitions by day."""

    def read_after(self, cutoff: datetime) -> DataFrame:
        """Read the rows loaded after `cutoff`, pruning the compacted partitions of earlier days."""
        min_partition = f"load_date={cutoff.astimezone(timezone.utc).date()}"
        segments = (
            name
            for name in self._pieces()[0]
            if (_get_day_partition(name) or min_partition) >= min_partition
        )
        return self._scan(self._locate(segments)).filter(col("loaded_at") > cutoff)

    def compact(self, file_bytes: int = COMPACT_FILE_BYTES) -> list[str]:
        """Compact each UTC day of `loaded_at` that has new rows into a partition and return the superseded folders.

        Each output file holds about `file_bytes` of bundle text. No rows change and no files are deleted. This can
        run concurrently with the loader, as it only replaces the segments it read. Rows are written unsorted, so
        task memory does not depend on the size of a day or on `file_bytes`.
        """
        active = self._pieces()[0]
        if not (
            uncompacted := [
                segment for segment in active if not _get_day_partition(segment)
            ]
        ):
            return []
        day = coalesce(utc_date("loaded_at").cast("string"), lit("unknown")).alias(
            "load_date"
        )
        affected_partitions = {
            f"load_date={row[0]}"
            for row in self._scan(self._locate(uncompacted))
            .select(day)
            .distinct()
            .collect()
        }
        segments = uncompacted + [
            segment
            for segment in active
            if _get_day_partition(segment) in affected_partitions
        ]
        df = self._scan(self._locate(segments))

        # One row per day is safe to collect. Rows are hashed by source position so that duplicates spread evenly too.
        day_sizes = sorted(
            df.groupBy(day).agg(F.sum(octet_length("bundle_data"))).collect()
        )
        file_counts = {
            name: math.ceil((size or 1) / file_bytes) for name, size in day_sizes
        }
        offsets = accumulate(file_counts.values(), initial=0)
        id_ranges = {
            name: {"first": offset, "files": count}
            for (name, count), offset in zip(file_counts.items(), offsets)
        }
        id_range = typed_literal(
            id_ranges, "map<string, struct<first: int, files: int>>"
        )[day]
        file_id = id_range["first"] + pmod(
            F.hash("_metadata.file_path", "_metadata.row_index"), id_range["files"]
        )
        output_df = df.select("*", day, file_id.alias("file")).repartitionById(
            sum(file_counts.values()) or 1, "file"
        )

        name = self._new_name(_COMPACTED)
        with unsorted_writes(self.spark, 1):
            output_df.drop("file").write.parquet(
                f"{self.location}/{name}", partitionBy="load_date", compression="zstd"
            )
        return self._commit_compaction(
            name,
            (f"{name}/load_date={load_date}" for load_date in file_counts),
            segments,
        )


def _get_day_partition(segment: str) -> str:
    """Return `load_date=<day>` for a segment compacted by day, or an empty string otherwise."""
    return segment.partition("/")[2]


class KeyedTable(Table):
    """A merge-on-read table that supports upserts by `key`.

    A change replaces all stored rows with the same key, unless a stored row is newer by the `version` columns.
    A merge writes only a delta, and reads apply the deltas to the base (the last full write). When more than
    `fold_after` deltas are pending, they are compacted into one, or into the base once they are large enough.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str] = ("id",),
        version: Sequence[str] = (),
        fold_after: int = 16,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, location, schema, partition_by)
        self.key = list(key)
        self._version = list(version)
        self._fold_after = fold_after

    def read(self) -> DataFrame:
        """Read the current snapshot with pending changes applied."""
        folders = self.folders()
        base_df = self._scan(folders[:1])
        return (
            base_df
            if len(folders) <= 1
            else self._overlay(base_df, self._pending(folders[1:], base_df.schema))
        )

    def read_written(self) -> DataFrame:
        """Scan the base and deltas unmerged. This includes superseded rows but is enough to find keys and maxima."""
        return self._scan(self.folders())

    def with_changes(self, changes_df: DataFrame) -> DataFrame:
        """Preview a merge without writing. The result has the schema of `changes_df`; new columns default to null."""
        if not self.exists():
            return changes_df
        current_df = self.read()
        columns = [
            (col(field.name) if field.name in current_df.columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in changes_df.schema
        ]
        return self._overlay(current_df.select(*columns), changes_df)

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert `changes_df`, which must have one row per key. This operation is idempotent."""
        folders = self.folders()
        if not folders or self._scan(folders[:1]).dtypes != changes_df.dtypes:
            self.replace(self.with_changes(changes_df))
            return
        self.append(changes_df)
        if len(folders) > self._fold_after:
            self._fold(changes_df.schema)

    def _fold(self, schema: StructType) -> None:
        folders = self.folders()
        base_size, *delta_sizes = (
            HadoopFolder(self.spark, folder).size() for folder in folders
        )
        if sum(delta_sizes) >= base_size * _REWRITE_THRESHOLD:
            self.replace(self.read())
        else:
            self._write(self._pending(folders[1:], schema), _FOLDED)

    def _pending(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        changes_df = self._scan(folders, schema)
        return (
            changes_df
            if len(folders) == 1
            else get_latest_records(
                changes_df, self.key, [*self._version, "_metadata.file_path"]
            )
        )

    def _overlay(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        keys_df = changes_df.select(*self.key)
        if self._version:
            matched_df = lookup_join(base_df, keys_df, self.key, "left_semi")
            changes_df = get_latest_records(
                changes_df.unionByName(matched_df), self.key, self._version
            )
        return changes_df.unionByName(
            lookup_join(base_df, keys_df, self.key, "left_anti")
        )
