"""List, read and write whole files in a directory tree on the executors.

Spark's file sources skip empty files and names that start with `.` or `_`, and its writers choose their own file
names. Landing folders and buckets need those files and explicit names, so all I/O goes through Arrow's file systems
(local or mounted, HDFS, S3, GCS, Azure). A file's `key` is its path relative to the root. Modification times are
truncated to milliseconds to match Spark's built-in sources.
"""

from __future__ import annotations

import itertools
import os
import posixpath
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    isnotnull,
    lit,
    struct,
    timestamp_millis,
    unix_micros,
    when,
)

from clinlake.operators.columns import project
from clinlake.operators.joins import union_all
from clinlake.operators.parallel import estimate_task_count
from clinlake.sources.hadoop import HadoopFolder
from clinlake.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Top-level folder that holds a tree's metadata tables. It is excluded from listings.
METADATA_DIR = "_clinlake"

# Approximate cost of opening a file or listing a folder, as the bytes a task could process in the same time.
_BYTES_PER_REQUEST = 16 * 2**10
_MAX_CONCURRENT_REQUESTS = 16
_NAMES_PER_BATCH = 10_000
_OBJECT_STORES = ("s3", "gcs", "abfs")
_LISTING_SCHEMA = "key string, is_folder boolean, size bigint, modified_millis bigint"


def open_root(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `HadoopFolder.uri` to an Arrow file system and path, for use inside a task."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    files, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{quote(rest, safe='/:@')}"
    )
    return files, root.rstrip("/")


def _map_requests(is_local: bool, request_fn: Callable, *iterables: Iterable) -> list:
    """Call `request_fn` once per row, using a thread pool on remote file systems to hide network latency."""
    if is_local:
        return list(map(request_fn, *iterables))
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(request_fn, *iterables))


def _to_listing_batch(found: list[fs.FileInfo], root: str) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": pa.array(
                [info.path[len(root) + 1 :] for info in found], pa.string()
            ),
            "is_folder": pa.array(
                [info.type == fs.FileType.Directory for info in found], pa.bool_()
            ),
            "size": pa.array([info.size for info in found], pa.int64()),
            "modified_millis": pa.array(
                [(info.mtime_ns or 0) // 10**6 for info in found], pa.int64()
            ),
        }
    )


def _list_children(folders_df: DataFrame, uri: str) -> DataFrame:
    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_root(uri)

        def list_folder(key: str) -> list[fs.FileInfo]:
            return filesystem.get_file_info(
                fs.FileSelector(f"{root}/{key}".rstrip("/"), allow_not_found=True)
            )

        for batch in batches:
            listings = _map_requests(
                filesystem.type_name == "local", list_folder, batch["key"].to_pylist()
            )
            file_infos = itertools.chain.from_iterable(listings)
            while chunk := list(itertools.islice(file_infos, _NAMES_PER_BATCH)):
                yield _to_listing_batch(chunk, root)

    return (
        folders_df.select("key")
        .mapInArrow(list_partition, _LISTING_SCHEMA)
        .filter(col("key") != METADATA_DIR)
    )


def file_ref(root_uri: str) -> Column:
    """Build the struct that `with_file_text` uses to open a file, from the row's `key` and `size` columns."""
    return struct(lit(root_uri).alias("root"), "key", "size")


def list_files(spark: SparkSession, root: str, under: str = "") -> DataFrame:
    """Recursively list the subfolder `under`, returning `key`, `modified_at` and a `file_ref` for `with_file_text`.

    The listing is eager and breadth-first. Folders at the same depth are listed in parallel.
    """
    uri = HadoopFolder(spark, root).uri()
    folders_df = spark.range(1, numPartitions=1).select(
        lit(under.strip("/")).alias("key")
    )
    level_dfs = []
    while True:
        level_dfs.append(materialize(_list_children(folders_df, uri), "listing"))
        folders_df = level_dfs[-1].filter("is_folder")
        if not (folder_count := folders_df.count()):
            break
        folders_df = folders_df.repartition(
            estimate_task_count(spark, folder_count * _BYTES_PER_REQUEST), "key"
        )
    return project(
        union_all(level_dfs).filter(~col("is_folder")),
        key="key",
        modified_at=timestamp_millis("modified_millis"),
        file_ref=file_ref(uri),
    )


def _read_contents(roots: pa.Array, keys: pa.Array) -> pa.Array:
    resolved_roots = {root: open_root(root) for root in roots.unique().to_pylist()}

    def read_file(root: str, key: str) -> bytes:
        filesystem, base_path = resolved_roots[root]
        with filesystem.open_input_stream(
            f"{base_path}/{key}", compression=None
        ) as stream:
            return stream.read()

    is_local = all(
        filesystem.type_name == "local" for filesystem, _ in resolved_roots.values()
    )
    return pa.array(
        _map_requests(is_local, read_file, roots.to_pylist(), keys.to_pylist()),
        pa.binary(),
    )


def with_file_text(listing_df: DataFrame) -> DataFrame:
    """Read each referenced file into `file_text` and drop `file_ref`. This is a no-op without a `file_ref` column.

    Filter the listing first so that only the required files are opened.
    """
    if "file_ref" not in listing_df.columns:
        return listing_df
    files_df = materialize(listing_df, "wanted")
    cost_bytes = (
        files_df.agg(F.sum(col("file_ref.size") + _BYTES_PER_REQUEST)).first()[0] or 0
    )
    content = arrow_udf(_read_contents, "binary")("file_ref.root", "file_ref.key")
    repartitioned_df = files_df.repartition(
        estimate_task_count(files_df.sparkSession, cost_bytes), "file_ref.key"
    )
    return repartitioned_df.withColumn("file_text", content.cast("string")).drop(
        "file_ref"
    )


@contextmanager
def new_file(
    files: fs.FileSystem, path: str, modified_micros: int | None = None
) -> Iterator[pa.NativeFile]:
    """Yield an output stream whose content replaces the file at `path` once the write completes."""
    # Object store uploads only become visible when complete; other file systems need a temporary file and a rename.
    if files.type_name in _OBJECT_STORES:
        with files.open_output_stream(path, compression=None) as stream:
            yield stream
        return
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.partial"
    files.create_dir(posixpath.dirname(path))
    stream = files.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
        if modified_micros is not None and files.type_name == "local":
            os.utime(temp_path, ns=(modified_micros * 1000, modified_micros * 1000))
        files.move(temp_path, path)
    except Exception:
        files.delete_file(temp_path)
        raise


def _write_file(
    files: fs.FileSystem,
    root: str,
    key: str,
    content: bytes | None,
    modified_micros: int | None,
) -> int:
    """Write one file and return its modification time in milliseconds, as reported by the file system."""
    key_parts = key.split("/")
    if key_parts[0] == METADATA_DIR or any(
        part in ("", ".", "..") for part in key_parts
    ):
        raise ValueError("the key does not name a file below the root")
    if content is None:
        raise ValueError("there is no content to write")
    path = f"{root}/{key}"
    with new_file(files, path, modified_micros) as stream:
        stream.write(content)
    return files.get_file_info(path).mtime_ns // 10**6


def write_files(
    rows: DataFrame,
    root: str,
    key: Column,
    text: Column,
    keep_cols: Iterable[Column | str],
    modified_at: Column | None = None,
) -> DataFrame:
    """Eagerly write one file per row and return `keep_cols` with either an `error` or a `written` struct.

    `written` holds the file's `key`, `size` and `stored_at`, the modification time that a listing reports. Rows with
    a null `key` write nothing. Existing files are overwritten, so task retries are idempotent. The modification time
    is set to `modified_at` where the file system supports it.
    """
    uri = HadoopFolder(rows.sparkSession, root).uri()
    result_type = pa.struct(
        {
            "error": pa.string(),
            "key": pa.string(),
            "size": pa.int64(),
            "millis": pa.int64(),
        }
    )

    def write_batch(
        keys: pa.Array, contents: pa.Array, modified_times: pa.Array
    ) -> pa.Array:
        filesystem, base_path = open_root(uri)

        def write_row(
            file_key: str | None, content: bytes | None, micros: int | None
        ) -> dict:
            if file_key is None:
                return {}
            try:
                millis = _write_file(filesystem, base_path, file_key, content, micros)
            except (OSError, ValueError) as error:
                return {"error": f"{file_key}: {error}"}
            return {"key": file_key, "size": len(content), "millis": millis}

        arguments = keys.to_pylist(), contents.to_pylist(), modified_times.to_pylist()
        return pa.array(
            _map_requests(filesystem.type_name == "local", write_row, *arguments),
            result_type,
        )

    micros = (
        lit(None).cast("bigint") if modified_at is None else unix_micros(modified_at)
    )
    write_udf = arrow_udf(
        write_batch, "error string, key string, size bigint, millis bigint"
    ).asNondeterministic()
    results_df = materialize(
        rows.select(
            *keep_cols, write_udf(key, text.cast("binary"), micros).alias("receipt")
        ),
        "receipts",
    )
    written = struct(
        "receipt.key",
        "receipt.size",
        timestamp_millis("receipt.millis").alias("stored_at"),
    )
    result_cols = {
        "written": when(isnotnull("receipt.key"), written),
        "error": col("receipt.error"),
    }
    return results_df.withColumns(result_cols).drop("receipt")
