"""Write web pages to WARC archives and read archives of any size in parallel splits.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so each task emits every
candidate record in its split with the offset of its successor. The real records are those reachable from the start
of the file. Pointer jumping finds them in a logarithmic number of steps, first within each split and then across
splits using joins. Each split is then read from its single verified entry point.
"""

from __future__ import annotations

import itertools
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clinlake.llm import warc_records as records
from clinlake.llm.rows import text_bytes
from clinlake.operators.columns import project
from clinlake.operators.joins import lookup_join
from clinlake.operators.parallel import estimate_task_count
from clinlake.sources.files import list_files, new_file, open_root
from clinlake.sources.hadoop import HadoopFolder
from clinlake.sources.scratch import materialize

SPLIT_BYTES = 4 * 2**20

# The `record_type` of the placeholder row emitted for the unreadable remainder of a file.
DAMAGED = "damaged"

_BATCH_BYTES = 4 * 2**20
_BYTES_PER_RECORD = 1024
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_FILE_START = -1
_RECORD_SCHEMA = (
    "file string, offset bigint, record_type string, url string, headers map<string, string>, payload binary, "
    "payload_bytes bigint, payload_digest string"
)


def _escape_header_value(value: str | None) -> str | None:
    return value and _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), value)


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    digest = records.payload_digest(payload)

    def make_record_id(page_id: str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {digest} {page_id}').urn}>"

    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(page["url"]) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": _escape_header_value(page["id"]),
        "Content-Type": "application/http;msgtype=response",
    }
    if original_id is None:
        return records.encode_record(
            headers, _HTTP_HEAD % len(payload) + payload, compress
        )
    headers["WARC-Profile"] = _REVISIT_PROFILE
    headers["WARC-Refers-To"] = make_record_id(original_id)
    headers["Refers-To-Page-ID"] = _escape_header_value(original_id)
    return records.encode_record(headers, _HTTP_HEAD % len(payload), compress)


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `original`, the id of the page a revisit refers to, or null. The lookup holds only duplicated digests."""
    hashed = pages.withColumn("digest", unhex(sha2("payload", 256)))
    groups = hashed.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    duplicates = groups.agg(
        F.min("id").alias("original"), F.count("*").alias("pages")
    ).where(col("pages") > 1)
    joined = lookup_join(
        hashed, materialize(duplicates.drop("pages"), "originals"), "digest"
    ).drop("digest")
    return joined.withColumn(
        "original", when(~col("original").eqNullSafe(col("id")), col("original"))
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Eagerly write one record per page to a new or empty `folder` and return each `file` with its `records` count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes the
    response record and the others become revisit records. The `Page-ID` and `Refers-To-Page-ID` headers store the
    ids. Null HTML is written as an empty payload and a null or empty URL as `about:blank`. Spaces and control
    characters in URLs are percent-encoded. Duplicate rows produce identical records, and a page with a null id is
    never the target of a revisit.

    Each task writes one file that becomes visible only when complete, so a retried task replaces its own output.
    """
    target = HadoopFolder(pages.sparkSession, folder)
    if target.count():
        raise FileExistsError(f"{folder} is not empty")
    uri = target.uri()
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, root = open_root(uri)
        name = f"pages-{TaskContext.get().partitionId():06d}.warc{'.gz' * compress}"
        count = 0
        with new_file(fs, f"{root}/{name}") as stream:
            for batch in itertools.chain([first_batch], batches):
                stream.write(
                    b"".join(
                        _encode_page_record(page, date, compress)
                        for page in batch.to_pylist()
                    )
                )
                count += batch.num_rows
        yield pa.record_batch({"file": [name], "records": [count]})

    rows = project(
        pages, id=id_column, url=make_valid_utf8(url), payload=text_bytes(html)
    )
    string_casts = {name: col(name).cast("string") for name in ("id", "original")}
    output_rows = _with_original_ids(rows, min_revisit_bytes).withColumns(string_casts)
    return materialize(
        output_rows.mapInArrow(write_partition, "file string, records bigint"),
        "archives",
    )


class _FileSplit:
    """A file's byte range from `start` to `end`, buffered in memory. Reads past the buffer use the stream."""

    def __init__(
        self, stream: pa.NativeFile, file: str, size: int, start: int, end: int
    ):
        self.file, self.start, self.end = file, start, end
        self._stream = stream
        self._size = size
        self._compressed = file.endswith(".gz")
        self._held = stream.read_at(
            min(end + records.MAX_MAGIC_BYTES, size) - start, start
        )

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        if length <= 0:
            return b""
        if offset + length <= self.start + len(self._held):
            return self._held[offset - self.start : offset - self.start + length]
        return self._stream.read_at(length, offset)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield (offset, successor offset) for each candidate record that starts in the split."""
        magic = records.GZIP_MAGIC if self._compressed else records.PLAIN_MAGIC
        parse = records.inflate if self._compressed else records.plain_extent
        for match in magic.finditer(self._held):
            offset = self.start + match.start()
            if offset < self.end and (parsed := parse(self._read, offset)):
                yield offset, parsed[1]

    def chain(self) -> Iterator[dict]:
        """Iterate over the records that start in the split. `start` must be a verified record boundary."""
        decoded = (
            self._members()
            if self._compressed
            else _iter_uncompressed_records(self._read, self.start, self.end)
        )
        return (
            {"file": self.file, "offset": offset, **record}
            for offset, record in decoded
        )

    def _members(self) -> Iterator[tuple[int, dict]]:
        offset = self.start
        while offset < self.end:
            if not (member := records.inflate(self._read, offset)):
                yield offset, {"record_type": DAMAGED}
                return
            content, next_offset = member
            for _, record in _iter_uncompressed_records(
                _make_bytes_reader(content), 0, len(content)
            ):
                yield offset, record
            offset = next_offset


def _make_bytes_reader(content: bytes) -> records.ReadFn:
    return lambda offset, length: content[offset : offset + length]


def _iter_uncompressed_records(
    read: records.ReadFn, offset: int, end: int
) -> Iterator[tuple[int, dict]]:
    while offset < end:
        record, next_offset = records.decode_record(read, offset) or (
            {"record_type": DAMAGED},
            end,
        )
        yield offset, record
        offset = next_offset


def _open_splits(uri: str, batches: Iterable[pa.RecordBatch]) -> Iterator[_FileSplit]:
    fs, root = open_root(uri)
    for split in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{split['file']}") as stream:
            yield _FileSplit(stream, **split)


def _link_candidates(split: _FileSplit) -> pa.RecordBatch:
    """Return each candidate with its `successor` and `exit`: the offset where its chain leaves the split, or null."""
    offsets, successors = np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
    next_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    tail_indices = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    while (tail_indices != tail_indices[tail_indices]).any():
        tail_indices = tail_indices[tail_indices]
    exit_offsets = pa.array(
        successors[tail_indices], mask=successors[tail_indices] < split.end
    )
    file_names = pa.repeat(split.file, len(offsets))
    return pa.record_batch(
        {
            "file": file_names,
            "offset": offsets,
            "successor": successors,
            "exit": exit_offsets,
        }
    )


def _find_split_entry_points(
    archives: DataFrame, candidates: DataFrame, max_splits_per_file: int
) -> DataFrame:
    """Return the `file` and `start` offset at which the record chain from the start of a file enters each split."""
    file_starts = project(archives, file="file", offset=lit(_FILE_START), exit=lit(0))
    split_exits = materialize(
        candidates.where(col("exit").isNotNull()).drop("successor"), "candidates"
    )
    targets = project(
        file_starts.unionByName(split_exits), file="file", offset="exit"
    ).distinct()
    pointers = file_starts.unionByName(
        split_exits.join(targets, ["file", "offset"], "left_semi")
    )
    is_reachable = col("offset") == _FILE_START
    # Pointer jumping: each iteration doubles every pointer's span, and with it the number of known entry points.
    for _ in range((max_splits_per_file - 1).bit_length()):
        joined = pointers.join(
            pointers.toDF("file", "exit", "beyond"), ["file", "exit"]
        )
        next_pointers = project(joined, file="file", offset="offset", exit="beyond")
        pointers = materialize(
            pointers.where(is_reachable).unionByName(next_pointers), "pointers"
        )
    return project(pointers.where(is_reachable), file="file", start="exit")


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files under `folder`. An empty or missing folder produces no rows.

    Returns `file`, `offset`, `record_type`, `url`, `headers` (keyed by lowercase name), `payload` (without HTTP
    headers), `payload_bytes` and `payload_digest` (base32 SHA-1). Revisit records have a null payload and report the
    size and digest declared in their headers. If a file is truncated or corrupt, a single `damaged` row marks the
    offset and replaces the remaining records, which can no longer be distinguished from payload.
    """
    uri = HadoopFolder(spark, folder).uri()
    files = list_files(spark, folder).where(
        col("key").rlike(r"\.warc(\.gz)?$") & (col("file_ref.size") > 0)
    )
    archives = project(files, file="key", size="file_ref.size")
    total_bytes, max_file_bytes = archives.agg(F.sum("size"), F.max("size")).first()
    num_partitions = estimate_task_count(spark, total_bytes or 0)
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def build_splits(split_starts: DataFrame) -> DataFrame:
        end = least(col("start") - col("start") % split_bytes + split_bytes, "size")
        return split_starts.select(
            "file", "size", "start", end.alias("end")
        ).repartition(num_partitions)

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_link_candidates, _open_splits(uri, batches))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for record in itertools.chain.from_iterable(
            split.chain() for split in _open_splits(uri, batches)
        ):
            buffer.append(record)
            buffer_bytes += len(record.get("payload", b"")) + _BYTES_PER_RECORD
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    start_offsets = explode(
        sequence(lit(0).cast("bigint"), col("size") - 1, lit(split_bytes))
    )
    splits = build_splits(archives.withColumn("start", start_offsets))
    candidates = splits.mapInArrow(
        scan_splits, "file string, offset bigint, successor bigint, exit bigint"
    )
    entry_points = _find_split_entry_points(
        archives, candidates, math.ceil((max_file_bytes or 1) / split_bytes)
    )
    valid_entry_points = entry_points.join(archives, "file").where(
        col("start") < col("size")
    )
    return build_splits(valid_entry_points).mapInArrow(read_splits, _RECORD_SCHEMA)
