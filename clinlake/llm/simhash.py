"""SimHash near-duplicate detection using an inverted index of positional bytes and count filtering.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d bytes. The index maps each (position, byte)
to a posting list of fingerprints. Pairs that share at least 8 - d posting lists become candidates, and their exact
Hamming distance is then verified.

A global index would have only 2,048 posting lists, each growing with the corpus, so the index is sharded. This loses
no matches: a pair with 8 - d equal bytes has at least ceil((8 - d) / 2) of them in one half of the fingerprint, and
every combination of that many bytes from one half is a shard key. For d = 3, each fingerprint belongs to eight shards
with 24-bit keys. Fingerprints are deduplicated before indexing, oversized shards are split into tiles, and each task
emits a spanning forest of its edges rather than all matching pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    xxhash64,
)

from clinlake.llm.rows import row_key, text_bytes, temp_column_name
from clinlake.operators.components import label_components, merge_roots
from clinlake.operators.joins import lookup_join
from clinlake.sources.scratch import materialize

TILE_SIZE = 4096

_SEED = 42
_FINGERPRINT_BYTES = 8
_HASHES_PER_BATCH = 2**15
_HITS_PER_BATCH = 2**20


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(width))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: str, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash fingerprint of a text column as a bigint.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes (seed 42). Text is ASCII-lowercased and
    split on ASCII whitespace. The words of a shingle are joined by a space, and shingles are weighted by frequency.
    A text with fewer than `shingle_words` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(value, shingle_words) for value in texts.to_pylist()
        )
        return pa.array(np.frombuffer(packed, np.int64))

    return arrow_udf(fingerprint_batch, "bigint")(text_bytes(text))


def _shard_masks(max_distance: int) -> list[int]:
    key_bytes = math.ceil((_FINGERPRINT_BYTES - max_distance) / 2)
    subsets = (
        subset
        for half in (range(4), range(4, 8))
        for subset in itertools.combinations(half, key_bytes)
    )
    masks = (
        bytes(255 * (position in subset) for position in range(_FINGERPRINT_BYTES))
        for subset in subsets
    )
    return [int.from_bytes(mask, "little", signed=True) for mask in masks]


def _build_tiles(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Group fingerprints into tiles whose `members` share the same shard key under `mask`.

    Oversized shards are hash-partitioned into blocks, with one tile per pair of blocks.
    """
    masks = array(*(lit(mask).cast("bigint") for mask in _shard_masks(max_distance)))
    entries = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    entries = entries.withColumn("shard", col("fingerprint").bitwiseAND(col("mask")))
    block_counts = entries.groupBy("mask", "shard").agg(
        ceil(count("*") / tile_size).alias("blocks")
    )
    oversized = materialize(block_counts.filter(col("blocks") > 1), "crowded-shards")

    num_blocks = coalesce("blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), num_blocks)
    replicated = lookup_join(entries, oversized, ["mask", "shard"]).withColumn(
        "other", explode(sequence(lit(0), num_blocks - 1))
    )
    tiled = replicated.withColumn(
        "tile", least(block_id, "other") * num_blocks + greatest(block_id, "other")
    )
    grouped = tiled.groupBy("shard", "mask", "tile").agg(
        collect_list("fingerprint").alias("members")
    )
    return grouped.filter(size("members") > 1).select("mask", "members")


class _Postings:
    """Posting lists for one byte position across a batch of tiles. Tiles keyed on that position produce no hits."""

    def __init__(
        self, tile_ids: np.ndarray, byte_values: np.ndarray, is_key_byte: np.ndarray
    ):
        posting_keys = tile_ids * 256 + byte_values
        self._members = np.argsort(posting_keys, kind="stable")
        self._after = np.argsort(self._members) + 1
        ends = np.searchsorted(posting_keys[self._members], posting_keys, side="right")
        self.followers = np.where(is_key_byte, 0, ends - self._after)

    def hits(self, probes: np.ndarray) -> np.ndarray:
        """Pair each probe with every later member of its posting list, encoded as probe * member count + member."""
        counts = self.followers[probes]
        indices = np.repeat(
            self._after[probes] - (np.cumsum(counts) - counts), counts
        ) + np.arange(counts.sum())
        return np.repeat(probes, counts) * len(self._members) + self._members[indices]


def _link_tiles(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    members = tiles["members"].flatten().to_numpy()
    tile_ids = tiles["members"].value_parent_indices().to_numpy()
    byte_values = members.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
    is_key_byte = (
        tiles["mask"]
        .to_numpy()[tile_ids]
        .view(np.uint8)
        .reshape(-1, _FINGERPRINT_BYTES)
        > 0
    )
    index = [
        _Postings(tile_ids, byte_values[:, pos], is_key_byte[:, pos])
        for pos in range(_FINGERPRINT_BYTES)
    ]
    key_bytes = is_key_byte.sum(axis=1)

    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    batch_ids = (
        np.cumsum(sum(postings.followers for postings in index)) // _HITS_PER_BATCH
    )
    for probes in np.split(
        np.arange(len(members)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        pairs, hit_counts = np.unique(
            np.concatenate([postings.hits(probes) for postings in index]),
            return_counts=True,
        )
        is_candidate = (
            hit_counts + key_bytes[pairs // len(members)]
            >= _FINGERPRINT_BYTES - max_distance
        )
        left, right = np.divmod(pairs[is_candidate], len(members))
        is_match = (
            np.bitwise_count((members[left] ^ members[right]).view(np.uint64))
            <= max_distance
        )
        roots = merge_roots(roots, node_ids[left[is_match]], node_ids[right[is_match]])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values.

    The edges produce the same connected components as linking every pair within Hamming distance `max_distance`.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "count filtering over eight bytes covers distances from 0 to 6"
        )

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_link_tiles(tiles, max_distance) for tiles in batches if tiles.num_rows)

    return _build_tiles(fingerprints, max_distance, tile_size).mapInArrow(
        link_batches, "a bigint, b bigint"
    )


def _cluster_documents(
    documents: DataFrame,
    id_column: str,
    text: str,
    shingle_words: int,
    max_distance: int,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cluster near-duplicate documents into connected components.

    Returns three DataFrames: each row's `key` and `fingerprint`, each fingerprint's `component`, and each
    component's representative key (`first`).
    """
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    rows = materialize(
        documents.select(row_key(id_column, text).alias("key"), fingerprint),
        "fingerprints",
    )
    sort_key = struct(col("key.id").isNull().alias("anonymous"), "key")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("rank")),
        "distinct-fingerprints",
    )
    labelled = label_components(
        distinct, "fingerprint", link_fingerprints(distinct, max_distance)
    )
    components = materialize(labelled, "components")
    return (
        rows,
        components.drop("rank"),
        components.groupBy("component").agg(F.min("rank")["key"].alias("first")),
    )


def group_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return the id, `fingerprint` (16 hex digits) and `component_id` of every input row.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest id in the
    connected component. Null and blank texts are clustered like any other text. Duplicate rows and ids are
    preserved. `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    rows, components, representatives = _cluster_documents(
        documents, id_column, text, shingle_words, max_distance
    )
    return lookup_join(
        rows, lookup_join(components, representatives, "component"), "fingerprint"
    ).select(
        col("key.id").alias(id_column),
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `group_near_duplicates` component, with all columns."""
    *_, representatives = _cluster_documents(
        documents, id_column, text, shingle_words, max_distance
    )
    join_key = temp_column_name(documents)
    # Use a JSON join key: Spark would cast a struct key for the join and shuffle the texts a second time.
    deduped = documents.withColumn(
        join_key, to_json(row_key(id_column, text))
    ).dropDuplicates([join_key])
    return deduped.join(
        representatives.select(to_json("first").alias(join_key)), join_key, "left_semi"
    ).drop(join_key)
