"""Approximate nearest neighbour search by inner product, using random rotation and binary quantisation.

Implements Gao and Long, "RaBitQ" (SIGMOD 2024). Each vector is mean-centred and randomly rotated, then encoded as its
sign bits plus scalar factors that make the inner product estimate unbiased and bound its error. A vector is reranked
exactly only if its upper bound reaches the k-th best exact score already computed.

Neither the index nor the queries are broadcast or collected. Both are hash-partitioned into blocks of bounded size,
each (query block, index block) pair is searched in a single task, and Spark merges the per-task top-k results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    col,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    xxhash64,
)

from clinlake.operators.latest import top_n_per_key
from clinlake.sources.scratch import materialize

# Broadcast limit for the rotation matrices, in 8-byte values. Equal to one matrix for 4,096 dimensions.
MAX_ROTATION_VALUES = 2**24

_ESTIMATES_PER_BATCH = 2**20
_INITIAL_RERANK_FACTOR = 4
_EPSILON = 1e-9
_CODE_SCHEMA = "code binary, scale double, spread double, shift double"


@dataclass(frozen=True)
class BinaryQuantizedIndex:
    """Materialised `codes` for `count` vectors; `frames` maps each dimensionality to its mean and rotation matrix."""

    codes: DataFrame
    count: int
    frames: Broadcast


def _select_valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    values = col(vector)
    is_finite = forall(values, lambda value: F.abs(value) < float("inf"))
    valid = df.filter(
        col(id_column).isNotNull()
        & is_finite
        & exists(values, lambda value: value != 0)
    )
    deduplicated = valid.groupBy(col(id_column).cast("bigint").alias("id")).agg(
        F.max(values).alias("vector")
    )
    return deduplicated.withColumn("dimensions", size("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _random_rotation(dimensions: int, seed: int) -> np.ndarray:
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    )
    return q * np.sign(np.diag(r))


def _quantize_vectors(
    batch: pa.RecordBatch, mean: np.ndarray, rotation: np.ndarray
) -> pa.RecordBatch:
    """Append each vector's binary `code` and its correction factors `scale`, `spread` and `shift`.

    For residual r, signs s and query residual v: <r, v> = scale <s, v> +/- spread |v|, and shift = <r, mean>.
    """
    residuals = _to_matrix(batch["vector"]) - mean
    rotated = residuals @ rotation
    squared_norms = (rotated**2).sum(axis=1)
    l1_norms = np.abs(rotated).sum(axis=1)
    scale = np.divide(
        squared_norms, l1_norms, out=np.zeros_like(l1_norms), where=l1_norms > 0
    )
    spread = np.sqrt(
        np.maximum(scale**2 * len(mean) - squared_norms, 0) / max(len(mean) - 1, 1)
    )
    codes = pa.array(map(bytes, np.packbits(rotated > 0, axis=1)), pa.binary())
    code_columns = {
        "code": codes,
        "scale": scale,
        "spread": spread,
        "shift": residuals @ mean,
    }
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | code_columns)


def build_index(
    df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", seed: int = 0
) -> BinaryQuantizedIndex:
    """Build an index by quantising every valid vector. No training is needed beyond computing the mean.

    Ids must be integers. Rows with a null id are dropped, as are vectors that are null, empty, all zero, or contain a
    null or non-finite value. Rows are deduplicated by id, keeping the lexicographically greatest vector.
    """
    vectors = materialize(_select_valid_vectors(df, id_column, vector), "vectors")
    counts = dict(vectors.groupBy("dimensions").count().collect())
    if sum(dimensions**2 for dimensions in counts) > MAX_ROTATION_VALUES:
        raise ValueError(
            f"vectors of {sorted(counts)} dimensions need rotations too large to broadcast"
        )
    means = {dimensions: np.zeros(dimensions) for dimensions in counts}
    components = vectors.select("dimensions", posexplode("vector"))
    for dimensions, position, mean in (
        components.groupBy("dimensions", "pos").avg("col").collect()
    ):
        means[dimensions][position] = mean
    transforms = df.sparkSession.sparkContext.broadcast(
        {
            dimensions: (mean, _random_rotation(dimensions, seed))
            for dimensions, mean in means.items()
        }
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions in batch["dimensions"].unique():
                same_dim_batch = batch.filter(pc.equal(batch["dimensions"], dimensions))
                yield _quantize_vectors(
                    same_dim_batch, *transforms.value[dimensions.as_py()]
                )

    codes = vectors.mapInArrow(
        encode_batches, f"{vectors.schema.toDDL()}, {_CODE_SCHEMA}"
    )
    return BinaryQuantizedIndex(
        materialize(codes, "codes"), sum(counts.values()), transforms
    )


def _estimate_inner_products(
    queries: np.ndarray,
    codes: pa.Table,
    transform: tuple[np.ndarray, np.ndarray],
    confidence: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each query's estimated inner products with the quantised vectors, and upper bounds on the exact values."""
    mean, rotation = transform
    packed = np.frombuffer(b"".join(codes["code"].to_pylist()), np.uint8).reshape(
        len(codes), -1
    )
    scale, spread, shift = (
        codes[name].to_numpy() for name in ("scale", "spread", "shift")
    )
    scaled_signs = (np.unpackbits(packed, axis=1, count=len(mean)) * 2.0 - 1) * scale[
        :, None
    ]
    for batch in np.array_split(
        queries, math.ceil(len(queries) * len(codes) / _ESTIMATES_PER_BATCH)
    ):
        estimates = (
            ((batch - mean) @ rotation) @ scaled_signs.T
            + shift
            + (batch @ mean)[:, None]
        )
        for estimate, residual_norm in zip(
            estimates, np.linalg.norm(batch - mean, axis=1)
        ):
            yield estimate, estimate + confidence * residual_norm * spread + _EPSILON * np.abs(
                estimate
            ).max()


def _search_block(
    queries: pa.Table, codes: pa.Table, transforms: dict, count: int, confidence: float
) -> Iterator[tuple]:
    ids = codes["id"].to_numpy()
    vectors = _to_matrix(codes["vector"])
    query_vectors = _to_matrix(queries["vector"])
    shortlist_size = min(len(ids), _INITIAL_RERANK_FACTOR * count)
    estimates = _estimate_inner_products(
        query_vectors, codes, transforms[vectors.shape[1]], confidence
    )
    for query_id, query, (estimate, upper_bound) in zip(
        queries["id"].to_pylist(), query_vectors, estimates
    ):
        shortlist = np.argpartition(-estimate, shortlist_size - 1)[:shortlist_size]
        shortlist_scores = np.sort(
            (vectors[shortlist[ids[shortlist] != query_id]] * query).sum(axis=1)
        )
        rerank_mask = upper_bound >= (
            shortlist_scores[-count] if len(shortlist_scores) >= count else -np.inf
        )
        rerank_mask[shortlist] = True
        candidates = np.flatnonzero(rerank_mask & (ids != query_id))
        # Unlike a matrix product, this sums every row in the same order, so identical vectors get identical scores.
        scores = (vectors[candidates] * query).sum(axis=1)
        top_k = np.lexsort((ids[candidates], -scores))[:count]
        yield query_id, ids[candidates[top_k]], scores[top_k]


def _block_id(num_blocks: int) -> Column:
    return pmod(xxhash64("id"), num_blocks).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(num_blocks - 1)))


def search(
    index: BinaryQuantizedIndex,
    queries: DataFrame,
    count: int,
    id_column: str = "vec_id",
    vector: str = "embedding",
    confidence: float = 2.5,
    block_values: int = 2**20,
) -> DataFrame:
    """Return up to `count` nearest neighbours per query, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the exact inner product in double precision, with ties broken by smallest id. Queries are filtered
    and deduplicated as in `build_index`. Each is compared with all vectors of the same dimensionality, excluding the
    one with its own id.

    `confidence` is the error bound in standard deviations; a true neighbour is missed only if its score is
    underestimated by more than that. An index block holds about `block_values` vector components, and a query block
    a quarter as many.
    """
    if count < 1:
        raise ValueError("a search asks for at least one neighbour")
    valid_queries = materialize(
        _select_valid_vectors(queries, id_column, vector), "queries"
    )
    transforms = index.frames
    rows_per_block = max(4, block_values // max(transforms.value, default=1))
    num_index_blocks = max(1, math.ceil(index.count / rows_per_block))
    num_query_blocks = max(1, math.ceil(valid_queries.count() / (rows_per_block // 4)))
    result_type = pa.struct(
        {
            "query_id": pa.int64(),
            "vec_id": pa.list_(pa.int64()),
            "score": pa.list_(pa.float64()),
        }
    )

    def search_block_pair(block_queries: pa.Table, codes: pa.Table) -> pa.Table:
        both_nonempty = len(block_queries) and len(codes)
        results = (
            list(
                _search_block(block_queries, codes, transforms.value, count, confidence)
            )
            if both_nonempty
            else []
        )
        return pa.Table.from_struct_array(pa.array(results, result_type))

    def group_by_block_pair(
        df: DataFrame, query_block: Column, index_block: Column
    ) -> GroupedData:
        with_block_ids = df.withColumn("query_block", query_block).withColumn(
            "index_block", index_block
        )
        # Block pairs are compute-heavy for their size, so set the partition count to stop Spark from coalescing them.
        num_partitions = max(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            num_index_blocks,
        )
        keys = "dimensions", "query_block", "index_block"
        return with_block_ids.repartition(num_partitions, *keys).groupBy(*keys)

    candidates = (
        group_by_block_pair(
            valid_queries,
            _block_id(num_query_blocks),
            _explode_block_ids(num_index_blocks),
        )
        .cogroup(
            group_by_block_pair(
                index.codes,
                _explode_block_ids(num_query_blocks),
                _block_id(num_index_blocks),
            )
        )
        .applyInArrow(
            search_block_pair,
            "query_id bigint, vec_id array<bigint>, score array<double>",
        )
        .select("query_id", inline(arrays_zip("vec_id", "score")))
    )
    ranked = top_n_per_key(
        candidates, ["query_id"], [desc("score"), asc("vec_id")], count, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")
