"""Pack documents into full training sequences with balanced compute cost.

With attention masked at document boundaries, a piece of n tokens costs n for the dense layers plus a multiple of n^2
for attention. Pieces are processed longest first, and each is greedily assigned to the lowest-cost sequence with enough
remaining capacity. Only the minimum number of sequences is allocated: the few short pieces left over that do not fit
in any sequence are split to fill the gaps.

Documents are hash-partitioned into shards of bounded size, so every shard is a representative sample of the corpus
regardless of input order or source. Each shard is tokenised and packed in one task, and the text is shuffled once.
"""

from __future__ import annotations

import heapq
import itertools
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    col,
    greatest,
    inline,
    lit,
    pmod,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from clinlake.llm.rows import text_bytes
from clinlake.llm.tokens import ID_TYPE, BatchTokenizer

SHARD_BYTES = 48 * 2**20

_BYTES_PER_DOCUMENT = 256
_TOKENS_PER_PACKING_GROUP = 2**23
_TOKENS_PER_BATCH = 2**20

# A contiguous span of a document's tokens: (document index, start, length).
Piece = tuple[int, int, int]


@dataclass(frozen=True)
class PackingConfig:
    """Sequence `capacity` in tokens, and the cost model used for packing.

    `break_even` is the piece length at which attention costs as much as the dense layers. For a transformer of width d
    with causal attention, it is about 12 d.
    """

    capacity: int = 4096
    break_even: float = 12 * 2048

    def cost(self, length: int) -> float:
        """Estimate the cost of a piece, in units of one token's pass through the dense layers."""
        return length + length * length / self.break_even

    def plan(self, lengths: Sequence[int]) -> list[list[Piece]]:
        """Return the pieces assigned to each sequence, given the document lengths. Ties are broken by lowest index."""
        num_sequences = math.ceil(sum(lengths) / self.capacity)
        sequences: list[list[Piece]] = [[] for _ in range(num_sequences)]
        pending = [
            (-min(self.capacity, length - start), doc_index, start)
            for doc_index, length in enumerate(lengths)
            for start in range(0, length, self.capacity)
        ]
        heapq.heapify(pending)
        # Piece lengths never increase, so a sequence stays in the capacity heap until one fits, then is ranked by cost.
        capacity_heap = [
            (-self.capacity, 0.0, seq_index) for seq_index in range(num_sequences)
        ]
        cost_heap: list[tuple[float, int, int]] = []
        while pending:
            neg_length, doc_index, start = heapq.heappop(pending)
            while capacity_heap and (
                capacity_heap[0][0] <= neg_length or not cost_heap
            ):
                neg_remaining, cost, seq_index = heapq.heappop(capacity_heap)
                heapq.heappush(cost_heap, (cost, seq_index, -neg_remaining))
            cost, seq_index, remaining = heapq.heappop(cost_heap)
            packed_length = min(remaining, -neg_length)
            sequences[seq_index].append((doc_index, start, packed_length))
            if packed_length < remaining:
                heapq.heappush(
                    capacity_heap,
                    (
                        packed_length - remaining,
                        cost + self.cost(packed_length),
                        seq_index,
                    ),
                )
            if packed_length < -neg_length:
                heapq.heappush(
                    pending,
                    (neg_length + packed_length, doc_index, start + packed_length),
                )
        return sequences


def _iter_packing_groups(
    documents: Iterable[tuple[object, np.ndarray]],
) -> Iterator[list[tuple[object, np.ndarray]]]:
    """Split a shard's documents into groups that are packed independently, to bound the number of tokens in memory."""
    group, buffered_tokens = [], 0
    for document in documents:
        group.append(document)
        buffered_tokens += len(document[1]) + _BYTES_PER_DOCUMENT // ID_TYPE.itemsize
        if buffered_tokens >= _TOKENS_PER_PACKING_GROUP:
            yield group
            group, buffered_tokens = [], 0
    yield group


def _build_sequences(
    lot: list[tuple[object, np.ndarray]], shape: PackingConfig
) -> Iterator[tuple]:
    for pieces in shape.plan([len(token_ids) for _, token_ids in lot]):
        token_chunks, piece_metadata, offset = [], [], 0
        for doc_index, start, length in pieces:
            doc_id, token_ids = lot[doc_index]
            token_chunks.append(token_ids[start : start + length])
            piece_metadata.append((doc_id, start, length, len(token_ids), offset))
            offset += length
        yield offset, sum(shape.cost(length) for *_, length in pieces), b"".join(
            token_chunks
        ), piece_metadata


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    shape: PackingConfig | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per sequence.

    Each row has a unique `sequence_id`, `n_tokens`, estimated `cost`, `token_ids` and `pieces`.

    `end_id` is appended to every document; a null or empty text yields only that token. Each token belongs to exactly
    one piece, described by `doc_id`, `start` in the document, `length`, `doc_tokens` and `offset` in the sequence.
    `token_ids` holds unpadded little-endian unsigned 32-bit integers. All rows are packed, including duplicates and
    rows with a null id, and other columns are ignored. The result is independent of row order and file layout.
    """
    shape = shape or PackingConfig()
    if shape.capacity < 1:
        raise ValueError("a sequence holds at least one token")
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(
        Tokenizer.from_file(tokenizer_file)
    )
    texts = documents.select(col(id_column).alias("id"), text_bytes(text).alias("text"))
    total_bytes = (
        texts.agg(F.sum(F.length("text") + _BYTES_PER_DOCUMENT)).first()[0] or 1
    )
    num_shards = math.ceil(total_bytes / shard_bytes)
    schema = StructType.fromDDL(
        "sequence_id bigint, n_tokens bigint, cost double, token_ids binary, pieces array<struct<"
        f"doc_id: {texts.dtypes[0][1]}, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
    )
    result_type = to_arrow_type(schema)

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = BatchTokenizer(broadcast_tokenizer.value)
        end_token = np.array([end_id], ID_TYPE)
        encoded = (
            (doc_id, np.concatenate([token_ids, end_token]))
            for batch in batches
            for doc_id, token_ids in zip(
                batch["id"].to_pylist(), tokenizer.encode(batch["text"])
            )
        )
        sequences = itertools.chain.from_iterable(
            map(
                _build_sequences, _iter_packing_groups(encoded), itertools.repeat(shape)
            )
        )
        sequence_ids = itertools.count(TaskContext.get().partitionId(), num_shards)
        rows = (
            (sequence_id, *sequence)
            for sequence_id, sequence in zip(sequence_ids, sequences)
        )
        while batch_rows := list(
            itertools.islice(rows, math.ceil(_TOKENS_PER_BATCH / shape.capacity))
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, result_type))

    hashed = texts.withColumn("order", xxhash64("id", "text"))
    sharded = hashed.repartitionById(
        num_shards, pmod("order", num_shards).cast("int")
    ).sortWithinPartitions("order", "id")
    return sharded.drop("order").mapInArrow(pack_shard, schema)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode the output of `pack_documents` into one row per piece, with its `sequence_id` and `token_ids` slice."""

    def with_tokens(piece: Column) -> Column:
        start_byte = piece["offset"] * ID_TYPE.itemsize + 1
        num_bytes = piece["length"] * ID_TYPE.itemsize
        return piece.withField(
            "token_ids",
            substring("token_ids", start_byte.cast("int"), num_bytes.cast("int")),
        )

    return sequences.select("sequence_id", inline(transform("pieces", with_tokens)))


def pad_sequences(sequences: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Right-pad `token_ids` to `capacity` with `pad_id`, unless `n_tokens` is already a power of two."""
    num_tokens = col("n_tokens")
    padded_bytes = (
        when(bit_count(num_tokens) == 1, num_tokens).otherwise(
            greatest(num_tokens, lit(capacity))
        )
        * ID_TYPE.itemsize
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return sequences.withColumn(
        "token_ids",
        call_function("rpad", col("token_ids"), padded_bytes.cast("int"), padding),
    )
