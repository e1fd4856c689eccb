"""Test that packing preserves the tokenizer's ids exactly and that its plan matches a brute-force reference."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clinlake.llm.corpus import tokenizer_path
from clinlake.llm.packing import (
    PackingConfig,
    explode_pieces,
    pack_documents,
    pad_sequences,
)
from clinlake.llm.tokens import BatchTokenizer
from clinlake.llm.words import WordCache
from tests.llm.samples import make_documents_df, generate_text, with_conflicting_columns

WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [
    " ",
    "\n",
    "\xa0",
    "\x1c",
    "\u2003",
    *"^ it 'S ΟΔΟΣ İ e \u0301 42 😀 <|endoftext|>".split(),
]


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_batch_tokenizer_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rng = random.Random(1)
    batch_tokenizer = BatchTokenizer(tokenizer)
    edge_case_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(2000)
    ]
    for texts in ([""], [generate_text(1, 3000), " "], edge_case_texts):
        actual = batch_tokenizer.encode(
            pa.array(["skipped", *texts], pa.binary()).slice(1)
        )
        assert [ids.tolist() for ids in actual] == [
            tokenizer.encode(t, add_special_tokens=False).ids for t in texts
        ]


def test_word_cache_resets_when_full():
    cache_misses = []
    cache = WordCache(
        lambda words: [
            cache_misses.append(word) or word.upper().encode() for word in words
        ],
        capacity=300,
    )
    for text in ("a b a", "b c", "a"):
        results, indices, _ = cache.look_up(pa.array([text], pa.binary()))
        assert b" ".join(results[index] for index in indices) == text.upper().encode()
    assert cache_misses == ["a", "b", "c", "a"]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=30))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    config = PackingConfig(capacity=16, break_even=8)
    sequences = [[] for _ in range(math.ceil(sum(lengths) / 16))]
    pending = [
        (-min(16, size - start), doc, start)
        for doc, size in enumerate(lengths)
        for start in range(0, size, 16)
    ]

    def get_remaining_capacity(sequence):
        return 16 - sum(piece[2] for piece in sequence)

    while pending:
        (neg_length, doc_index, start), *pending = sorted(pending)
        piece_length = min(-neg_length, max(map(get_remaining_capacity, sequences)))
        candidates = [
            sequence
            for sequence in sequences
            if get_remaining_capacity(sequence) >= piece_length
        ]
        min(
            candidates,
            key=lambda pieces: sum(config.cost(piece[2]) for piece in pieces),
        ).append((doc_index, start, piece_length))
        if piece_length < -neg_length:
            pending.append((neg_length + piece_length, doc_index, start + piece_length))
    assert config.plan(lengths) == sequences


def test_every_token_appears_in_exactly_one_piece(spark):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    texts = dict(
        enumerate(
            [
                None,
                "",
                " ",
                generate_text(0, 30_000),
                *(generate_text(seed % 150, seed % 37) for seed in range(300)),
            ]
        )
    )

    def pack(docs_df):
        return pack_documents(
            docs_df, tokenizer_path(WORD_BPE), 2, PackingConfig(64), shard_bytes=100_000
        )

    sequences_df = pack(
        with_conflicting_columns(make_documents_df(spark, list(texts.items())))
    )
    pieces = explode_pieces(sequences_df).collect()
    tokens_by_doc = {doc_id: [] for doc_id in texts}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and len(piece.token_ids) == 4 * piece.length > 0
        )
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
        for doc_id, t in texts.items()
    }
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)

    sequence_sizes = []
    for _, sequence_pieces in itertools.groupby(
        sorted((p.sequence_id, p.offset, p.length) for p in pieces), lambda p: p[0]
    ):
        _, offsets, lengths = zip(*sequence_pieces)
        assert offsets == (0, *itertools.accumulate(lengths[:-1]))
        sequence_sizes.append(sum(lengths))
    assert (
        max(sequence_sizes) == 64 and sum(64 - size for size in sequence_sizes) < 3 * 64
    )
    reordered_df = make_documents_df(spark, [*texts.items()][::-1]).repartition(5)
    assert sorted(pack(reordered_df).collect()) == sorted(sequences_df.collect())


def test_handles_duplicate_rows_null_ids_and_padding(spark):
    def pack_and_pad(rows):
        sequences_df = pack_documents(
            make_documents_df(spark, rows),
            tokenizer_path(WORD_BPE),
            2,
            PackingConfig(8),
        )
        return [
            np.frombuffer(row.token_ids, "<u4").tolist()
            for row in pad_sequences(sequences_df, 8, 9).collect()
        ]

    assert pack_and_pad([(1, None), (1, None), (None, "")]) == [
        [2, 2, 2, 9, 9, 9, 9, 9]
    ]
    assert pack_and_pad([(None, None)] * 12) == [[2] * 6 + [9, 9]] * 2
    assert pack_and_pad([(1, None)] * 4) == [[2] * 4]
    assert pack_and_pad([]) == []
