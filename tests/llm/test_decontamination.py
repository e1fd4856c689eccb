"""Test winnowing-based decontamination against a brute-force sliding-window search."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from clinlake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.samples import (
    make_documents_df,
    generate_text,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.samples import make_df


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def find_contamination_brute_force(texts, items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            ngram_index[tokens[start : start + window]].add(str(item_id))
    for tokens in map(words, texts):
        spans = [
            (start, start + size)
            for size in {*map(len, ngram_index)}
            for start in range(len(tokens) - size + 1)
        ]
        hits = [
            (start, end) for start, end in spans if tokens[start:end] in ngram_index
        ]
        positions = sorted({pos for hit in hits for pos in range(*hit)})
        yield len(tokens), len(positions), positions, sorted(
            {
                item_id
                for start, end in hits
                for item_id in ngram_index[tokens[start:end]]
            }
        )


def assert_matches_brute_force(spark, texts, items, window=10, **options):
    result_df = find_contamination(
        make_documents_df(spark, [*enumerate(texts)]),
        make_benchmark_df(spark, items),
        window,
        **options,
    )
    assert not uses_python_workers(result_df)
    rows = result_df.drop("text").orderBy("doc_id").collect()
    actual = [
        (
            r.n_words,
            r.n_hit,
            [pos for span in r.spans for pos in range(*span)],
            r.item_ids,
        )
        for r in rows
    ]
    assert actual == list(find_contamination_brute_force(texts, items, window))
    assert all(row.contaminated == (row.n_hit > 0) for row in rows)
    assert len({row.contaminated for row in rows}) == 2


@pytest.mark.parametrize(
    ("sizes", "options"),
    [
        ((10, 30), {}),
        ((7, 14), {"max_broadcast_bytes": 0}),
        ((4, 14), {"gram": 2}),
        ((8, 9), {"window": 8, "gram": 8}),
    ],
)
def test_matches_brute_force_on_small_vocabulary(spark, sizes, options):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(200)]
    items = [
        (item_id, " ".join(rng.choices("ab", k=rng.randint(*sizes))))
        for item_id in range(11)
    ]
    assert_matches_brute_force(
        spark, [*texts, "a " * 50], [*items, (11, "a " * 12)], **options
    )


def test_finds_matching_windows_at_any_offset(spark):
    item_words = generate_text(1, 30).split()
    filler = generate_text(2, 4200).split()
    offsets = (0, *range(2036, 2050), 4090, 4200)
    texts = [
        " ".join([*filler[:offset], *item_words[offset % 20 :][:10], *filler[offset:]])
        for offset in offsets
    ]
    texts += [
        " ".join(item_words[:9]),
        "-".join(item_words).upper(),
        "ÉTÉ x été_2",
        "Été",
        None,
        "",
        "?!",
    ]
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[:12])),
        (9, "été"),
        (1, None),
        (2, "..."),
    ]
    assert_matches_brute_force(spark, texts, items)


def test_checks_rows_with_duplicate_or_null_ids_independently(spark):
    rows = [(1, "a leak"), (1, "a leak"), (1, "clean"), (None, "leak"), (None, None)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "n_hit", "spans")
    benchmark_df = make_benchmark_df(spark, [(None, "leak")])
    actual = find_contamination(
        docs_df, with_conflicting_columns(benchmark_df)
    ).collect()
    assert sorted(
        (row.text or "", row.n_hit, row.item_ids, row.key) for row in actual
    ) == sorted(
        (text or "", int("leak" in (text or "")), [], "mine") for _, text in rows
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and {
        row.text for row in clean_df.collect()
    } == {"clean", None}
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(rows)
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()
