"""Test the forward algorithm against brute-force segmentation, and language identification on held-out data."""

from __future__ import annotations

import math

import numpy as np
import pytest

from clinlake.llm.corpus import train_language_model
from clinlake.llm.language import filter_by_language, fit_languages, identify_language
from clinlake.llm.segmentation import build_trie, expected_counts, log_likelihoods
from tests.llm.samples import (
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ba ko mi tu re",
    "bb": "ab ok im ut er",
    "cc": "да ко ми ту ре",
    "dd": "山 水 火 木 金",
}


def iter_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in iter_segmentations(word[len(piece) :], pieces)
            )


def generate_labelled_texts(seeds, num_words):
    return [
        (seed, generate_text(seed, num_words, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_documents_df(
            spark,
            [
                *generate_labelled_texts(range(20), 60),
                (None, None, "zz"),
                (None, "no language", None),
            ],
        )
    )


def test_likelihoods_and_expected_counts_match_brute_force():
    trie, pieces = build_trie(
        [b"ab", b"aba", b"ba", b"bab", b"abcab", "é".encode(), b"", b"ab"]
    )
    words = [b"a", b"abababa", b"abcabab", b"bbbbbbb", "abéc".encode(), b"\xff\x00"]
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(pieces)), 2).T)
    frequencies = np.arange(1, 7)
    counts = np.zeros(len(pieces))
    log_marginals = []
    for word, frequency in zip(words, frequencies):
        segmentations = list(iter_segmentations(word, pieces))
        probs = np.array(
            [
                np.exp(log_probs[segmentation].sum(axis=0))
                for segmentation in segmentations
            ]
        )
        log_marginals.append(np.log(probs.sum(axis=0)))
        for segmentation, posterior in zip(
            segmentations, probs[:, 0] / probs[:, 0].sum()
        ):
            np.add.at(counts, segmentation, posterior * frequency)
    assert np.allclose(log_likelihoods(trie, words, log_probs), log_marginals)
    assert np.allclose(
        expected_counts(trie, words, frequencies, log_probs[:, 0]), counts
    )


def test_held_out_texts_are_identified(spark, model):
    predictions_df = identify_language(
        make_documents_df(spark, generate_labelled_texts(range(100, 150), 4)), model
    )
    assert get_physical_plan(predictions_df).count("ArrowEvalPython") == 1
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1
        for row in predictions_df.collect()
    )
    assert model.languages == list(SYLLABLES)
    assert np.allclose(np.exp(model.log_probs.astype(float)).sum(axis=0), 1)


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    mixed_language_text = f"{generate_text(1, 20_000, SYLLABLES['aa'])} {generate_text(2, 60_000, SYLLABLES['bb'])}"
    rows = [
        (None, "und"),
        ("", "und"),
        ("12 ½ ?!", "und"),
        (" BAKO,\nMITU ", "aa"),
        ("山水" * 9000, "dd"),
    ]
    rows += [(mixed_language_text, "bb"), rows[3]]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, *row) for row in rows]), "score"
    )
    predictions = identify_language(docs_df, model).drop("text").collect()
    assert [(row.lang_pred, math.ceil(row.score)) for row in predictions] == [
        (lang, lang != "und") for _, lang in rows
    ]
    assert [
        row.score for row in filter_by_language(docs_df, model).drop("text").collect()
    ] == ["mine"] * 4
    assert filter_by_language(docs_df, model, wanted=["aa"]).count() == 2
    assert identify_language(docs_df.limit(0), model).isEmpty()


def test_drops_gibberish_and_unseen_languages_despite_high_score(spark, model):
    # The gibberish and the unseen languages are synthetic.
    unseen_rows = [
        (None, generate_text(1, 80, syllables))
        for syllables in ("xq zj wv fq hx", "λα φι ξο ψε", "sha lin dö wä gy")
    ]
    clean_rows = [
        *generate_labelled_texts(range(100, 120), 2),
        *generate_labelled_texts(range(120, 125), 300),
        (1, f"{generate_text(1, 30, SYLLABLES['aa'])} Xqzj"),
    ]
    assert all(
        row.score > 0.5
        for row in identify_language(
            make_documents_df(spark, unseen_rows), model
        ).collect()
    )
    filtered_df = filter_by_language(
        make_documents_df(spark, [*unseen_rows, *clean_rows]), model
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        row[1] for row in clean_rows
    )


def test_breaks_ties_alphabetically(spark):
    tied_docs_df = make_documents_df(
        spark, [(1, "same words", "yy"), (2, "same words", "xx"), (3, "123", "zz")]
    )
    assert tuple(
        identify_language(
            tied_docs_df, fit_languages(tied_docs_df, [], passes=1)
        ).first()[-2:]
    ) == ("xx", 0.5)


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    docs_df = make_documents_df(spark, [(1, "words"), (2, "42"), (3, None)])
    empty_model = fit_languages(docs_df, [])
    assert {
        row.lang_pred for row in identify_language(docs_df, empty_model).collect()
    } == {"und"}
    assert [
        row.doc_id for row in filter_by_language(docs_df, empty_model).collect()
    ] == [1]
