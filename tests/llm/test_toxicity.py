"""Test the toxicity classifier's accuracy on held-out data. The toxic words are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from clinlake.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from clinlake.llm.training import sample_examples
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.samples import make_df

TOXIC_WORDS = ("grumbix", "Snarfle!", "blort")


def make_labelled_df(spark, rows):
    return make_df(spark, "text string, toxic int", rows)


def generate_examples(seeds):
    return [
        (
            f"{generate_text(seed, 20)} {TOXIC_WORDS[seed % 3] * (seed % 5 == 0)} {generate_text(-seed, 20)}",
            int(seed % 5 == 0),
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_examples(range(1, 900)),
        (None, 1),
        ("grumbix", None),
        *[("spam", 0)] * 300,
    ]
    return fit_toxicity(make_labelled_df(spark, rows), shard_bytes=120_000)


def test_model_is_sparse_and_accurate_on_held_out_data(spark, model):
    scored_rows = score_toxicity(
        make_labelled_df(spark, generate_examples(range(1000, 1300))), model
    ).collect()
    assert np.mean([row.predicted == row.toxic for row in scored_rows]) >= 0.99
    assert len(model.slots) < 100


def test_skip_grams_distinguish_word_order(spark):
    def generate_word_order_examples(seeds):
        return [
            (
                f"{generate_text(seed, 8)} {('rot {} you', 'you {} rot')[seed % 2].format(generate_text(-seed, 1))}",
                seed % 2,
            )
            for seed in seeds
        ]

    fitted_model = fit_toxicity(
        make_labelled_df(spark, generate_word_order_examples(range(1, 400)))
    )
    scored_df = score_toxicity(
        make_labelled_df(spark, generate_word_order_examples(range(500, 600))),
        fitted_model,
    )
    assert all(row.predicted == row.toxic for row in scored_df.collect())


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    long_text = (generate_text(1, 40) + " ") * 5000
    rows = [
        (None, 0),
        ("", 0),
        ("", 0),
        ("?!", 0),
        (long_text, 0),
        (long_text + "BLORT", 1),
    ]
    labelled_df = with_conflicting_columns(make_labelled_df(spark, rows), "score")
    scored_rows = score_toxicity(labelled_df, model).drop("text").collect()
    assert [(row.predicted, 0 <= row.score <= 1, row.key) for row in scored_rows] == [
        (row[1], True, "mine") for row in rows
    ]
    assert [
        row.score for row in drop_toxic(labelled_df, model).drop("text").collect()
    ] == ["mine"] * 5
    assert score_toxicity(labelled_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("rows", [[], [("fine", 0), ("also fine", 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, rows):
    fitted_model = fit_toxicity(make_labelled_df(spark, rows))
    assert (
        drop_toxic(
            make_labelled_df(spark, [("grumbix", 1), (None, 0)]), fitted_model
        ).count()
        == 2
    )


def test_model_is_independent_of_row_order(spark):
    rows = generate_examples(range(1, 200))
    baseline_model = fit_toxicity(make_labelled_df(spark, rows))
    reordered_model = fit_toxicity(
        make_labelled_df(spark, rows[::-1] * 2).repartition(5)
    )
    assert np.array_equal(
        baseline_model.slots, reordered_model.slots
    ) and np.array_equal(baseline_model.weights, reordered_model.weights)


def test_sample_is_bounded_per_label_and_preserves_minority_class(spark):
    rows = [(f"text {index}", int(index < 40)) for index in range(5000)] + [
        ("copied", 0)
    ] * 3000
    sample_df, _ = sample_examples(
        make_labelled_df(spark, rows), col("toxic"), "text", 200
    )
    label_counts = dict(sample_df.groupBy("label").count().collect())
    assert label_counts[1] == 40 and 140 <= label_counts[0] <= 260
