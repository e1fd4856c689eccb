"""Test nearest-neighbour search against exact all-pairs inner products."""

from __future__ import annotations

import numpy as np
import pytest

from clinlake.llm.neighbours import build_index, search
from tests.llm.samples import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")


def collect_neighbours(embeddings_df, query_filter, k, **options):
    return sorted(
        map(
            tuple,
            search(
                build_index(embeddings_df),
                embeddings_df.filter(query_filter),
                k,
                **options,
            ).collect(),
        )
    )


@pytest.mark.parametrize(("shift", "block_values"), [(0, 2**20), (3, 48 * 200)])
def test_recall_and_exact_scores(spark, shift, block_values):
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal((2000, 48)) * rng.uniform(0.5, 2, (2000, 1)) + shift
    ).astype(np.float32)
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors.tolist())))
    actual = collect_neighbours(
        embeddings_df, "vec_id % 20 = 0", 10, block_values=block_values
    )

    exact_scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact_scores, -np.inf)
    ground_truth = {
        (query, neighbour)
        for query in range(0, 2000, 20)
        for neighbour in np.argsort(-exact_scores[query])[:10]
    }
    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(0, 2000, 20) for rank in range(1, 11)
    ]
    assert len(
        ground_truth & {(query, neighbour) for query, _, neighbour, _ in actual}
    ) >= 0.98 * len(ground_truth)
    assert all(
        score == pytest.approx(exact_scores[query, neighbour], rel=1e-12)
        for query, _, neighbour, score in actual
    )


def test_breaks_ties_by_id_among_many_duplicate_vectors(spark):
    random_vectors = np.random.default_rng(2).standard_normal((400, 8)).tolist()
    embeddings_df = make_embeddings_df(
        spark,
        [
            *enumerate(random_vectors, start=1000),
            *((vec_id, [9.1] * 8) for vec_id in range(300)),
        ],
    )
    assert [
        row[2]
        for row in collect_neighbours(embeddings_df, "vec_id = 2", 4, block_values=2000)
    ] == [0, 1, 3, 4]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
        (3, [2.0]),
        (4, [3.0]),
        (5, [1.0, 1.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(
            spark, [*rows, (None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)]
        ),
        "vector",
    )
    assert collect_neighbours(embeddings_df, "true", 20) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
        (3, 1, 4, 6.0),
        (4, 1, 3, 6.0),
    ]
    assert collect_neighbours(embeddings_df.limit(0), "true", 20) == []
