"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from clinlake.llm.corpus import read_table
from clinlake.sources.scratch import materialize
from tests.llm.samples import generate_text, with_conflicting_columns
from tests.samples import make_arrow_table

CLEAN, TOXIC = range(150), range(150, 190)
LETTERLESS = (200, 201, 202)
COPIES = (210, 211)
LEAKED = (220,)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    benchmark_text = generate_text(999, 25)
    rows = [
        (doc_id, generate_text(doc_id, 60) + " grumbix" * (doc_id in TOXIC), "aa")
        for doc_id in (*CLEAN, *TOXIC)
    ]
    rows += [
        *zip(LETTERLESS, (None, "", "12 34")),
        (210, generate_text(7, 60)),
        (211, generate_text(7, 60).upper()),
        rows[7],
    ]
    rows += [
        (220, f"{generate_text(220, 40)} {benchmark_text}"),
        (None, (generate_text(230, 50) + " ") * 400),
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(180)] + [
        (None, 1),
        (3, None),
        (150, 1),
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        make_arrow_table("doc_id bigint, text string, lang string", rows),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, toxic int", labels),
        corpus_dir / "labels.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, benchmark_text)]),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus):
    docs_df = with_conflicting_columns(
        read_table(spark, corpus, "documents"), "score", "toxic", "lang_pred", "n_hit"
    )
    input_columns = docs_df.columns
    expected_ids = {row.doc_id for row in docs_df.collect()}
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, (TOXIC, LETTERLESS, COPIES, LEAKED, ())
    ):
        docs_df = materialize(stage(spark, docs_df, corpus), name)
        expected_ids -= set(removed_ids)
        assert {row.doc_id for row in docs_df.collect()} == expected_ids, name
        assert docs_df.columns == input_columns or name == "packing"
    assert docs_df.filter("start = 0").count() == len(CLEAN) + 1


def test_empty_corpus_produces_empty_output(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{corpus}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
