"""Test the operators on a sample corpus, using reference SQL and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from clinlake.llm import crosscheck, queries
from clinlake.llm.corpus import read_table
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.benchmark_overlap])
def test_query_matches_reference_sql(spark, sample, query):
    assert_same_rows(
        query(spark, sample), run_sql(crosscheck.get_query_sql(query.__name__), sample)
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    corpus_dir = str(data_root / "sf0.1")
    rows = (
        queries.toxicity_scores(spark, corpus_dir)
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.predicted for row in rows if row.held_out and row.toxic]) >= 0.8
    assert (
        np.mean([row.predicted for row in rows if row.held_out and not row.toxic])
        <= 0.01
    )


def test_language_id_accuracy_on_held_out_documents(spark, sample):
    rows = (
        queries.language_id(spark, sample)
        .join(read_table(spark, sample, "documents"), "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


def test_detects_license_notices(spark, sample):
    rows = (
        queries.license_scan(spark, sample)
        .join(read_table(spark, sample, "documents"), "doc_id")
        .collect()
    )
    assert any(row.license for row in rows)
    assert all(
        bool(row.license) == ("icense" in row.text or "rights reserved" in row.text)
        for row in rows
    )
