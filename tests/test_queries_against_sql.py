"""Compare every query that has a SQL equivalent with DuckDB on sample, corrupted and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from clinlake.models.marts import dim_date
from clinlake.queries import (
    crosscheck,
    ingest,
    marts,
    quality,
    reports,
    staging,
    streams,
    warehouse,
)
from tests import samples
from tests.compare import assert_same_rows, run_reference_query

QUERIES = {
    name: query
    for module in (ingest, warehouse, staging, marts, reports, quality, streams)
    for name, query in vars(module).items()
    if name in crosscheck.names() and query.__module__ == module.__name__
}


@pytest.fixture(scope="module")
def datasets(sample, tmp_path_factory):
    return {
        "sample": sample,
        "damaged": samples.write_corrupted_copy(
            sample, tmp_path_factory.mktemp("damaged")
        ),
        "empty": samples.write_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Precompute the selected test cases concurrently, since a single query leaves most cores idle."""

    def run_query(name, dataset):
        return QUERIES[name](spark, datasets[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_equals_its_sql"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "damaged", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_equals_its_sql(name, dataset, results, datasets):
    assert_same_rows(
        results[name, dataset].result(), run_reference_query(name, datasets[dataset])
    )


def test_dim_date_matches_reference_sql(spark, tiny_sample):
    assert_same_rows(
        dim_date(spark=spark), run_reference_query("dim_date", tiny_sample)
    )
