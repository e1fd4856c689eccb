"""Run a layer's independent writes concurrently and record the result of each step."""

from __future__ import annotations

import json
import logging
import time
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from clinlake.functions.clock import utc_now
from clinlake.operators.columns import project
from clinlake.operators.joins import union_all
from clinlake.operators.parallel import map_concurrently
from clinlake.plans.warehouse import Warehouse
from clinlake.sources.literals import create_literal_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """Result of a table build or data test. `rows` is the table's row count or the test's failure count."""

    layer: str
    name: str
    status: str
    rows: int | None = None
    seconds: float = 0.0
    message: str | None = None


def run_steps(
    spark: SparkSession, layer: str, names: Iterable[str], step: Callable[[str], object]
) -> list[Outcome]:
    """Call `step` concurrently for each name. An error in one step does not stop the others."""

    def run_step(name: str) -> Outcome:
        start_time = time.monotonic()
        try:
            step(name)
        except Exception as error:
            log.exception("%s failed", name)
            return Outcome(
                layer,
                name,
                "error",
                seconds=time.monotonic() - start_time,
                message=str(error),
            )
        return Outcome(layer, name, "success", seconds=time.monotonic() - start_time)

    return map_concurrently(spark, run_step, names)


def count_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table, computed in a single job."""
    counts = dict.fromkeys(tables, 0)
    if tables:
        labelled_df = union_all(
            project(df, name=lit(name)) for name, df in tables.items()
        )
        counts.update(labelled_df.groupBy("name").count().collect())
    return counts


def with_row_counts(
    results: Sequence[Outcome], read: Callable[[str], DataFrame]
) -> list[Outcome]:
    """Return the results with `rows` set to the output row count of each successful step."""
    counts = count_rows(
        {
            result.name: read(result.name)
            for result in results
            if result.status == "success"
        }
    )
    return [replace(result, rows=counts.get(result.name)) for result in results]


def raise_on_error(results: Iterable[Outcome]) -> None:
    """Raise if any step has status `error`. A data test that found failing rows does not count as an error."""
    if errors := [
        f"{result.name}: {result.message}"
        for result in results
        if result.status == "error"
    ]:
        raise RuntimeError("; ".join(errors))


def _serialize_results(layer: str, steps: Sequence[Outcome]) -> str:
    totals = dict(Counter(step.status for step in steps))
    log.info("%s: %s", layer, totals)
    results = [
        {
            "unique_id": step.name,
            "status": step.status,
            "execution_time": step.seconds,
            "message": step.message,
            "rows": step.rows,
        }
        for step in steps
    ]
    return json.dumps({"totals": totals, "results": results})


def record_outcomes(warehouse: Warehouse, results: Sequence[Outcome]) -> None:
    """Log each layer's status totals and append them, with its step results, to `run_results` as one JSON document."""
    layers = dict.fromkeys(result.layer for result in results)
    documents = [
        {
            "id": invocation_id,
            "layer": layer,
            "text": _serialize_results(layer, [r for r in results if r.layer == layer]),
        }
        for invocation_id, layer in enumerate(layers, start=time.time_ns() // 1000)
    ]
    results_df = project(
        create_literal_df(
            warehouse.spark, documents, "id bigint, layer string, text string"
        ),
        invocation_id="id",
        load_id=warehouse.load_log.read()
        .agg(coalesce(F.max("load_id"), lit(0)))
        .scalar(),
        layer="layer",
        finished_at=lit(utc_now()),
        file_text="text",
    )
    warehouse.run_results.append(results_df)
