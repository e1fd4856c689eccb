"""Transform raw bundles into staging, intermediate and mart tables, then run the data tests."""

from __future__ import annotations

import logging
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from functools import cache
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clinlake.functions.clock import utc_now
from clinlake.models.declarations import evaluate, get_input_tables, get_table_reads
from clinlake.models.descriptions import get_key_columns
from clinlake.plans import catalog
from clinlake.plans.incremental import refresh_staging, get_watermarks
from clinlake.plans.steps import Outcome, record_outcomes, run_steps, with_row_counts
from clinlake.plans.warehouse import Warehouse
from clinlake.quality.data_tests import DECLARED_TESTS, run_data_tests
from clinlake.sources.scratch import materialize

log = logging.getLogger(__name__)

StagingMode = Literal["declared", "replace", "merge"]


def run_transform(
    warehouse: Warehouse,
    selection: Iterable[str] = tuple(catalog.LAYERS),
    *,
    staging_mode: StagingMode = "declared",
    lookback_days: float = 0,
    merge_after: datetime | None = None,
    loaded_before: datetime | None = None,
    as_of: date | None = None,
    test: bool = True,
) -> list[Outcome]:
    """Build the selected layers and tables, run their data tests, and record the step results.

    After an error, downstream layers and the tests are skipped. Each table write is atomic, so a rerun is enough
    to recover.

    By default, staging tables declared incremental are upserted and the rest are replaced, which requires parsing
    all bundles. `staging_mode="replace"` is a full refresh. `"merge"` upserts into every staging table and reads only
    new loads; the result is the same as long as the raw table is append-only. A merge reads loads after the table's
    watermark minus `lookback_days`, or after `merge_after` if that is earlier. Set `loaded_before` to build the
    tables as of that time.
    """
    names = catalog.select_tables(selection)
    read = _make_table_reader(warehouse, names)
    results: list[Outcome] = []

    def has_errors() -> bool:
        return any(result.status == "error" for result in results)

    for layer, layer_tables in catalog.LAYERS.items():
        selected_names = [name for name in names if name in layer_tables]
        if has_errors() or not selected_names:
            results += [Outcome(layer, name, "skipped") for name in selected_names]
        elif layer_tables is catalog.STAGING:
            results += _build_staging(
                warehouse,
                selected_names,
                staging_mode,
                lookback_days,
                merge_after,
                loaded_before,
            )
        else:
            results += _build_models(
                warehouse, read, layer, selected_names, as_of or utc_now().date()
            )
    results = with_row_counts(results, read)
    if test and not has_errors():
        tests = [
            data_test
            for data_test in DECLARED_TESTS
            if data_test.table in (catalog.RAW_TABLE, *names)
        ]
        results += run_data_tests(warehouse, warehouse.read, tests)
    record_outcomes(warehouse, results)
    return results


def _make_table_reader(
    warehouse: Warehouse, names: Sequence[str]
) -> Callable[[str], DataFrame]:
    """Return a caching version of `warehouse.read` for building the named tables. Use it only after staging is built.

    Reading a table with pending merges requires a join over all its rows. If the models read such a table more than
    once, the first read materializes the result for reuse.
    """
    read_counts = Counter(
        table
        for name in names
        if name in catalog.MODELS
        for table in get_table_reads(catalog.MODELS[name])
    )
    shared_table_locks = {
        name: threading.Lock() for name in catalog.STAGING if read_counts[name] > 1
    }

    @cache
    def read_cached(name: str) -> DataFrame:
        table = warehouse.table(name)
        return (
            materialize(table.read(), name)
            if len(table.folders()) > 1
            else table.read()
        )

    def read(name: str) -> DataFrame:
        if name not in shared_table_locks:
            return warehouse.read(name)
        with shared_table_locks[name]:
            return read_cached(name)

    return read


def _build_staging(
    warehouse: Warehouse,
    names: Sequence[str],
    mode: StagingMode,
    lookback_days: float,
    merge_after: datetime | None,
    loaded_before: datetime | None,
) -> list[Outcome]:
    incremental_names = [name for name in names if catalog.STAGING[name].incremental]
    names_to_merge = {"declared": incremental_names, "replace": [], "merge": names}[
        mode
    ]
    try:
        watermarks = get_watermarks(
            {name: warehouse.table(name) for name in names_to_merge},
            lookback_days=lookback_days,
        )
        watermarks = {
            name: min(watermark, merge_after or watermark)
            for name, watermark in watermarks.items()
        }
        raw_df = (
            warehouse.raw.read_after(min(watermarks.values()))
            if len(watermarks) == len(names)
            else warehouse.raw.read()
        )
        if loaded_before:
            raw_df = raw_df.filter(col("loaded_at") < loaded_before)
        return refresh_staging(warehouse, raw_df, names, watermarks)
    except Exception as error:
        log.exception("reading the raw table failed")
        return [Outcome("staging", name, "error", message=str(error)) for name in names]


def _build_models(
    warehouse: Warehouse,
    read: Callable[[str], DataFrame],
    layer: str,
    names: Sequence[str],
    as_of: date,
) -> list[Outcome]:
    """Build the named models in dependency order."""

    def build_model(name: str) -> None:
        df = evaluate(catalog.MODELS[name], read, spark=warehouse.spark, as_of=as_of)
        if name.startswith("fct_"):
            # Range-partition and sort so single-patient queries skip most files and skewed patients span several files.
            sort_columns = "patient_id", *get_key_columns(name)
            df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        warehouse.table(name).replace(df)

    downstream_names = [
        name
        for name in names
        if set(get_input_tables(catalog.MODELS[name])) & set(names)
    ]
    results = run_steps(
        warehouse.spark,
        layer,
        [name for name in names if name not in downstream_names],
        build_model,
    )
    if not downstream_names or any(result.status == "error" for result in results):
        return results + [Outcome(layer, name, "skipped") for name in downstream_names]
    return results + _build_models(warehouse, read, layer, downstream_names, as_of)
