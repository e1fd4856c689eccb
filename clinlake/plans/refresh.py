"""End-to-end warehouse refresh, from bucket ingestion to the marts."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime, timedelta
from typing import Any

from clinlake.functions.clock import utc_now
from clinlake.ingest.layout import BUNDLE_PREFIX
from clinlake.ingest.loader import load_bucket
from clinlake.plans import catalog
from clinlake.plans.steps import Outcome, raise_on_error, record_outcomes
from clinlake.plans.transform import run_transform
from clinlake.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

# Any real feed populates these tables, so an empty one indicates an upstream failure.
MAIN_STAGING_TABLES = (
    "stg_patients",
    "stg_encounters",
    "stg_conditions",
    "stg_observations",
    "stg_medications",
    "stg_procedures",
    "stg_immunizations",
    "stg_allergies",
)


def refresh_warehouse(
    warehouse: Warehouse,
    bucket: str,
    prefix: str = BUNDLE_PREFIX,
    selection: Iterable[str] = tuple(catalog.LAYERS),
    now: datetime | None = None,
    inventory: str | None = None,
    **transform_options: Any,
) -> list[Outcome]:
    """Load pending files, run the transform and its tests, and check that the main tables are not empty.

    Both the load and the transform are resumable, so a restart produces the same tables.
    """
    now = now or utc_now()
    load_bucket(warehouse, bucket, prefix, now, inventory)
    before_load = now - timedelta(microseconds=1)
    results = run_transform(
        warehouse,
        selection,
        merge_after=before_load,
        as_of=now.date(),
        **transform_options,
    )
    raise_on_error(results)

    has_rows_by_table = {catalog.RAW_TABLE: not warehouse.raw.read().isEmpty()}
    has_rows_by_table |= {
        result.name: result.rows > 0
        for result in results
        if result.name in MAIN_STAGING_TABLES
    }
    checks = [
        Outcome("check", f"has_rows_{name}", "pass" if has_rows else "fail")
        for name, has_rows in has_rows_by_table.items()
    ]
    record_outcomes(warehouse, checks)
    if empty_tables := [
        name for name, has_rows in has_rows_by_table.items() if not has_rows
    ]:
        log.warning("no rows in %s", ", ".join(empty_tables))
    return results + checks
