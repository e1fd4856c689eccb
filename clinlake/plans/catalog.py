"""Catalog of warehouse tables, grouped by layer."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame

from clinlake.models import intermediate, marts
from clinlake.models.declarations import (
    Model,
    columns_read,
    evaluate,
    get_input_tables,
    get_table_reads,
)
from clinlake.models.resources import Flattener, flatten
from clinlake.models.staging import billing, clinical, parties
from clinlake.operators.parallel import map_concurrently
from clinlake.sources.scratch import materialize

RAW_TABLE = "fhir_bundles"

STAGING: dict[str, Flattener] = {
    flattener.name: flattener
    for flattener in (
        parties.stg_patients,
        parties.stg_providers,
        parties.stg_organizations,
        clinical.stg_encounters,
        clinical.stg_conditions,
        clinical.stg_observations,
        clinical.stg_medications,
        clinical.stg_procedures,
        clinical.stg_immunizations,
        clinical.stg_allergies,
        clinical.stg_careplans,
        clinical.stg_devices,
        clinical.stg_supplies,
        clinical.stg_imaging_studies,
        billing.stg_claims,
        billing.stg_claims_transactions,
        billing.stg_payers,
        billing.stg_payer_transitions,
        billing.stg_claim_insurers,
        billing.stg_coverage_periods,
    )
}
INTERMEDIATE: dict[str, Model] = {
    model.__name__: model
    for model in (
        intermediate.int_claims_enriched,
        intermediate.int_reference_map,
        intermediate.int_medication_reasons,
        intermediate.int_procedure_reasons,
        intermediate.encounter_payers,
    )
}
MARTS: dict[str, Model] = {
    model.__name__: model
    for model in (
        marts.fct_encounters,
        marts.fct_medications,
        marts.fct_procedures,
        marts.fct_observations,
        marts.dim_provider,
        marts.dim_organization,
        marts.dim_payer,
        marts.dim_date,
        marts.dim_encounter_class,
        marts.dim_patients,
        marts.encounter_summary_table,
    )
}
LAYERS = {"staging": STAGING, "intermediate": INTERMEDIATE, "marts": MARTS}
MODELS = INTERMEDIATE | MARTS

# Topologically ordered: every table comes after its inputs.
LAYER_BY_TABLE = {name: layer for layer, names in LAYERS.items() for name in names}

# Report-specific tables that the star schema does not require.
REPORTING_TABLES = (
    "stg_claim_insurers",
    "stg_coverage_periods",
    "encounter_payers",
    "encounter_summary_table",
)
CORE_TABLES = tuple(name for name in LAYER_BY_TABLE if name not in REPORTING_TABLES)


def select_tables(selection: Iterable[str], upstream: bool = False) -> list[str]:
    """Resolve table and layer names to tables in build order. With `upstream`, include all their dependencies."""
    selected = {
        name for selector in selection for name in LAYERS.get(selector, [selector])
    }
    if unknown := selected - set(LAYER_BY_TABLE):
        raise ValueError(f"no such layer or table: {', '.join(sorted(unknown))}")
    if upstream:
        for name in reversed(MODELS):
            if name in selected:
                selected.update(get_input_tables(MODELS[name]))
    return [name for name in LAYER_BY_TABLE if name in selected]


def derive_tables(
    raw_df: DataFrame,
    table_names: Iterable[str],
    consumer: Model | None = None,
    source_columns: Mapping[str, Iterable[str]] | None = None,
    **options: Any,
) -> dict[str, DataFrame]:
    """Build the given tables directly from raw bundles, without a warehouse. `raw_df` is parsed once.

    If a single `consumer` is given, requested staging tables are pruned to the columns it declares. A staging table
    that is read more than once is materialized so that it is only deduplicated once.

    Spark cannot prune columns across the materialized parse output. Callers that read only a few model columns can
    list their `source_columns` by staging table; the other columns of those tables are not extracted and are null.
    """
    table_names = set(table_names)
    required_tables = select_tables(table_names, upstream=True)
    consumers = [MODELS[name] for name in required_tables if name in MODELS] + (
        [consumer] if consumer else []
    )

    def prune_columns(name: str) -> Flattener:
        if source_columns and name in source_columns:
            return STAGING[name].filling(source_columns[name])
        declared_columns = [
            columns_read(model, name)
            for model in consumers
            if name in get_input_tables(model)
        ]
        if None in declared_columns or (name in table_names and consumer is None):
            return STAGING[name]
        return STAGING[name].only(
            column for columns in declared_columns for column in columns
        )

    flatteners = [prune_columns(name) for name in required_tables if name in STAGING]
    tables = flatten(raw_df, flatteners) if flatteners else {}
    read_counts = Counter(
        name for model in consumers for name in get_table_reads(model)
    )
    shared_tables = [name for name in tables if read_counts[name] > 1]
    tables.update(
        zip(
            shared_tables,
            map_concurrently(
                raw_df.sparkSession,
                lambda name: materialize(tables[name], name),
                shared_tables,
            ),
        )
    )
    for name in required_tables:
        if name in MODELS:
            tables[name] = evaluate(
                MODELS[name], tables.__getitem__, spark=raw_df.sparkSession, **options
            )
    return {name: tables[name] for name in table_names}
