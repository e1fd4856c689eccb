"""Completeness and referential integrity checks for the marts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    length,
    lit,
    try_divide,
)

from clinlake.functions.documents import build_struct
from clinlake.operators.columns import project
from clinlake.operators.joins import lookup_join, union_all
from clinlake.operators.parallel import map_concurrently
from clinlake.sources.scratch import materialize
from clinlake.sources.tables import Table

TableReader = Callable[[str], DataFrame]


class ForeignKey(NamedTuple):
    """A column that references the primary key of the `parent` table."""

    table: str
    column: str
    parent: str


PRIMARY_KEYS = {
    "dim_patients": "patient_id",
    "dim_provider": "provider_id",
    "dim_organization": "organization_id",
    "dim_encounter_class": "encounter_class_code",
    "dim_date": "date_key",
    "fct_encounters": "encounter_id",
    "fct_medications": "medication_key",
    "fct_procedures": "procedure_key",
    "fct_observations": "observation_key",
}
FOREIGN_KEYS = (
    ForeignKey("fct_encounters", "patient_id", "dim_patients"),
    ForeignKey("fct_encounters", "provider_id", "dim_provider"),
    ForeignKey("fct_encounters", "organization_id", "dim_organization"),
    ForeignKey("fct_encounters", "encounter_class", "dim_encounter_class"),
    ForeignKey("fct_encounters", "start_date_key", "dim_date"),
    ForeignKey("fct_encounters", "end_date_key", "dim_date"),
    ForeignKey("fct_medications", "patient_id", "dim_patients"),
    ForeignKey("fct_medications", "encounter_id", "fct_encounters"),
    ForeignKey("fct_procedures", "patient_id", "dim_patients"),
    ForeignKey("fct_procedures", "encounter_id", "fct_encounters"),
    ForeignKey("fct_observations", "patient_id", "dim_patients"),
    ForeignKey("fct_observations", "encounter_id", "fct_encounters"),
)
# Staging columns, besides each table's `id`, that the marts use as join keys or to derive the keys above.
KEY_SOURCES = {
    "stg_patients": (),
    "stg_providers": (),
    "stg_organizations": (),
    "stg_encounters": (
        "patient",
        "provider",
        "organization",
        "encounterclass",
        "start",
        "stop",
    ),
    "stg_medications": ("patient", "encounter", "reasoncode_ref"),
    "stg_procedures": ("patient", "encounter", "reasoncode_ref", "code"),
    "stg_observations": ("patient", "encounter", "date"),
}
CRITICAL_COLUMNS = {
    "dim_patients": ("birth_date", "gender", "race", "state", "ssn"),
    "fct_encounters": (
        "patient_id",
        "provider_id",
        "organization_id",
        "encounter_class",
        "encounter_start_datetime",
        "encounter_end_datetime",
    ),
    "fct_medications": ("patient_id", "encounter_id", "medication_code"),
    "fct_procedures": ("patient_id", "encounter_id", "procedure_code"),
    "fct_observations": ("patient_id", "observation_date", "observation_value"),
}


def compute_null_rates(read: TableReader) -> DataFrame:
    """Compute null and empty-string metrics for each of the `CRITICAL_COLUMNS`, with one scan per table."""

    def build_null_metrics(table: str, column: str) -> Column:
        null_count = count_if(isnull(column))
        return build_struct(
            {
                "table_name": lit(table),
                "column_name": lit(column),
                "row_count": count("*"),
                "null_count": null_count,
                "empty_count": count_if(length(column) == 0),
                "null_percent": try_divide(null_count * 100, count("*")),
            }
        )

    return union_all(
        read(table)
        .agg(
            array(*(build_null_metrics(table, column) for column in columns)).alias(
                "rates"
            )
        )
        .select(inline("rates"))
        for table, columns in CRITICAL_COLUMNS.items()
    )


def _build_foreign_key_structs(
    table: str, **field_builders: Callable[[str], Column]
) -> Column:
    """Build an array with one struct per foreign key of `table`.

    Each struct holds the table, column and parent names, plus each of `field_builders` applied to the key column.
    """
    return array(
        *(
            build_struct(
                {
                    "table_name": lit(table),
                    "column_name": lit(key.column),
                    "parent_table": lit(key.parent),
                }
                | {
                    name: build_field(key.column)
                    for name, build_field in field_builders.items()
                }
            )
            for key in FOREIGN_KEYS
            if key.table == table
        )
    )


def materialize_fact_keys(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return `marts` with each fact table projected to its key columns and materialized.

    Use this for marts that are not persisted, since the integrity checks read the keys repeatedly.
    """

    def materialize_keys(table: str) -> DataFrame:
        foreign_key_columns = (key.column for key in FOREIGN_KEYS if key.table == table)
        return materialize(
            marts[table].select(PRIMARY_KEYS[table], *foreign_key_columns), table
        )

    fact_tables = list(dict.fromkeys(key.table for key in FOREIGN_KEYS))
    return {
        **marts,
        **dict(
            zip(
                fact_tables,
                map_concurrently(
                    marts[fact_tables[0]].sparkSession, materialize_keys, fact_tables
                ),
            )
        ),
    }


def orphan_rows(read: TableReader) -> DataFrame:
    """Return the `row_key` and `value` of every fact row whose non-null foreign key has no match in its parent table.

    All keys are unioned and checked in a single anti join, so each table is scanned once per role (child or parent).
    """
    foreign_keys_df = union_all(
        read(table).select(
            col(PRIMARY_KEYS[table]).alias("row_key"),
            inline(
                _build_foreign_key_structs(
                    table, value=lambda column: col(column).cast("string")
                )
            ),
        )
        for table in dict.fromkeys(key.table for key in FOREIGN_KEYS)
    )
    parent_keys_df = union_all(
        project(
            read(parent),
            parent_table=lit(parent),
            value=col(PRIMARY_KEYS[parent]).cast("string"),
        )
        for parent in dict.fromkeys(key.parent for key in FOREIGN_KEYS)
    )
    orphans_df = lookup_join(
        foreign_keys_df.dropna(subset="value"),
        parent_keys_df,
        ["parent_table", "value"],
        "left_anti",
    )
    return orphans_df.select(
        "table_name", "column_name", "parent_table", "row_key", "value"
    )


def check_foreign_keys(read: TableReader, orphans_table: Table) -> DataFrame:
    """Store the output of `orphan_rows` for inspection and return orphan counts for each of the `FOREIGN_KEYS`."""
    join_keys = ["table_name", "column_name", "parent_table"]
    orphan_counts_df = (
        orphans_table.replace(orphan_rows(read))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("orphan_rows"),
            count_distinct("value").alias("orphan_values"),
        )
    )
    checked_counts_df = union_all(
        read(table)
        .agg(_build_foreign_key_structs(table, checked_rows=count).alias("keys"))
        .select(inline("keys"))
        for table in dict.fromkeys(key.table for key in FOREIGN_KEYS)
    )
    return checked_counts_df.join(orphan_counts_df, join_keys, "left").fillna(0)
