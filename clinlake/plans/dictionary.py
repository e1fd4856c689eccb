"""Data dictionary generation for an existing warehouse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from clinlake.models.descriptions import (
    TABLE_DESCRIPTIONS,
    describe_column,
    get_key_columns,
)
from clinlake.plans import catalog
from clinlake.plans.steps import count_rows
from clinlake.plans.warehouse import Warehouse
from clinlake.quality.data_tests import DECLARED_TESTS, DataTest, not_null, unique
from clinlake.sources.literals import create_literal_df

_DICTIONARY_SCHEMA = (
    "layer string, table_name string, column_name string, data_type string, is_key boolean, tested_unique boolean, "
    "tested_not_null boolean, row_count bigint, table_description string, column_description string"
)


def build_data_dictionary(
    warehouse: Warehouse, table_names: Iterable[str] = tuple(catalog.LAYER_BY_TABLE)
) -> DataFrame:
    """Overwrite the data dictionary with one row per column of each given table that exists, and publish comments.

    Types and row counts come from the stored tables. No tables are rebuilt, and data test results are ignored.
    """
    tables = {
        name: warehouse.read(name)
        for name in table_names
        if warehouse.table(name).exists()
    }
    row_counts = count_rows(tables)
    entries = [
        {
            "layer": catalog.LAYER_BY_TABLE[name],
            "table_name": name,
            "column_name": column,
            "data_type": data_type,
            "is_key": column in get_key_columns(name),
            "tested_unique": DataTest(name, column, unique) in DECLARED_TESTS,
            "tested_not_null": DataTest(name, column, not_null) in DECLARED_TESTS,
            "row_count": row_counts[name],
            "table_description": TABLE_DESCRIPTIONS[name],
            "column_description": describe_column(name, column),
        }
        for name, df in tables.items()
        for column, data_type in df.dtypes
    ]
    warehouse.publish()
    return warehouse.dictionary.replace(
        create_literal_df(warehouse.spark, entries, _DICTIONARY_SCHEMA)
    )
