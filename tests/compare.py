"""Table comparison helpers that ignore row order and tolerate floating-point summation error."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clinlake.queries import crosscheck


def to_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dicts, with TIMESTAMP values as timezone-aware datetimes and TIMESTAMP_NTZ as naive ones."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def index_by_key(table: DataFrame | pa.Table, key: str) -> dict:
    rows = to_dicts(table)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} repeats"
    return rows_by_key


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return pa.table(connection.sql(statement))


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB."""
    return run_sql(crosscheck.render_sql(name), data_dir)


def _sort_key(row: dict) -> tuple:
    exact_values = [
        (value is None, value)
        for value in row.values()
        if not isinstance(value, float) and value is not None
    ]
    rounded_floats = [
        round(value, 4) for value in row.values() if isinstance(value, float)
    ]
    return [value is None for value in row.values()], exact_values, rounded_floats


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = sorted(to_dicts(actual), key=_sort_key)
    expected_rows = sorted(to_dicts(expected), key=_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        mismatches = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert not mismatches, f"{mismatches} in {left}"
