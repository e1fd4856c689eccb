"""Parse raw bundles and flatten their resources into typed rows.

A resource may be received many times, and each occurrence is a version. The latest version is the one with the
most recent load time, with ties broken by the highest file key and then the last position in the bundle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    posexplode_outer,
    transform,
    when,
)

from clinlake.functions.documents import (
    JsonArray,
    let,
    map_items,
    parse_fields,
    parse_with_schema,
    build_struct,
    shaped_columns,
    text,
    cast_to_schema,
)
from clinlake.models.shapes import ELEMENT_SHAPES
from clinlake.operators.columns import project
from clinlake.operators.latest import get_latest_records
from clinlake.session import small_scan_splits, unshredded_writes, unsorted_writes
from clinlake.sources.scratch import materialize

VERSION_COLUMNS = ("loaded_at", "file_key", "entry_no")


@dataclass(frozen=True)
class Derived:
    """A column derived from a table's other columns, computed only after deduplication.

    It may instead be derived from one VARIANT `element` of the resource, which is passed through deduplication
    as is. Deferring the extraction saves work for resource types with many duplicates.
    """

    value: Column | str
    element: str | None = None


Columns = dict[str, Column | Derived]


def build_entry_schema(elements: Iterable[str] = ()) -> str:
    """Build the DDL schema for each entry's resource type, id and the given top-level resource `elements`."""
    variant_fields = "".join(
        f", `{element}`: variant" for element in dict.fromkeys(["id", *elements])
    )
    return (
        f"entry: array<struct<resource: struct<resourceType: string{variant_fields}>>>"
    )


def summarize_bundle(source: str) -> Column:
    """Return ``struct<valid, entry_count>``: whether `source` is valid JSON, and its entry array's length, if any."""
    return let(
        parse_fields(source, "entry: array<struct<>>"),
        lambda parsed: build_struct(
            {
                "valid": parsed["valid"],
                "entry_count": array_size(parsed["body"]["entry"]).cast("bigint"),
            }
        ),
    )


def deduplicate_loads(raw_df: DataFrame) -> DataFrame:
    """Keep one row per file load. Rows with the same file key and load time are exact duplicates."""
    return raw_df.dropDuplicates(["file_key", "loaded_at"])


def _parse_resources(elements: Iterable[str]) -> Column:
    return parse_fields("bundle_data", build_entry_schema(elements))["body"]["entry"][
        "resource"
    ]


def _parse_typed_resources(elements: Sequence[str]) -> Column:
    """Like `_parse_resources`, but with declared element schemas. Only nonconforming bundles fall back to VARIANT."""
    schema = {"resourceType": "string"} | {
        name: ELEMENT_SHAPES.get(name, "variant") for name in ("id", *elements)
    }

    def cast_resource(resource: Column) -> Column:
        typed_fields = {
            name: cast_to_schema(resource[name], schema[name])
            for name in schema
            if name in ELEMENT_SHAPES
        }
        return build_struct({name: resource[name] for name in schema} | typed_fields)

    typed_resources = parse_with_schema(
        "bundle_data", {"entry": [{"resource": schema}]}
    )["entry"]["resource"]
    return coalesce(
        typed_resources, transform(_parse_resources(elements), cast_resource)
    )


def _explode_versions(
    raw_df: DataFrame, resource_types: Iterable[str], resources: Column
) -> DataFrame:
    entries = raw_df.select(
        "loaded_at", "file_key", posexplode(resources).alias("entry_no", "resource")
    )
    return entries.select(*VERSION_COLUMNS, "resource.*").filter(
        col("resourceType").isin(*sorted(set(resource_types)))
    )


def extract_resource_versions(
    raw_df: DataFrame, resource_types: Iterable[str], elements: Iterable[str] = ()
) -> DataFrame:
    """Return all versions of the given types, with `resourceType`, `VERSION_COLUMNS`, and VARIANT `id`/`elements`."""
    return _explode_versions(raw_df, resource_types, _parse_resources(elements))


def get_latest_resources(
    raw_df: DataFrame,
    resource_types: Iterable[str],
    elements: Iterable[str],
    columns: Mapping[str, Column],
) -> DataFrame:
    """Return `resource_type`, `id` and `columns` for the latest version of each resource with a non-null id."""
    projection = {"resource_type": col("resourceType"), "id": text("id"), **columns}
    versions = extract_resource_versions(raw_df, resource_types, elements).select(
        *VERSION_COLUMNS, *(column.alias(name) for name, column in projection.items())
    )
    return get_latest_records(
        versions.filter(col("id").isNotNull()), ["resource_type", "id"], VERSION_COLUMNS
    ).drop(*VERSION_COLUMNS)


@dataclass(frozen=True)
class Flattener:
    """A staging table definition that flattens one resource type into rows keyed by `id`.

    `define` returns the columns as expressions over the resource's `elements`. Each resource produces one row, unless
    `each` supplies an array to explode; `define` then takes an item and its position. An `incremental` table is
    upserted; other tables are fully overwritten.
    """

    name: str
    kind: str
    elements: tuple[str, ...]
    define: Callable[..., Columns]
    each: Callable[[], JsonArray] | None
    incremental: bool
    kept: frozenset[str] | None = None
    filled: frozenset[str] | None = None

    @property
    def rows(self) -> Column:
        """A resource's row as a struct, or its rows as an array of structs."""
        return _build_expressions(self, shaped=False)[0]

    @property
    def shaped_rows(self) -> Column:
        """`rows` for a resource whose elements were parsed with their declared schemas."""
        return _build_expressions(self, shaped=True)[0]

    @property
    def columns(self) -> dict[str, Column | str]:
        """The table's output columns as expressions over the fields of `rows`."""
        return _build_expressions(self, shaped=True)[1]

    @property
    def version(self) -> tuple[str, ...]:
        """The ordering columns that determine the latest row for an id."""
        return (*VERSION_COLUMNS, "part_no") if self.each else VERSION_COLUMNS

    def only(self, columns: Iterable[str]) -> Flattener:
        """Return a copy pruned to `id`, `loaded_at` and `columns`. Pruned columns are never extracted."""
        return replace(self, kept=frozenset(["id", *columns]))

    def filling(self, columns: Iterable[str]) -> Flattener:
        """Like `only`, but keep pruned columns as nulls, for when a model selects them and nothing reads them."""
        return replace(self, filled=frozenset(["id", *columns]))


def _null_like(column: Column) -> Column:
    return when(lit(False), column)


@cache
def _build_expressions(
    flattener: Flattener, shaped: bool
) -> tuple[Column, dict[str, Column | str]]:
    """Build the row and output column expressions. Cached because this takes hundreds of JVM calls."""
    columns: dict[str, Column | str] = {}

    def build_row(*item_args: Column) -> Column:
        row_fields = {}
        for name, column in flattener.define(*item_args).items():
            if flattener.kept is not None and name not in flattener.kept:
                continue
            is_populated = flattener.filled is None or name in flattener.filled
            if not isinstance(column, Derived):
                columns[name], row_fields[name] = name, (
                    column if is_populated else _null_like(column)
                )
            elif column.element is None:
                columns[name] = column.value
            elif is_populated:
                columns[name], row_fields[column.element] = column.value, col(
                    column.element
                )
            else:
                columns[name] = _null_like(column.value)
                row_fields.setdefault(column.element, _null_like(col(column.element)))
        return build_struct(row_fields)

    with shaped_columns(ELEMENT_SHAPES if shaped else {}):
        rows = map_items(flattener.each(), build_row) if flattener.each else build_row()
    return rows, columns


def flattens(
    resource_type: str,
    elements: str,
    *,
    each: Callable[[], JsonArray] | None = None,
    incremental: bool = True,
) -> Callable[[Callable[..., Columns]], Flattener]:
    """Declare a staging table named after the decorated function. `elements` lists what it reads besides `id`."""
    return lambda func: Flattener(
        func.__name__, resource_type, tuple(elements.split()), func, each, incremental
    )


def flatten_versions(
    raw_df: DataFrame,
    flatteners: Sequence[Flattener],
    loaded_after: Mapping[str, datetime] | None = None,
) -> DataFrame:
    """Return one row per resource version, with each staging table's rows in a nested column. Supports streaming.

    `raw_df` is scanned and parsed once, regardless of the number of tables. `loaded_after` maps table names to
    high-water marks; those tables include only later loads.
    """
    loaded_after = loaded_after or {}
    if all(flattener.name in loaded_after for flattener in flatteners):
        raw_df = raw_df.filter(col("loaded_at") > min(loaded_after.values()))

    def build_table_column(flattener: Flattener) -> Column:
        if len(flatteners) == 1:
            # Without a conditional around the rows, Spark can prune fields that are unused downstream.
            return flattener.rows.alias(flattener.name)
        predicate = col("resourceType") == flattener.kind
        if flattener.name in loaded_after:
            predicate &= col("loaded_at") > loaded_after[flattener.name]
        return when(predicate, flattener.shaped_rows).alias(flattener.name)

    resource_types = [flattener.kind for flattener in flatteners]
    elements = [element for flattener in flatteners for element in flattener.elements]
    resources = (
        _parse_resources(elements)
        if len(flatteners) == 1
        else _parse_typed_resources(elements)
    )
    return _explode_versions(raw_df, resource_types, resources).select(
        *VERSION_COLUMNS, *map(build_table_column, flatteners), "resourceType"
    )


def get_latest_staging_rows(versions: DataFrame, flattener: Flattener) -> DataFrame:
    """Extract one table from the `flatten_versions` output: the latest row per id, with its version columns."""
    table_column = col(flattener.name)
    row = (
        posexplode_outer(table_column).alias("part_no", "row")
        if flattener.each
        else table_column.alias("row")
    )
    rows_df = versions.filter(col("resourceType") == flattener.kind).select(
        *VERSION_COLUMNS, row
    )
    valid_df = rows_df.select("row.*", *flattener.version).filter(col("id").isNotNull())
    latest_df = get_latest_records(valid_df, ["id"], flattener.version)
    return project(
        latest_df,
        **flattener.columns,
        **{column: column for column in flattener.version},
    )


def flatten(
    raw_df: DataFrame,
    flatteners: Sequence[Flattener],
    loaded_after: Mapping[str, datetime] | None = None,
) -> dict[str, DataFrame]:
    """Return the staging tables, keyed by name.

    With multiple tables, the `flatten_versions` output is materialized, partitioned by resource type, so that each
    table reads only its own partition.
    """
    versions = flatten_versions(raw_df, flatteners, loaded_after)
    if len(flatteners) > 1:
        spark = raw_df.sparkSession
        # Without rebalancing, every scan task would write a small file for every resource type.
        rebalanced_df = versions.hint("rebalance", "resourceType")
        with small_scan_splits(spark), unsorted_writes(
            spark, len(flatteners)
        ), unshredded_writes(spark):
            versions = materialize(
                rebalanced_df, "versions", partition_by=["resourceType"]
            )
    return {
        flattener.name: get_latest_staging_rows(versions, flattener).drop(
            "file_key", "entry_no", "part_no"
        )
        for flattener in flatteners
    }
