"""Validate documents breadth-first, joining the objects at each nesting level to their type definitions.

The definitions are small enough for Spark to broadcast, so the traversal needs no shuffle. It has no depth limit.
Invariants and reference targets are not validated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from clinlake.conformance.definitions import ANY_RESOURCE, Definitions
from clinlake.conformance.rules import check_object, build_step
from clinlake.functions.documents import is_object, object_to_map, parse, text
from clinlake.ingest.layout import is_json
from clinlake.operators.columns import with_column_once
from clinlake.operators.joins import union_all
from clinlake.sources.scratch import materialize

# Materialize intermediate results after this many levels to keep the query plan small at any nesting depth.
_LEVELS_PER_PASS = 6
_LOCATION_COLUMNS = ("folder", "file_name", "resource_type", "resource_id", "path")


def _parse_documents(landing_df: DataFrame) -> DataFrame:
    """Parse each JSON file into a resource to validate, or a violation if it is not a JSON object."""
    parsed_df = with_column_once(
        landing_df.filter(is_json()), "parsed", parse("file_text")
    )
    root_step = (
        when(
            isnull("parsed"),
            build_step(None, rule="not_json", detail="the text is not one JSON value"),
        )
        .when(
            ~is_object("parsed"),
            build_step(None, rule="type", detail="expected a resource"),
        )
        .otherwise(build_step(None, type=ANY_RESOURCE, value=col("parsed")))
    )
    null_string = lit(None).cast("string")
    roots_df = parsed_df.withColumns(
        {
            "resource_type": null_string,
            "resource_id": null_string,
            "path": lit("$"),
            "root": root_step,
        }
    )
    return roots_df.select(*_LOCATION_COLUMNS, "root.*")


def _build_validation_steps(patterns: Mapping[str, str]) -> Column:
    """Build the validation steps for a row joined to its type definition. Existing violations pass through."""
    is_unknown_resource_type = (col("type") == ANY_RESOURCE) & ~coalesce(
        "is_kind", lit(False)
    )
    return (
        when(
            isnotnull("rule"),
            array(build_step(None, rule=col("rule"), detail=col("detail"))),
        )
        .when(
            is_unknown_resource_type,
            array(
                build_step(
                    None,
                    rule="unknown_kind",
                    detail="the definitions have no such kind",
                )
            ),
        )
        .otherwise(
            check_object(
                object_to_map("value"), col("defined"), col("constraints"), patterns
            )
        )
    )


def _expand_objects(
    objects_df: DataFrame, types_df: DataFrame, steps: Column
) -> DataFrame:
    """Explode each object into rows for its violations and nested objects."""

    def extract_or_inherit(resource_field: str, fallback_column: str) -> Column:
        return when(
            col("type") == ANY_RESOURCE, text("value", resource_field)
        ).otherwise(col(fallback_column))

    resolved_df = objects_df.withColumns(
        {
            "owner": extract_or_inherit("resourceType", "type"),
            "resource_type": extract_or_inherit("resourceType", "resource_type"),
            "resource_id": extract_or_inherit("id", "resource_id"),
        }
    )
    children_df = resolved_df.join(types_df, "owner", "left").select(
        *_LOCATION_COLUMNS, inline(steps)
    )
    return children_df.withColumn("path", concat_ws(".", "path", "name")).drop("name")


def validate_conformance(landing_df: DataFrame, definitions: Definitions) -> DataFrame:
    """Return one row per violation in the landing store's JSON files, with file, resource, JSON `path` and `rule`.

    The rules are `not_json`, `required`, `cardinality`, `type`, `format`, `code`, `unknown_element` and
    `unknown_kind`. Fields whose type has no definition are reported as `unchecked_type`, never silently skipped.
    """
    types_df = materialize(definitions.owners(), "types")
    steps = _build_validation_steps(definitions.patterns())
    objects_df = _parse_documents(landing_df)
    violation_dfs = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            objects_df = _expand_objects(objects_df, types_df, steps)
        materialized_df = materialize(objects_df, "conformance")
        violation_dfs.append(
            materialized_df.dropna(subset="rule").select(
                *_LOCATION_COLUMNS, "rule", "detail"
            )
        )
        objects_df = materialized_df.filter(isnull("rule"))
        if objects_df.isEmpty():
            return union_all(violation_dfs)
