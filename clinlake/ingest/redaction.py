"""Redaction of Patient resources in bundles.

Objects are parsed as maps of VARIANT rather than with a fixed schema, so fields that are not explicitly modified
pass through unchanged, whether or not FHIR defines them.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    flatten,
    isnotnull,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_keys,
    parse_json,
    to_variant_object,
    transform,
    try_element_at,
    when,
)

from clinlake.functions.documents import (
    get,
    items,
    items_with_json,
    object_to_map,
    parse,
    text,
    to_json,
)
from clinlake.ingest.results import JobResult, report
from clinlake.models.resources import deduplicate_loads
from clinlake.operators.columns import project, with_column_once
from clinlake.sources.tables import Table

# Direct patient identifiers to remove, and the placeholder that replaces the patient's name.
IDENTIFYING_FIELDS = ("address", "telecom", "identifier")
REDACTED_NAME = [{"text": "REDACTED"}]


def _update_fields(
    fields: Column, remove: Sequence[str], assign: Mapping[str, Column]
) -> Column:
    unchanged_fields = map_filter(fields, lambda name, _: ~name.isin(*remove, *assign))
    return map_concat(
        unchanged_fields,
        *(create_map(lit(name), value) for name, value in assign.items()),
    )


def _to_variant_literals(values: Mapping[str, Any] | None) -> dict[str, Column]:
    return {
        name: parse_json(lit(json.dumps(value)))
        for name, value in (values or {}).items()
    }


def _join_json_parts(prefix: str, parts: Column, suffix: str) -> Column:
    return concat(lit(prefix), array_join(parts, ","), lit(suffix))


def _is_patient(entry: Column) -> Column:
    return text(entry, "resource.resourceType") == "Patient"


def rewrite_patients(
    df: DataFrame,
    json_column: Column | str,
    remove: Sequence[str],
    assign: Mapping[str, Any] | None = None,
    assign_to_bundle: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Add `bundle_json`: the document in `json_column` with fields removed from and assigned to every Patient.

    `bundle_json` is null unless the document is a JSON object. Also adds `entry_count` and `patients`, which holds
    each Patient's original fields so that removals can be counted.
    """

    def serialize_entry(entry: Column) -> Column:
        resource = to_variant_object(
            _update_fields(
                object_to_map(entry["value"], "resource"),
                remove,
                _to_variant_literals(assign),
            )
        )
        rewritten = to_json(
            _update_fields(object_to_map(entry["value"]), [], {"resource": resource})
        )
        return when(_is_patient(entry["value"]), rewritten).otherwise(entry["json"])

    def serialize_field(field: Column) -> Column:
        entries = _join_json_parts(
            "[",
            transform(
                items_with_json(json_column, "entry", "entries"), serialize_entry
            ),
            "]",
        )
        value = when(
            (field["key"] == "entry") & isnotnull("entries"), entries
        ).otherwise(to_json(field["value"]))
        return concat(to_json(field["key"].cast("variant")), lit(":"), value)

    bundles = with_column_once(df, "bundle", object_to_map(parse(json_column)))
    bundles = bundles.withColumn(
        "entries", get(try_element_at("bundle", lit("entry")), as_type="array<variant>")
    )
    bundle = (
        _update_fields(col("bundle"), [], _to_variant_literals(assign_to_bundle))
        if assign_to_bundle
        else col("bundle")
    )
    patients = F.filter(coalesce("entries", array()), _is_patient)
    new_columns = {
        "entry_count": coalesce(array_size("entries"), lit(0)).cast("bigint"),
        "patients": transform(patients, lambda entry: object_to_map(entry, "resource")),
        "bundle_json": _join_json_parts(
            "{", transform(map_entries(bundle), serialize_field), "}"
        ),
    }
    return bundles.withColumns(new_columns).drop("bundle", "entries")


def count_patient_items(field: str) -> Column:
    """Count the elements of an array `field` across the `patients` column added by `rewrite_patients`."""
    items_per_patient = transform(
        "patients", lambda patient: items(try_element_at(patient, lit(field)))
    )
    return array_size(flatten(items_per_patient)).cast("bigint")


def count_patient_fields(fields: Sequence[str]) -> Column:
    """Count occurrences of `fields`, including empty ones, in the `patients` column added by `rewrite_patients`."""
    field_names = flatten(transform("patients", lambda patient: map_keys(patient)))
    return array_size(F.filter(field_names, lambda name: name.isin(*fields))).cast(
        "bigint"
    )


def deidentify(raw: DataFrame, target: Table) -> JobResult:
    """Write the bundles to `target` with patient names, addresses, contact details and identifiers redacted.

    Rows that are not JSON objects cannot be redacted, so only their keys are kept and returned in `set_aside`. Dates,
    extensions and free text are not redacted. Neither are file keys, which contain the patient's name in the
    standard layout.
    """
    redacted = rewrite_patients(
        deduplicate_loads(raw),
        "bundle_data",
        IDENTIFYING_FIELDS,
        {"name": REDACTED_NAME},
    )
    stored = target.replace(
        project(
            redacted,
            file_key="file_key",
            loaded_at="loaded_at",
            entry_count="entry_count",
            patients_redacted=array_size("patients").cast("bigint"),
            fields_removed=count_patient_fields(IDENTIFYING_FIELDS),
            bundle_json="bundle_json",
            readable=isnotnull("bundle_json"),
        )
    )
    is_readable = col("readable")
    counts = stored.agg(
        count_if(is_readable).alias("bundles"),
        F.sum("patients_redacted").alias("patients_redacted"),
        count_if(~is_readable).alias("unreadable_rows"),
    )
    unreadable_rows = stored.filter(~is_readable).select("file_key", "loaded_at")
    return JobResult(
        stored.filter(is_readable).drop(is_readable),
        unreadable_rows,
        report("de-identification", counts),
    )
