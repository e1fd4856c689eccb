"""Column expressions that validate a single JSON object against the FHIR definitions.

The checks produce an array of validation steps. Each step names a field of the object and is either a violation
(`rule` and `detail`) or a nested object pending validation (`type` and `value`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    format_string,
    is_variant_null,
    isnotnull,
    lit,
    map_entries,
    size,
    to_json,
    transform,
    try_element_at,
    when,
)

from clinlake.conformance.definitions import ANY_RESOURCE
from clinlake.functions.documents import (
    get,
    is_object,
    is_string,
    items,
    let,
    build_struct,
    text,
)

_STEP_FIELDS = {
    "name": "string",
    "rule": "string",
    "detail": "string",
    "type": "string",
    "value": "variant",
}


def build_step(name: Column | None, **fields: Column | str) -> Column:
    """Build a validation step struct, with omitted fields set to null. A null name refers to the object itself."""
    values = {"name": name, **fields}
    return build_struct(
        {
            field: lit(values.get(field)).cast(data_type)
            for field, data_type in _STEP_FIELDS.items()
        }
    )


def _json_type(value: Column) -> Column:
    return (
        when(is_object(value), "object")
        .when(is_string(value), "string")
        .when(isnotnull(get(value, as_type="array<variant>")), "array")
        .when(get(value, as_type="string").isin("true", "false"), "boolean")
        .when(isnotnull(get(value, as_type="double")), "number")
        .otherwise("null")
    )


def _is_in_value_set(value: Column, codes: Column) -> Column:
    """Check whether `codes` contains the string value, the object's `code`, or the code of any of its codings."""

    def is_allowed_code(code: Column) -> Column:
        return is_string(code) & coalesce(
            array_contains(codes, get(code, as_type="string")), lit(False)
        )

    has_allowed_coding = exists(
        items(value, "coding"), lambda coding: is_allowed_code(get(coding, "code"))
    )
    return (
        is_allowed_code(value)
        | is_allowed_code(get(value, "code"))
        | has_allowed_coding
    )


def _check_value(
    name: Column, value: Column, definition: Column, patterns: Mapping[str, str]
) -> Column:
    """Return the validation steps for a single value. Null entries mean no violation."""
    data_type = definition["type"]
    value_set = definition["value_set"]
    is_resource = (data_type == ANY_RESOURCE) | (definition["form"] == "resource")
    expected_json_type = when(is_resource, "object").otherwise(definition["form"])

    def build_violation(rule: str, expected: Column, actual: Column) -> Column:
        return build_step(
            name,
            rule=rule,
            detail=format_string("expected %s, found %s", expected, actual),
        )

    def matches_pattern(value_text: Column) -> Column:
        matches = (
            when(data_type == type_name, value_text.rlike(rf"\A(?:{regex})\z"))
            for type_name, regex in patterns.items()
        )
        return coalesce(*matches, lit(True))

    def validate(json_type: Column) -> Column:
        is_invalid_code = value_set.isNotNull() & ~_is_in_value_set(
            value, definition["codes"]
        )
        code_violation = when(
            is_invalid_code, build_violation("code", value_set, to_json(value))
        )
        return (
            when(
                expected_json_type.isNull(),
                array(build_step(name, rule="unchecked_type", detail=data_type)),
            )
            .when(
                json_type != expected_json_type,
                array(build_violation("type", data_type, json_type)),
            )
            .when(
                json_type == "object",
                array(build_step(name, type=data_type, value=value), code_violation),
            )
            .when(
                ~let(text(value), matches_pattern),
                array(
                    build_violation("format", data_type, to_json(value)), code_violation
                ),
            )
            .otherwise(array(code_violation))
        )

    return let(_json_type(value), validate)


def _check_member(
    name: Column, value: Column, definition: Column, patterns: Mapping[str, str]
) -> Column:
    is_list = definition["is_list"]

    def build_violation(rule: str, detail: Column | str) -> Column:
        return array(build_step(name, rule=rule, detail=detail))

    def validate_item(item: Column, index: Column) -> Column:
        item_path = when(is_list, concat(name, lit("["), index, lit("]"))).otherwise(
            name
        )
        return _check_value(item_path, item, definition, patterns)

    def validate(array_value: Column) -> Column:
        exceeds_max_items = array_size(array_value) > definition["max_items"]
        size_violation = when(
            exceeds_max_items,
            build_violation(
                "cardinality", format_string("over %d items", definition["max_items"])
            ),
        )
        item_steps = flatten(
            transform(coalesce(array_value, array(value)), validate_item)
        )
        return (
            when(
                ~is_list & array_value.isNotNull(),
                build_violation("cardinality", "expected one value, found an array"),
            )
            .when(
                is_list & array_value.isNull(),
                build_violation("cardinality", "expected an array"),
            )
            .when(
                definition["required"] & (array_size(array_value) == 0),
                build_violation("required", "the array is empty"),
            )
            .otherwise(concat(coalesce(size_violation, array()), item_steps))
        )

    field_steps = let(get(value, as_type="array<variant>"), validate)
    return when(definition.isNotNull(), field_steps).otherwise(
        build_violation("unknown_element", "there is no such element")
    )


def _check_presence(field_names: Column, constraint: Column) -> Column:
    """Return a violation if a required element is missing or a choice element has multiple types set, else null."""
    element = constraint["element"]
    present_names = array_intersect(constraint["names"], field_names)
    return when(
        size(present_names) > 1,
        build_step(
            element, rule="cardinality", detail=array_join(present_names, " and ")
        ),
    ).when(
        constraint["required"] & (size(present_names) == 0),
        build_step(element, rule="required", detail="missing"),
    )


def check_object(
    fields: Column,
    field_definitions: Column,
    constraints: Column,
    patterns: Mapping[str, str],
) -> Column:
    """Validate an object's `fields` against its type's row in `Definitions.owners`. JSON nulls count as missing."""

    def validate_field(field: Column) -> Column:
        name, value = field["key"], field["value"]
        return let(
            try_element_at(field_definitions, name),
            lambda definition: _check_member(name, value, definition, patterns),
        )

    def validate(non_null_fields: Column) -> Column:
        presence_violations = transform(
            constraints,
            lambda constraint: _check_presence(non_null_fields["key"], constraint),
        )
        return array_compact(
            concat(
                flatten(transform(non_null_fields, validate_field)), presence_violations
            )
        )

    return let(
        F.filter(map_entries(fields), lambda field: ~is_variant_null(field["value"])),
        validate,
    )
