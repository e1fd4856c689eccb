"""Extractors for FHIR R4 data types. Each takes a VARIANT or typed JSON column and, optionally, a path into it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    coalesce,
    concat,
    get,
    lit,
    regexp_replace,
    split_part,
    substr,
    substring_index,
    when,
)

from clinlake.functions import clock
from clinlake.functions.documents import (
    ColumnOrName,
    JsonArray,
    JsonValue,
    filter_items,
    is_present,
    has_schema,
    items,
    map_items,
    flatten_items,
    number,
    text,
)

URN_PREFIX = "urn:uuid:"


def local_timestamp(value: JsonValue, path: str = "") -> Column:
    """Parse a dateTime as a local timestamp, ignoring its offset. Return null if invalid."""
    return clock.parse_time(text(value, path))


def date(value: JsonValue, path: str = "") -> Column:
    """Return the local date of a date or dateTime, or null if invalid."""
    return clock.parse_date(text(value, path))


def period(value: JsonValue, path: str = "") -> tuple[Column, Column]:
    """Return the start and end timestamps of a Period."""
    return local_timestamp(value, f"{path}.start"), local_timestamp(
        value, f"{path}.end"
    )


def reference_id(value: JsonValue, path: str = "") -> Column:
    """Extract a Reference's ID: the part after `urn:uuid:`, else the second path segment, else the whole string.

    Absolute URLs and search references therefore return an empty string. Use `reference_target` to handle those too.
    """
    reference = text(value, f"{path}.reference")
    if has_schema(value):
        id_segment = substring_index(substring_index(reference, "/", 2), "/", -1)
        urn_id = substr(reference, lit(len(URN_PREFIX) + 1))
        return when(reference.startswith(URN_PREFIX), urn_id).otherwise(id_segment)
    # A regex is slower, but extracts the string from the VARIANT only once.
    return regexp_replace(reference, rf"(?s)\A(?:{URN_PREFIX}|[^/]*+/([^/]*+).*)", "$1")


def reference_form(reference: Column) -> Column:
    """How a reference string is written: `urn`, `search`, `url`, `relative` or `bare`."""
    return (
        when(reference.startswith(URN_PREFIX), "urn")
        .when(reference.contains("?"), "search")
        .when(reference.contains("://"), "url")
        .when(reference.contains("/"), "relative")
        .when(reference.isNotNull(), "bare")
    )


def reference_target(reference: Column) -> Column:
    """The id or identifier that a reference string of any form points to."""
    form = reference_form(reference)
    return (
        when(form == "urn", substr(reference, lit(len(URN_PREFIX) + 1)))
        .when(
            form == "search",
            when(reference.contains("|"), substring_index(reference, "|", -1)),
        )
        .when(form == "url", substring_index(reference, "/", -1))
        .when(form == "relative", split_part(reference, lit("/"), lit(2)))
        .otherwise(reference)
    )


def coding(value: JsonValue, path: str, field: str) -> Column:
    """Return a field from the first Coding of a CodeableConcept."""
    return text(value, f"{path}.coding[0].{field}")


def code(value: JsonValue, path: str = "") -> Column:
    """Return the code of a CodeableConcept's first Coding."""
    return coding(value, path, "code")


def code_system(value: JsonValue, path: str = "") -> Column:
    """Return the code system of a CodeableConcept's first Coding."""
    return coding(value, path, "system")


def display(value: JsonValue, path: str = "") -> Column:
    """Return the display name of a CodeableConcept's first Coding."""
    return coding(value, path, "display")


def label(value: JsonValue, path: str = "") -> Column:
    """Return `display`, falling back to the concept's free text."""
    return coalesce(display(value, path), text(value, f"{path}.text"))


def code_or_text(value: JsonValue, path: str = "") -> Column:
    """Return `code`, falling back to the concept's free text."""
    return coalesce(code(value, path), text(value, f"{path}.text"))


def filter_identifiers(value: JsonValue, type_code: str) -> JsonArray:
    """Filter an array of Identifiers by type code, such as `SS`."""
    return filter_items(
        items(value), lambda identifier: code(identifier, "type") == type_code
    )


def _filter_by_url(extension_array: JsonArray, name: str) -> JsonArray:
    return filter_items(
        extension_array,
        lambda extension: concat(lit("/"), text(extension, "url")).endswith(f"/{name}"),
    )


def extensions(value: JsonValue, name: str, path: str = "") -> JsonArray:
    """Return the Extensions in an array whose URL, or its last segment, equals `name`."""
    return _filter_by_url(items(value, path), name)


def child_extensions(
    value: JsonValue, parent: str, child: str, path: str = ""
) -> JsonArray:
    """Return the extensions named `child` nested in any extension named `parent`, preserving order."""
    return _filter_by_url(
        flatten_items(extensions(value, parent, path), "extension"), child
    )


def first_text(matches: Column, path: str) -> Column:
    """Return the text at `path` in the first match, even if it is null."""
    return text(get(matches, 0), path)


def greatest_text(matches: JsonArray, path: str) -> Column:
    """Return the maximum text value at `path` across all matches, so the result is independent of their order."""
    return array_max(map_items(matches, lambda match, _: text(match, path)))


def coordinates(addresses: JsonValue, axis: str) -> Column:
    """Return all `latitude` or `longitude` values of the first address."""
    axis_extensions = child_extensions(addresses, "geolocation", axis, "[0].extension")
    return map_items(
        axis_extensions, lambda extension, _: number(extension, "valueDecimal")
    )


def extract_npi(value: JsonValue) -> Column:
    """Return the maximum US National Provider Identifier (NPI) in an array of Identifiers."""
    npi_identifiers = filter_items(
        items(value), lambda identifier: text(identifier, "system").endswith("/us-npi")
    )
    return greatest_text(npi_identifiers, "value")


def primary_performer_id(participants: JsonValue) -> Column:
    """Return the maximum ID among an encounter's participants with the primary performer (PPRF) role."""
    primary_performers = filter_items(
        items(participants), lambda participant: code(participant, "type[0]") == "PPRF"
    )
    return array_max(
        map_items(
            primary_performers,
            lambda participant, _: reference_id(participant, "individual"),
        )
    )


def coalesce_value_text(
    quantity: ColumnOrName, concept: ColumnOrName, *scalars: ColumnOrName
) -> Column:
    """Return the first non-null text among an observation's value[x] fields."""
    return coalesce(text(quantity, "value"), label(concept), *map(text, scalars))


def first_present_value_text(
    quantity: ColumnOrName, concept: ColumnOrName, *scalars: ColumnOrName
) -> Column:
    """Return the text of the first value[x] field present, even if null, as for a concept without a label."""
    value_text = when(is_present(quantity, "value"), text(quantity, "value"))
    value_text = value_text.when(is_present(concept), label(concept))
    for scalar in scalars:
        value_text = value_text.when(is_present(scalar), text(scalar))
    return value_text


def value_type(quantity: ColumnOrName) -> Column:
    """Return `numeric` if the observation has a Quantity, even one without a valid number, otherwise `text`."""
    return when(is_present(quantity), "numeric").otherwise("text")
