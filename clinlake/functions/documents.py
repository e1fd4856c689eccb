"""Strict JSON parsing and lenient value extraction.

Input is valid if it contains exactly one JSON value. Spark's parsers ignore anything after the first value, so the
input is wrapped in an envelope array that ends with a marker. The marker is the second element only if there is no
trailing content. The envelope key and the marker use a random per-process nonce, so input cannot spoof them.

Values are VARIANT columns. A path such as ``name[0].given[1]`` returns null on a missing segment, a type mismatch
or a JSON null.

Extracting a value from a VARIANT costs several times as much as parsing it. To read many values, declare a
`JsonSchema` instead. They become native structs, arrays and strings, for which `text`, `number` and `items` return
the same results.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    from_json,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    named_struct,
    regexp_extract_all,
    rlike,
    transform,
    try_variant_get,
    when,
    zip_with,
)

ColumnOrName = Column | str

# Objects are declared as dicts, arrays as single-element lists, and leaves as `TEXT` or a Spark type name.
JsonSchema = dict | list | str
TEXT = "text"

_NONCE = f"frame_{uuid.uuid4().hex}"
_END_MARKER = "clinlake_end_of_text"
_CORRUPT_RECORD_COLUMN = "clinlake_corrupt"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    # The default limit rejects strings over 20 million characters, such as a large attachment.
    "maxStringLen": str(2**31 - 1),
}
_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
# Matches numbers that may lose precision as a double: those with 16 or more digits or an exponent.
_LONG_NUMBER_PATTERN = r"[:,\[]\s*+-?\d([\d.]{15,}+|[\d.]*+[eE][+-]?\d++)\s*+[,}\]]"
# Matches strings the streaming parser may have coerced from an object, array or number that `text` handles differently.
_AMBIGUOUS_TEXT_PATTERN = (
    r'\A(?:[\[{"]|-0\z|-?\d{39}|-?\d++(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?\z)'
)
# Only strings can be cast to binary. Spark renders other scalars in plain notation, except for doubles, which use
# a format with enough optional digits for the smallest double.
_TEXT_SQL_TEMPLATE = r"""coalesce(
    string(try_variant_get({value}, '{path}', 'binary')),
    get(regexp_extract_all(try_variant_get({value}, '{path}', 'string'), r'\A(true|false|-?\d+(\.\d*[1-9])?)\z'), 0),
    format_number(try_variant_get({value}, '{path}', 'double'), '0.' || repeat('#', 340))
)"""
_COLUMN_SCHEMAS: ContextVar[Mapping[str, JsonSchema]] = ContextVar("shaped_columns")


@dataclass(frozen=True)
class TypedJson:
    """A parsed JSON column paired with its declared schema."""

    column: Column
    shape: JsonSchema

    def at(self, path: str) -> TypedJson:
        """Return the value at `path`, which must be declared in the schema."""
        column, schema = self.column, self.shape
        for index, key in re.findall(r"\[(\d+)]|(\w+)", path):
            column, schema = (
                (column[key], schema[key])
                if key
                else (F.get(column, int(index)), schema[0])
            )
        return TypedJson(column, schema)


JsonValue = ColumnOrName | TypedJson
JsonArray = Column | TypedJson


@contextmanager
def shaped_columns(shapes: Mapping[str, JsonSchema]) -> Iterator[None]:
    """Within this context, read the named columns using the given schemas rather than as VARIANT."""
    token = _COLUMN_SCHEMAS.set(shapes)
    try:
        yield
    finally:
        _COLUMN_SCHEMAS.reset(token)


def _resolve_typed_json(value: JsonValue, path: str) -> TypedJson | None:
    if isinstance(value, str) and value in _COLUMN_SCHEMAS.get({}):
        value = TypedJson(col(value), _COLUMN_SCHEMAS.get()[value])
    return value.at(path) if isinstance(value, TypedJson) else None


def has_schema(value: JsonValue) -> bool:
    """Check whether a value has a declared schema, which makes repeated field access cheap."""
    return _resolve_typed_json(value, "") is not None


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` uses it."""
    return F.get(transform(F.array(value), lambda bound: body(bound)), 0)


def build_struct(columns: Mapping[str, Column]) -> Column:
    """Build a struct with the given fields, in order."""
    return named_struct(
        *(arg for name, column in columns.items() for arg in (lit(name), column))
    )


def _wrap_in_envelope(source: ColumnOrName) -> Column:
    return concat(
        lit(f'{{"{_NONCE}":['), source, lit(f',{{"{_END_MARKER}":"{_NONCE}"}}]}}')
    )


def _parse_envelope(envelope: Column) -> Column:
    """Parse the envelope array as a VARIANT. Avoids `parse_json`, which takes no options and rejects long strings."""
    return from_json(envelope, f"{_NONCE} variant", _STRICT_JSON_OPTIONS)[_NONCE]


def parse(source: ColumnOrName) -> Column:
    """Parse a document as a VARIANT. Return null if it is invalid JSON or exceeds the VARIANT limit (128 MiB)."""
    return let(
        _parse_envelope(_wrap_in_envelope(source)),
        lambda values: when(
            get(values, f"[1].{_END_MARKER}", "string") == _NONCE, get(values, "[0]")
        ),
    )


def parse_fields(source: ColumnOrName, fields_ddl: str) -> Column:
    """Parse only the fields declared in `fields_ddl`, returning ``struct<valid, body>``.

    `body` is null unless the document is a valid JSON object. Undeclared fields are skipped without being
    deserialized, which is much cheaper than `parse`. The streaming parser fails on a schema mismatch; only those
    documents are reparsed as VARIANT, whose cast sets just the mismatched value to null.
    """
    envelope = _wrap_in_envelope(source)
    array_ddl = f"array<struct<{fields_ddl}, {_END_MARKER}: string>>"
    values = let(
        from_json(
            envelope,
            f"{_NONCE} {array_ddl}, {_CORRUPT_RECORD_COLUMN} string",
            _STRICT_JSON_OPTIONS,
        ),
        lambda parsed: when(
            isnull(parsed[_CORRUPT_RECORD_COLUMN]), parsed[_NONCE]
        ).otherwise(get(_parse_envelope(envelope), as_type=array_ddl)),
    )

    def unwrap_envelope(elements: Column) -> Column:
        is_valid = F.get(elements, 1)[_END_MARKER].eqNullSafe(_NONCE)
        return build_struct(
            {"valid": is_valid, "body": when(is_valid, F.get(elements, 0))}
        )

    return let(values, unwrap_envelope)


def _schema_to_ddl(schema: JsonSchema, text_type: str) -> str:
    if isinstance(schema, dict):
        return f"struct<{', '.join(f'`{key}`: {_schema_to_ddl(field_schema, text_type)}' for key, field_schema in schema.items())}>"
    if isinstance(schema, list):
        return f"array<{_schema_to_ddl(schema[0], text_type)}>"
    return text_type if schema == TEXT else schema


def _has_ambiguous_text_sql(value: str, schema: JsonSchema) -> str:
    if isinstance(schema, dict):
        predicate = " or ".join(
            _has_ambiguous_text_sql(f"{value}.`{key}`", field_schema)
            for key, field_schema in schema.items()
        )
        return f"({value} is not null and ({predicate}))"
    if isinstance(schema, list):
        return f"exists({value}, item -> {_has_ambiguous_text_sql('item', schema[0])})"
    return f"{value} rlike r'{_AMBIGUOUS_TEXT_PATTERN}'" if schema == TEXT else "false"


def _convert_text_fields_sql(value: str, schema: JsonSchema) -> str:
    if isinstance(schema, dict):
        fields = ", ".join(
            f"'{key}', {_convert_text_fields_sql(f'{value}.`{key}`', field_schema)}"
            for key, field_schema in schema.items()
        )
        return f"named_struct({fields})"
    if isinstance(schema, list):
        return (
            f"transform({value}, item -> {_convert_text_fields_sql('item', schema[0])})"
        )
    return _TEXT_SQL_TEMPLATE.format(value=value, path="$") if schema == TEXT else value


def parse_with_schema(source: ColumnOrName, schema: dict) -> Column:
    """Parse a document directly into `schema`, without an intermediate VARIANT.

    Return null unless the input is a valid JSON object that matches the schema and every `TEXT` field is guaranteed
    to equal the result of `text`. Fall back to `parse_fields` and `cast_to_schema` for the remaining documents.
    """
    envelope_schema = {
        _NONCE: [{**schema, _END_MARKER: "string"}],
        _CORRUPT_RECORD_COLUMN: "string",
    }
    parsed = from_json(
        _wrap_in_envelope(source),
        _schema_to_ddl(envelope_schema, "string"),
        _STRICT_JSON_OPTIONS,
    )
    is_valid_and_unambiguous = expr(
        f"found -> found.{_CORRUPT_RECORD_COLUMN} is null and get(found.{_NONCE}, 1).{_END_MARKER} = '{_NONCE}' "
        f"and {_has_ambiguous_text_sql('found', envelope_schema)} is not true"
    )
    return F.get(
        F.get(call_function("filter", F.array(parsed), is_valid_and_unambiguous), 0)[
            _NONCE
        ],
        0,
    )


def cast_to_schema(value: Column, schema: JsonSchema) -> Column:
    """Cast a VARIANT to `schema`, setting mismatched values to null.

    For an object schema, the result itself is null only if the value is missing or JSON null.
    """
    converter = expr(f"found -> {_convert_text_fields_sql('found', schema)}")
    converted = call_function(
        "transform",
        F.array(get(value, as_type=_schema_to_ddl(schema, "variant"))),
        converter,
    )[0]
    return when(is_present(value), converted) if isinstance(schema, dict) else converted


def _json_path(path: str) -> str:
    return f"${path}" if not path or path[0] in ".[" else f"$.{path}"


def get(value: ColumnOrName, path: str = "", as_type: str = "variant") -> Column:
    """Return the value at `path` cast to `as_type`, or null if it is missing or the cast fails."""
    return try_variant_get(value, _json_path(path), as_type)


def items(value: JsonValue, path: str = "") -> JsonArray:
    """Return the array at `path`, or an empty array if the value is not an array."""
    if typed_json := _resolve_typed_json(value, path):
        return TypedJson(coalesce(typed_json.column, F.array()), typed_json.shape)
    return coalesce(get(value, path, "array<variant>"), F.array())


def map_items(array: JsonArray, func: Callable[[JsonValue, Column], Column]) -> Column:
    """Apply `func` to each array element and its index."""
    if isinstance(array, TypedJson):
        return transform(
            array.column,
            lambda item, index: func(TypedJson(item, array.shape[0]), index),
        )
    return transform(array, lambda item, index: func(item, index))


def filter_items(
    array: JsonArray, predicate: Callable[[JsonValue], Column]
) -> JsonArray:
    """Return the array elements that satisfy `predicate`."""
    if isinstance(array, TypedJson):
        return TypedJson(
            F.filter(
                array.column, lambda item: predicate(TypedJson(item, array.shape[0]))
            ),
            array.shape,
        )
    return F.filter(array, predicate)


def flatten_items(array: JsonArray, key: str) -> JsonArray:
    """Flatten the nested arrays under each element's `key` into one array, preserving order."""
    if isinstance(array, TypedJson):
        return TypedJson(
            flatten(map_items(array, lambda item, _: items(item, key).column)),
            array.shape[0][key],
        )
    return flatten(map_items(array, lambda item, _: items(item, key)))


def object_to_map(value: ColumnOrName, path: str = "") -> Column:
    """Return the object at `path` as a map from key to VARIANT, or null if the value is not an object."""
    return get(value, path, "map<string, variant>")


def to_json(value: ColumnOrName) -> Column:
    """Serialize a value as single-line JSON."""
    return coalesce(F.to_json(value), lit("null"))


def items_with_json(
    source: ColumnOrName, field: str, parsed_items: ColumnOrName
) -> Column:
    """Zip `parsed_items` with their JSON text from the top-level array `field` of `source`, as ``struct<value, json>``.

    Spark serializes a VARIANT ten times slower than it parses one, so the streaming parser extracts each object's
    JSON from the source instead. That parser converts numbers through a double, so documents that could lose
    precision fall back to VARIANT serialization.
    """
    json_strings = from_json(source, f"`{field}` array<string>", _STRICT_JSON_OPTIONS)[
        field
    ]
    lossless_json_strings = when(
        ~rlike(source, lit(_LONG_NUMBER_PATTERN)), json_strings
    )

    def pair_with_json(value: Column, json_string: Column) -> Column:
        return build_struct(
            {
                "value": value,
                "json": coalesce(when(is_object(value), json_string), to_json(value)),
            }
        )

    return zip_with(
        parsed_items, coalesce(lossless_json_strings, F.array()), pair_with_json
    )


def is_present(value: ColumnOrName, path: str = "") -> Column:
    """Check for a value other than JSON null at `path`. For typed JSON, it must be the root object or a VARIANT."""
    if typed_json := _resolve_typed_json(value, path):
        if typed_json.shape == "variant":
            return is_present(typed_json.column)
        if path or not isinstance(typed_json.shape, dict):
            raise ValueError(
                f"{typed_json.column} is also null for a value of another shape"
            )
        return isnotnull(typed_json.column)
    target = get(value, path) if path else value
    return isnotnull(target) & ~is_variant_null(target)


def is_object(value: ColumnOrName, path: str = "") -> Column:
    """Check whether the value at `path` is a JSON object."""
    return isnotnull(get(value, path, "struct<>"))


def is_string(value: ColumnOrName, path: str = "") -> Column:
    """Check whether the value at `path` is a JSON string, the only JSON type that can be cast to binary."""
    return isnotnull(get(value, path, "binary"))


def text(value: JsonValue, path: str = "") -> Column:
    """Return the scalar at `path` as a string, else null. Numbers use plain decimals without trailing zeros."""
    if typed_json := _resolve_typed_json(value, path):
        if typed_json.shape == "variant":
            return text(typed_json.column)
        if typed_json.shape != TEXT:
            raise ValueError(f"{typed_json.column} is not declared as text")
        return typed_json.column
    # Models call this hundreds of times, and a SQL expression needs one JVM call instead of dozens.
    if isinstance(value, str):
        return expr(
            _TEXT_SQL_TEMPLATE.format(
                value=f"`{value.replace('.', '`.`')}`", path=_json_path(path)
            )
        )
    converter = expr(
        "found -> " + _TEXT_SQL_TEMPLATE.format(value="found", path=_json_path(path))
    )
    return call_function("transform", F.array(value), converter)[0]


def first_match(source: ColumnOrName, pattern: str) -> Column:
    """Return the first regex match, or null. Avoids `regexp_substr`, which evaluates source and pattern twice."""
    return F.get(regexp_extract_all(source, lit(pattern), 0), 0)


def to_number(source: ColumnOrName) -> Column:
    """Parse a decimal string as a double. Return null for anything else, such as `<0.5` or `NaN`."""
    return first_match(source, _NUMBER_PATTERN).try_cast("double")


def number(value: JsonValue, path: str = "") -> Column:
    """Return the JSON number or numeric string at `path` as a double."""
    typed_json = _resolve_typed_json(value, path)
    return to_number(typed_json.column if typed_json else get(value, path, "string"))


def whole(value: JsonValue, path: str = "") -> Column:
    """Return the number at `path` as an int, rounded half away from zero, or null on overflow."""
    return F.round(number(value, path)).try_cast("int")


def flag(value: ColumnOrName, path: str = "") -> Column:
    """Return the boolean at `path`, defaulting to false if it is missing or invalid."""
    return coalesce(get(value, path, "boolean"), lit(False))
