"""FHIR definitions used for validation, loaded from three Parquet tables or derived from HL7's published files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    left,
    lit,
    map_from_entries,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring_index,
    transform,
    upper,
    when,
)

from clinlake.functions import fhir
from clinlake.functions.documents import get, items, parse, text, whole
from clinlake.operators.columns import project
from clinlake.operators.joins import union_all
from clinlake.sources.inputs import read_parquet
from clinlake.sources.literals import create_literal_df
from clinlake.sources.scratch import materialize

# Abstract type for a resource whose concrete type is given by its `resourceType` field.
ANY_RESOURCE = "Resource"

TYPES_SCHEMA = "type_name string, form string, pattern string"
ELEMENTS_SCHEMA = (
    "type_name string, element string, types array<string>, required boolean, is_list boolean, max_items bigint, "
    "value_set string"
)
VALUE_SETS_SCHEMA = "value_set string, code string"

_MONTH = r"-(0[1-9]|1[0-2])"
_DAY = r"-(0[1-9]|[12]\d|3[01])"
_TIME_PATTERN = r"([01]\d|2[0-3]):[0-5]\d:([0-5]\d|60)(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))"
# Maps each R4 primitive type to its JSON type and validation regex.
PRIMITIVES = {
    "boolean": ("boolean", r"true|false"),
    "integer": ("number", r"-?\d+"),
    "unsignedInt": ("number", r"\d+"),
    "positiveInt": ("number", r"[1-9]\d*"),
    "decimal": ("number", r".+"),
    "string": ("string", r"(?s).+"),
    "markdown": ("string", r"(?s).+"),
    "xhtml": ("string", r"(?s).+"),
    "code": ("string", r"\S++(\s\S++)*+"),
    "id": ("string", r"[A-Za-z0-9.-]{1,64}"),
    "uri": ("string", r"\S+"),
    "url": ("string", r"\S+"),
    "canonical": ("string", r"\S+"),
    "oid": ("string", r"urn:oid:[0-2](\.(0|[1-9]\d*+))++"),
    "uuid": ("string", r"urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"),
    "base64Binary": ("string", r"[\sA-Za-z0-9+/=]+"),
    "date": ("string", rf"\d{{4}}({_MONTH}({_DAY})?)?"),
    "dateTime": (
        "string",
        rf"\d{{4}}({_MONTH}({_DAY}(T{_TIME_PATTERN}{_TIMEZONE_PATTERN})?)?)?",
    ),
    "instant": ("string", rf"\d{{4}}{_MONTH}{_DAY}T{_TIME_PATTERN}{_TIMEZONE_PATTERN}"),
    "time": ("string", _TIME_PATTERN),
}


@dataclass(frozen=True)
class Definitions:
    """FHIR model tables: `types` (JSON type and regex), `elements` (per type) and `value_sets` (allowed codes).

    An element ending in `[x]` is a choice element, with one JSON field per allowed type. Duplicate rows are ignored.
    """

    types: DataFrame
    elements: DataFrame
    value_sets: DataFrame

    def patterns(self) -> dict[str, str]:
        """Return the validation regex for each primitive type that defines one."""
        return dict(
            self.types.dropna().select("type_name", "pattern").distinct().collect()
        )

    def owners(self) -> DataFrame:
        """Return one row per object or resource type (`owner`), with its field definitions and constraints.

        `defined` maps JSON field names to their definitions, and `is_kind` flags resource types. `constraints` lists
        the required and choice elements, each with its allowed JSON field `names`.
        """
        definition = struct(
            "type", "form", "required", "is_list", "max_items", "value_set", "codes"
        )
        grouped_by_element = self._members().groupBy("owner", "element", "required")
        element_fields_df = grouped_by_element.agg(
            collect_list(struct("name", definition)).alias("forms")
        )
        constraint = struct("element", "required", col("forms.name").alias("names"))
        type_fields_df = element_fields_df.groupBy("owner").agg(
            flatten(collect_list("forms")).alias("members"),
            collect_list(when(col("required") | (size("forms") > 1), constraint)).alias(
                "constraints"
            ),
        )
        object_types_df = self.types.filter(col("form").isin("object", "resource"))
        owners_df = project(
            object_types_df, owner="type_name", is_kind=col("form") == "resource"
        ).distinct()
        return project(
            owners_df.join(type_fields_df, "owner", "left"),
            owner="owner",
            is_kind="is_kind",
            defined=map_from_entries(coalesce("members", array())),
            constraints=coalesce("constraints", array()),
        )

    def _members(self) -> DataFrame:
        """Return one row per `owner` type and JSON field `name`."""
        allowed_types = when(
            col("element").endswith("[x]"), array_distinct("types")
        ).otherwise(F.slice("types", 1, 1))
        type_suffix = concat(upper(left("type", lit(1))), substr("type", lit(2)))
        codes_df = self.value_sets.groupBy("value_set").agg(
            collect_set("code").alias("codes")
        )
        return (
            self.elements.dropDuplicates(["type_name", "element"])
            .withColumn("type", explode(allowed_types))
            .withColumns(
                {
                    "owner": col("type_name"),
                    "name": replace("element", lit("[x]"), type_suffix),
                }
            )
            .join(
                project(self.types, type="type_name", form="form").distinct(),
                "type",
                "left",
            )
            .join(codes_df, "value_set", "left")
        )


def stored_definitions(spark: SparkSession, folder: str) -> Definitions:
    """Load definitions from the `fhir_types`, `fhir_elements` and `fhir_value_sets` Parquet tables in `folder`."""
    schemas = {
        "fhir_types": TYPES_SCHEMA,
        "fhir_elements": ELEMENTS_SCHEMA,
        "fhir_value_sets": VALUE_SETS_SCHEMA,
    }
    return Definitions(
        *(
            read_parquet(spark, f"{folder}/{name}.parquet", schema)
            for name, schema in schemas.items()
        )
    )


def published_definitions(spark: SparkSession, *locations: str) -> Definitions:
    """The R4 model, from HL7's `profiles-types.json`, `profiles-resources.json` and `expansions.json`."""
    bundles_df = spark.read.text(list(locations), wholetext=True)
    resources_df = bundles_df.select(
        explode(items(parse("value"), "entry")).alias("entry")
    ).select(
        get("entry", "resource").alias("resource"),
        text("entry", "resource.resourceType").alias("kind"),
    )
    concepts_df = resources_df.filter(col("kind") == "ValueSet").select(
        text("resource", "url").alias("value_set"),
        explode(items("resource", "expansion.contains")).alias("concept"),
    )
    value_sets_df = materialize(
        project(concepts_df, value_set="value_set", code=text("concept", "code")),
        "value-sets",
    )
    structures_df = resources_df.filter(
        (col("kind") == "StructureDefinition")
        & text("resource", "kind").isin("resource", "complex-type")
        & (text("resource", "derivation") == "specialization")
        & (text("resource", "abstract") == "false")
    )

    def resolve_type_name(type_ref: Column) -> Column:
        # `id` and `url` elements declare a FHIRPath type and store their FHIR type in an extension.
        fhir_type = fhir.first_text(
            fhir.extensions(type_ref, "structuredefinition-fhir-type", "extension"),
            "valueUrl",
        )
        type_name = coalesce(fhir_type, text(type_ref, "code"))
        return when(
            type_name.isin("BackboneElement", "Element"), col("path")
        ).otherwise(type_name)

    snapshot_df = structures_df.select(
        explode(items("resource", "snapshot.element")).alias("stated")
    )
    content_ref = substring_index(text("stated", "contentReference"), "#", -1)
    has_required_binding = text("stated", "binding.strength") == "required"
    value_set_url = substring_index(text("stated", "binding.valueSet"), "|", 1)
    fields_df = project(
        snapshot_df.withColumn("path", text("stated", "path")).filter(
            col("path").contains(".")
        ),
        type_name=regexp_replace("path", r"\.[^.]*$", ""),
        element=substring_index("path", ".", -1),
        types=when(
            content_ref.isNull(), transform(items("stated", "type"), resolve_type_name)
        ).otherwise(array(content_ref)),
        required=whole("stated", "min") > 0,
        is_list=text("stated", "max") != "1",
        max_items=whole("stated", "max").cast("bigint"),
        bound_to=when(has_required_binding, value_set_url),
    )
    # Value sets without an expansion, such as the set of all media types, are not enforced.
    fields_df = fields_df.join(
        value_sets_df.select("value_set").distinct(),
        col("bound_to") == col("value_set"),
        "left",
    )
    resource_types_df = project(
        structures_df.filter(text("resource", "kind") == "resource"),
        type_name=text("resource", "type"),
    )
    discriminator = {
        "element": "resourceType",
        "types": ["code"],
        "required": True,
        "is_list": False,
    }
    discriminators_df = resource_types_df.withColumns(
        {column: lit(value) for column, value in discriminator.items()}
    )
    elements_df = materialize(
        union_all([fields_df.drop("bound_to"), discriminators_df]), "elements"
    )

    form = when(bool_or(col("element") == "resourceType"), "resource").otherwise(
        "object"
    )
    primitive_rows = [
        {"type_name": name, "form": json_type, "pattern": pattern}
        for name, (json_type, pattern) in PRIMITIVES.items()
    ]
    types_df = union_all(
        [
            create_literal_df(spark, primitive_rows, TYPES_SCHEMA),
            elements_df.groupBy("type_name").agg(form.alias("form")),
        ]
    )
    return Definitions(types_df, elements_df, value_sets_df)
