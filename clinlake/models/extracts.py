"""Views over the raw FHIR bundles for data that the staging tables do not expose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from clinlake.functions import clock, fhir
from clinlake.functions.documents import (
    flag,
    get,
    is_object,
    items,
    map_items,
    build_struct,
    text,
)
from clinlake.models.intermediate import build_reference_entries
from clinlake.models.resources import Columns, get_latest_resources, flatten, flattens
from clinlake.models.staging import parties
from clinlake.operators.joins import lookup_join, union_all

# FHIR element containing the primary code, by clinical resource type.
CODED_ELEMENTS = {
    "Condition": "code",
    "Observation": "code",
    "Procedure": "code",
    "AllergyIntolerance": "code",
    "MedicationRequest": "medicationCodeableConcept",
    "Immunization": "vaccineCode",
}
# FHIR element containing the period, for each resource type that has one.
PERIOD_ELEMENTS = {
    "Encounter": "period",
    "CarePlan": "period",
    "Coverage": "period",
    "Procedure": "performedPeriod",
}


def _get_element_by_resource_type(elements: dict[str, str]) -> Column:
    return coalesce(
        *(
            when(col("resourceType") == resource_type, col(element))
            for resource_type, element in elements.items()
        )
    )


def patient_demographics(fhir_bundles: DataFrame) -> DataFrame:
    """Extract patient demographics using the first match in document order, whereas staging takes the maximum.

    The birthplace is read from the first extension, regardless of its URL.
    """

    def get_identifier(type_code: str) -> Column:
        return fhir.first_text(
            fhir.filter_identifiers("identifier", type_code), "value"
        )

    def get_extension_text(extension: str) -> Column:
        return fhir.first_text(
            fhir.child_extensions("extension", extension, "text"), "valueString"
        )

    columns = {
        "birth_date": fhir.date("birthDate"),
        "death_date": fhir.local_timestamp("deceasedDateTime"),
        "gender": text("gender"),
        "ssn": get_identifier("SS"),
        "drivers_license": get_identifier("DL"),
        "passport": get_identifier("PPN"),
        "prefix": text("name", "[0].prefix[0]"),
        "first_name": text("name", "[0].given[0]"),
        "middle_name": text("name", "[0].given[1]"),
        "last_name": text("name", "[0].family"),
        "suffix": text("name", "[0].suffix[0]"),
        "maiden_name": fhir.first_text(
            fhir.extensions("extension", "patient-mothersMaidenName"), "valueString"
        ),
        "race": get_extension_text("us-core-race"),
        "ethnicity": get_extension_text("us-core-ethnicity"),
        "birthplace": text("extension", "[0].valueAddress.city"),
        "marital_status": fhir.code("maritalStatus"),
        **parties.extract_first_address("address", "city", "state", "zip"),
        "latitude": F.get(fhir.coordinates("address", "latitude"), 0),
        "longitude": F.get(fhir.coordinates("address", "longitude"), 0),
        "multiple_birth": flag("multipleBirthBoolean"),
    }
    elements = [*parties.stg_patients.elements, "multipleBirthBoolean"]
    return get_latest_resources(fhir_bundles, ["Patient"], elements, columns).drop(
        "resource_type"
    )


def observation_values(fhir_bundles: DataFrame) -> DataFrame:
    """Extract each observation's `any_value` from eight representations and `simple_value` from three common ones."""
    common_elements = ("valueQuantity", "valueCodeableConcept", "valueString")
    value_elements = (
        *common_elements,
        "valueBoolean",
        "valueInteger",
        "valueDecimal",
        "valueDateTime",
    )
    columns = {
        "any_value": fhir.coalesce_value_text(*value_elements),
        "simple_value": fhir.first_present_value_text(*common_elements),
        "unit": text("valueQuantity", "unit"),
        "value_type": fhir.value_type("valueQuantity"),
    }
    return get_latest_resources(
        fhir_bundles, ["Observation"], value_elements, columns
    ).drop("resource_type")


def periods(fhir_bundles: DataFrame) -> DataFrame:
    """Extract the start and end of each resource period and classify it as unreadable, open, reversed or closed."""
    period = _get_element_by_resource_type(PERIOD_ELEMENTS)
    columns = {
        "has_period": is_object(period),
        **{bound: get(period, bound, "string") for bound in ("start", "end")},
    }
    raw_periods = get_latest_resources(
        fhir_bundles, PERIOD_ELEMENTS, PERIOD_ELEMENTS.values(), columns
    ).filter("has_period")
    parsed_periods = raw_periods.withColumns(
        {
            "period_start": clock.parse_time("start"),
            "period_end": clock.parse_time("end"),
        }
    )

    def is_unparseable(bound: str) -> Column:
        return isnotnull(bound) & isnull(f"period_{bound}")

    state = (
        when(is_unparseable("start") | is_unparseable("end"), "unreadable")
        .when(isnull("start") | isnull("end"), "open")
        .when(col("period_end") < col("period_start"), "reversed")
        .otherwise("closed")
    )
    return parsed_periods.select(
        "resource_type", "id", "period_start", "period_end", state.alias("state")
    )


def code_usage(fhir_bundles: DataFrame) -> DataFrame:
    """Return each clinical code's usage count and most frequent display. Missing codings fall back to free text."""
    concept = _get_element_by_resource_type(CODED_ELEMENTS)
    columns = {
        "system": fhir.code_system(concept),
        "code": fhir.code_or_text(concept),
        "display": fhir.label(concept),
    }
    coded_resources = get_latest_resources(
        fhir_bundles, CODED_ELEMENTS, CODED_ELEMENTS.values(), columns
    ).dropna(subset="code")
    display_sort_key = when(isnotnull("display"), struct(-col("count"), "display"))
    return (
        coded_resources.groupBy("resource_type", "system", "code", "display")
        .count()
        .groupBy("resource_type", "system", "code")
        .agg(
            min_by("display", display_sort_key).alias("display"),
            F.sum("count").alias("uses"),
            count("display").alias("display_variants"),
        )
    )


@flattens("Encounter", "subject serviceProvider participant")
def encounter_links() -> Columns:
    """The reference strings of each encounter as written, with the kind that each should point to."""

    def build_link(target_type: str, position: Column, reference: Column) -> Column:
        return build_struct(
            {
                "target_type": lit(target_type),
                "position": position,
                "reference": reference,
            }
        )

    single_valued_links = array(
        build_link("Patient", lit(0), text("subject", "reference")),
        build_link("Organization", lit(0), text("serviceProvider", "reference")),
    )
    participant_links = map_items(
        items("participant"),
        lambda participant, position: build_link(
            "Practitioner", position, text(participant, "individual.reference")
        ),
    )
    return {"id": text("id"), "links": concat(single_valued_links, participant_links)}


def encounter_references(fhir_bundles: DataFrame) -> DataFrame:
    """Resolve each encounter's patient, facility and clinician references, including URL and search references."""
    name_models = [
        parties.stg_patients.only(["first", "last"]),
        parties.stg_providers.only(["name"]),
        parties.stg_organizations.only(["name"]),
    ]
    links, patients, providers, organizations = flatten(
        fhir_bundles, [encounter_links, *name_models]
    ).values()
    targets = union_all(
        [
            build_reference_entries(patients, "Patient"),
            build_reference_entries(providers, "Practitioner"),
            build_reference_entries(organizations, "Organization"),
        ]
    ).selectExpr(
        "resource_type AS target_type",
        "resource_id AS target_id",
        "true AS resolved",
        "display_name",
    )
    reference = col("reference")
    references = (
        links.select(col("id").alias("encounter_id"), inline("links"))
        .filter(reference.isNotNull())
        .withColumns(
            {
                "form": fhir.reference_form(reference),
                "target_id": fhir.reference_target(reference),
            }
        )
    )
    joined_df = lookup_join(references, targets, ["target_type", "target_id"]).fillna(
        False, "resolved"
    )
    return joined_df.select(
        "encounter_id",
        "target_type",
        "position",
        "form",
        "target_id",
        "resolved",
        "display_name",
    )
