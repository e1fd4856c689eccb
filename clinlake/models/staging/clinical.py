"""Staging models for encounters and their clinical records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    flatten,
    isnotnull,
    lit,
    transform,
    when,
)

from clinlake.functions import clock, fhir
from clinlake.functions.documents import items, build_struct, text, whole
from clinlake.functions.keys import staging_key
from clinlake.models.resources import Columns, Derived, flattens


@flattens(
    "Encounter",
    "period subject serviceProvider participant class type reasonCode",
    incremental=False,
)
def stg_encounters() -> Columns:
    """One row per encounter, with its patient, organization and primary performer."""
    start, stop = fhir.period("period")
    return {
        "id": text("id"),
        "start": start,
        "stop": stop,
        "patient": fhir.reference_id("subject"),
        "organization": fhir.reference_id("serviceProvider"),
        "provider": fhir.primary_performer_id("participant"),
        "encounterclass": text("class", "code"),
        "code": fhir.code("type", "[0]"),
        "description": fhir.display("type", "[0]"),
        "reasoncode": fhir.code("reasonCode", "[0]"),
        "reasondescription": fhir.display("reasonCode", "[0]"),
    }


@flattens("Condition", "onsetDateTime abatementDateTime subject encounter code")
def stg_conditions() -> Columns:
    """One row per diagnosis."""
    return {
        "id": text("id"),
        "surrogate_key": Derived(staging_key("id", "patient", "encounter")),
        "start": fhir.date("onsetDateTime"),
        "stop": fhir.date("abatementDateTime"),
        "patient": fhir.reference_id("subject"),
        "encounter": fhir.reference_id("encounter"),
        "system": fhir.code_system("code"),
        "code": fhir.code("code"),
        "description": fhir.label("code"),
    }


@flattens(
    "Observation",
    "effectiveDateTime subject encounter category code valueQuantity valueCodeableConcept valueString valueBoolean",
)
def stg_observations() -> Columns:
    """One row per observation, with its value as a string regardless of the source type."""
    return {
        "id": text("id"),
        "surrogate_key": Derived(
            staging_key(
                "id", "patient", "encounter", clock.format_timestamp_millis(col("date"))
            )
        ),
        "date": fhir.local_timestamp("effectiveDateTime"),
        "patient": fhir.reference_id("subject"),
        "encounter": fhir.reference_id("encounter"),
        "category": fhir.code("category", "[0]"),
        "code": fhir.code("code"),
        "description": fhir.label("code"),
        "value": fhir.first_present_value_text(
            "valueQuantity", "valueCodeableConcept", "valueString", "valueBoolean"
        ),
        "units": text("valueQuantity", "unit"),
        "type": fhir.value_type("valueQuantity"),
    }


@flattens(
    "MedicationRequest",
    "authoredOn dispenseRequest subject encounter medicationCodeableConcept medicationReference reasonReference",
)
def stg_medications() -> Columns:
    """One row per prescription. `code` falls back to the medication reference id when there is no inline code."""
    return {
        "id": text("id"),
        "surrogate_key": Derived(staging_key("id", "patient", "encounter")),
        "start": fhir.local_timestamp("authoredOn"),
        "stop": fhir.local_timestamp("dispenseRequest", "validityPeriod.end"),
        "patient": fhir.reference_id("subject"),
        "encounter": fhir.reference_id("encounter"),
        "code": coalesce(
            fhir.code("medicationCodeableConcept"),
            fhir.reference_id("medicationReference"),
        ),
        "description": fhir.label("medicationCodeableConcept"),
        "dispenses": coalesce(
            whole("dispenseRequest", "numberOfRepeatsAllowed"), lit(1)
        ),
        "reasoncode_ref": fhir.reference_id("reasonReference", "[0]"),
    }


@flattens(
    "Procedure",
    "performedPeriod performedDateTime subject encounter code reasonReference",
)
def stg_procedures() -> Columns:
    """One row per procedure."""
    start, stop = fhir.period("performedPeriod")
    return {
        "id": text("id"),
        "surrogate_key": Derived(staging_key("id", "patient", "encounter")),
        "start": coalesce(start, fhir.local_timestamp("performedDateTime")),
        "stop": stop,
        "patient": fhir.reference_id("subject"),
        "encounter": fhir.reference_id("encounter"),
        "system": fhir.code_system("code"),
        "code": fhir.code("code"),
        "description": fhir.label("code"),
        "reasoncode_ref": fhir.reference_id("reasonReference", "[0]"),
    }


@flattens("Immunization", "occurrenceDateTime patient encounter vaccineCode")
def stg_immunizations() -> Columns:
    """One row per immunization."""
    return {
        "id": text("id"),
        "surrogate_key": Derived(staging_key("id", "patient", "encounter")),
        "date": fhir.local_timestamp("occurrenceDateTime"),
        "patient": fhir.reference_id("patient"),
        "encounter": fhir.reference_id("encounter"),
        "code": fhir.code("vaccineCode"),
        "description": fhir.label("vaccineCode"),
    }


@flattens(
    "AllergyIntolerance",
    "onsetDateTime lastOccurrence patient encounter code type category reaction",
)
def stg_allergies() -> Columns:
    """One row per allergy, with its first two reactions."""

    def extract_reaction(index: int) -> Columns:
        return {
            f"reaction{index + 1}": fhir.code(
                "reaction", f"[{index}].manifestation[0]"
            ),
            f"description{index + 1}": fhir.display(
                "reaction", f"[{index}].manifestation[0]"
            ),
            f"severity{index + 1}": text("reaction", f"[{index}].severity"),
        }

    return {
        "id": text("id"),
        "surrogate_key": Derived(staging_key("id", "patient", "start")),
        "start": fhir.date("onsetDateTime"),
        "stop": fhir.date("lastOccurrence"),
        "patient": fhir.reference_id("patient"),
        "encounter": fhir.reference_id("encounter"),
        "code": fhir.code("code"),
        "system": fhir.code_system("code"),
        "description": fhir.label("code"),
        "type": text("type"),
        "category": text("category", "[0]"),
        **extract_reaction(0),
        **extract_reaction(1),
    }


@flattens("CarePlan", "period subject encounter category addresses")
def stg_careplans() -> Columns:
    """One row per care plan. The first category is usually generic, so the second is preferred."""
    return {
        "id": text("id"),
        "surrogate_key": Derived(staging_key("id", "patient", "encounter")),
        "start": fhir.date("period", "start"),
        "stop": fhir.date("period", "end"),
        "patient": fhir.reference_id("subject"),
        "encounter": fhir.reference_id("encounter"),
        "code": coalesce(fhir.code("category", "[1]"), fhir.code("category", "[0]")),
        "description": coalesce(
            fhir.display("category", "[1]"), fhir.label("category", "[0]")
        ),
        "reasoncode_ref": fhir.reference_id("addresses", "[0]"),
    }


@flattens("Device", "manufactureDate expirationDate patient type deviceName udiCarrier")
def stg_devices() -> Columns:
    """One row per device. `start` falls back to the load time when the manufacture date is missing."""
    return {
        "id": text("id"),
        "surrogate_key": Derived(staging_key("id", "patient")),
        "start": coalesce(
            fhir.local_timestamp("manufactureDate"),
            clock.to_utc_timestamp_ntz("loaded_at"),
        ),
        "stop": fhir.local_timestamp("expirationDate"),
        "patient": fhir.reference_id("patient"),
        "code": fhir.code("type"),
        "description": coalesce(fhir.label("type"), text("deviceName", "[0].name")),
        "udi": text("udiCarrier", "[0].deviceIdentifier"),
    }


@flattens("SupplyDelivery", "occurrenceDateTime patient destination suppliedItem")
def stg_supplies() -> Columns:
    """One row per supply delivery."""
    return {
        "id": text("id"),
        "surrogate_key": Derived(staging_key("id", "patient", "date")),
        "date": fhir.date("occurrenceDateTime"),
        "patient": fhir.reference_id("patient"),
        "encounter": fhir.reference_id("destination"),
        "code": fhir.code("suppliedItem", "itemCodeableConcept"),
        "description": fhir.label("suppliedItem", "itemCodeableConcept"),
        "quantity": coalesce(whole("suppliedItem", "quantity.value"), lit(1)),
    }


def _extract_images() -> Column:
    def extract_instances(series: Column) -> Column:
        return transform(
            items(series, "instance"),
            lambda instance: build_struct({"series": series, "instance": instance}),
        )

    return when(
        isnotnull(text("id")), flatten(transform(items("series"), extract_instances))
    )


@flattens("ImagingStudy", "started subject encounter series", each=_extract_images)
def stg_imaging_studies(image: Column, _position: Column) -> Columns:
    """One row per image in each series. Images removed from a later version of the study are retained."""
    series = image["series"]
    instance = image["instance"]
    return {
        "id": staging_key(text("id"), text(series, "uid"), text(instance, "uid")),
        "study_id": text("id"),
        "date": fhir.local_timestamp("started"),
        "patient": fhir.reference_id("subject"),
        "encounter": fhir.reference_id("encounter"),
        "series_uid": text(series, "uid"),
        "bodysitecode": text(series, "bodySite.code"),
        "bodysitedescription": text(series, "bodySite.display"),
        "modalitycode": text(series, "modality.code"),
        "modalitydescription": text(series, "modality.display"),
        "instance_uid": text(instance, "uid"),
        "sopcode": text(instance, "sopClass.code"),
        "sopdescription": text(instance, "sopClass.display"),
    }
