"""Staging models for patients, providers and organizations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_max, coalesce, concat_ws, lit

from clinlake.functions import fhir
from clinlake.functions.documents import text
from clinlake.models.resources import Columns, Derived, flattens

# Maps each address column to its path in a FHIR Address.
_ADDRESS_PATHS = {
    "address": "line[0]",
    "city": "city",
    "state": "state",
    "county": "district",
    "zip": "postalCode",
}


def extract_first_address(*columns: str) -> Columns:
    """Extract the given columns from the resource's first address."""
    return {
        column: text("address", f"[0].{_ADDRESS_PATHS[column]}") for column in columns
    }


def _extract_coordinates() -> Columns:
    return {
        "lat": array_max(fhir.coordinates("address", "latitude")),
        "lon": array_max(fhir.coordinates("address", "longitude")),
    }


def _extract_work_address() -> Columns:
    """Extract address columns after deduplication, since providers and organizations are resent in every export."""
    columns = (
        extract_first_address("address", "city", "state", "zip")
        | _extract_coordinates()
    )
    return {name: Derived(column, "address") for name, column in columns.items()}


@flattens(
    "Patient",
    "birthDate deceasedDateTime gender identifier name extension maritalStatus address",
    incremental=False,
)
def stg_patients() -> Columns:
    """One row per patient. Where several identifiers or extensions match, the greatest value counts."""

    def extract_identifier(type_code: str) -> Column:
        return fhir.greatest_text(
            fhir.filter_identifiers("identifier", type_code), "value"
        )

    def extract_extension_text(extension: str) -> Column:
        return fhir.greatest_text(
            fhir.child_extensions("extension", extension, "text"), "valueString"
        )

    return {
        "id": text("id"),
        "birthdate": fhir.date("birthDate"),
        "deathdate": fhir.local_timestamp("deceasedDateTime"),
        "gender": text("gender"),
        "ssn": extract_identifier("SS"),
        "drivers": extract_identifier("DL"),
        "passport": extract_identifier("PPN"),
        "prefix": text("name", "[0].prefix[0]"),
        "first": text("name", "[0].given[0]"),
        "middle": text("name", "[0].given[1]"),
        "last": text("name", "[0].family"),
        "suffix": text("name", "[0].suffix[0]"),
        "maiden": fhir.greatest_text(
            fhir.extensions("extension", "patient-mothersMaidenName"), "valueString"
        ),
        "marital": fhir.code("maritalStatus"),
        "race": extract_extension_text("us-core-race"),
        "ethnicity": extract_extension_text("us-core-ethnicity"),
        "birthplace": fhir.greatest_text(
            fhir.extensions("extension", "patient-birthPlace"), "valueAddress.city"
        ),
        **extract_first_address("address", "city", "state", "county", "zip"),
        **_extract_coordinates(),
    }


@flattens(
    "Practitioner", "identifier name gender qualification address", incremental=False
)
def stg_providers() -> Columns:
    """One row per provider, keyed by NPI because that is how encounters reference providers."""
    name_parts = (
        text("name", f"[0].{part}")
        for part in ("prefix[0]", "given[0]", "family", "suffix[0]")
    )
    return {
        "id": fhir.extract_npi("identifier"),
        "name": Derived(concat_ws(" ", *name_parts), "name"),
        "gender": text("gender"),
        "speciality": coalesce(
            fhir.label("qualification", "[0].code"), lit("General Practice")
        ),
        **_extract_work_address(),
    }


@flattens("Organization", "name address telecom", incremental=False)
def stg_organizations() -> Columns:
    """One row per organization."""
    return {
        "id": text("id"),
        "name": text("name"),
        **_extract_work_address(),
        "phone": text("telecom", "[0].value"),
    }
