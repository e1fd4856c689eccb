"""Staging models for claims, claim lines, payers and coverage.

Claims come from ExplanationOfBenefit resources and have no encounter reference.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnotnull, lit, lower, md5, when, year

from clinlake.functions import fhir
from clinlake.functions.documents import (
    JsonArray,
    JsonValue,
    filter_items,
    items,
    number,
    text,
    whole,
)
from clinlake.functions.keys import staging_key
from clinlake.models.resources import Columns, Derived, flattens

# Payer name keywords that identify government programmes, and the payer name used for uninsured patients.
GOVERNMENT_PROGRAMMES = ("medicare", "medicaid", "tricare", "dual eligible")
SELF_PAY = "NO_INSURANCE"


def _extract_amount(value: JsonValue, path: str) -> Column:
    return coalesce(number(value, f"{path}.value"), lit(0.0))


@flattens(
    "ExplanationOfBenefit",
    "patient provider claim insurance diagnosis created billablePeriod status total payment type",
)
def stg_claims() -> Columns:
    """One header row per claim, with its first eight diagnoses and first two coverages."""
    return {
        "id": text("id"),
        "patientid": fhir.reference_id("patient"),
        "providerid": fhir.reference_id("provider"),
        "primarypatientinsuranceid": fhir.reference_id("insurance", "[0].coverage"),
        "secondarypatientinsuranceid": fhir.reference_id("insurance", "[1].coverage"),
        **{
            f"diagnosis{n + 1}": fhir.code(
                "diagnosis", f"[{n}].diagnosisCodeableConcept"
            )
            for n in range(8)
        },
        "appointmentid": fhir.reference_id("claim"),
        "currentillnessdate": fhir.local_timestamp("created"),
        "servicedate": fhir.local_timestamp("billablePeriod", "start"),
        "status1": text("status"),
        "statusp": lit("CLOSED"),
        "outstanding1": _extract_amount("total", "[0].amount"),
        "outstandingp": _extract_amount("payment", "amount"),
        "lastbilleddate1": Derived("currentillnessdate"),
        "lastbilleddatep": Derived("currentillnessdate"),
        "healthcareclaimtypeid1": when(
            fhir.code("type") == "institutional", 2
        ).otherwise(1),
    }


def _extract_claim_items() -> JsonArray:
    return filter_items(items("item"), lambda _: isnotnull(text("id")))


@flattens(
    "ExplanationOfBenefit",
    "patient provider facility created item",
    each=_extract_claim_items,
)
def stg_claims_transactions(item: JsonValue, position: Column) -> Columns:
    """One row per claim line, keyed by claim id and position. Lines removed in a later version are retained."""
    return {
        "id": staging_key(text("id"), position),
        "claimid": text("id"),
        "chargeid": position,
        "patientid": fhir.reference_id("patient"),
        "type": lit("CHARGE"),
        "amount": _extract_amount(item, "net"),
        "fromdate": fhir.local_timestamp("created"),
        "todate": Derived("fromdate"),
        "placeofservice": fhir.reference_id("facility"),
        "procedurecode": fhir.code(item, "productOrService"),
        **{
            f"diagnosisref{n + 1}": whole(item, f"diagnosisSequence[{n}]")
            for n in range(4)
        },
        "units": coalesce(whole(item, "quantity.value"), lit(1)),
        "notes": fhir.display(item, "productOrService"),
        "unitamount": _extract_amount(item, "unitPrice"),
        "payments": _extract_amount(item, "adjudication[0].amount"),
        "providerid": fhir.reference_id("provider"),
    }


@flattens("ExplanationOfBenefit", "insurer")
def stg_payers() -> Columns:
    """One row per distinct insurer name across all claim versions, classified by ownership type."""
    name = text("insurer", "display")
    ownership = (
        when(lower(name).rlike("|".join(GOVERNMENT_PROGRAMMES)), "Government")
        .when(name == SELF_PAY, "Self-Pay")
        .otherwise("Private")
    )
    return {"id": md5(name), "name": name, "ownership": ownership}


@flattens("ExplanationOfBenefit", "patient created insurer")
def stg_claim_insurers() -> Columns:
    """One row per claim with its insurer, used to look up the payer for each encounter."""
    return {
        "id": text("id"),
        "patient": fhir.reference_id("patient"),
        "day": fhir.date("created"),
        "payer_name": text("insurer", "display"),
    }


@flattens("Coverage", "beneficiary subscriberId period payor relationship subscriber")
def stg_payer_transitions() -> Columns:
    """One row per coverage period, with start and end years. Open-ended periods get an `end_year` of 9999."""
    relationship = fhir.code("relationship")
    ownership = (
        when(relationship == "spouse", "Spouse")
        .when(relationship.isin("child", "parent"), "Guardian")
        .otherwise("Self")
    )
    return {
        "id": text("id"),
        "surrogate_key": Derived(staging_key("patient", "payer", "start_year")),
        "patient": fhir.reference_id("beneficiary"),
        "memberid": text("subscriberId"),
        "start_year": year(fhir.date("period", "start")),
        "end_year": coalesce(year(fhir.date("period", "end")), lit(9999)),
        "payer": fhir.reference_id("payor", "[0]"),
        "secondary_payer": fhir.reference_id("payor", "[1]"),
        "ownership": ownership,
        "owner_name": text("subscriber", "display"),
    }


@flattens("Coverage", "beneficiary payor period")
def stg_coverage_periods() -> Columns:
    """One row per coverage period, with start and end dates, used for monthly member counts."""
    return {
        "id": text("id"),
        "patient": fhir.reference_id("beneficiary"),
        "payer": fhir.reference_id("payor", "[0]"),
        "first_day": fhir.date("period", "start"),
        "last_day": fhir.date("period", "end"),
    }
