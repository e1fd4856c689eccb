"""Schemas for the elements that staging reads most often, pruned to the fields it uses.

A bundle mixes resource types, so an element whose schema differs between common types, such as `type`,
`category`, `name`, `address` or `total`, cannot be declared. Like any unlisted element, it is read as a VARIANT.
"""

from __future__ import annotations

from clinlake.functions.documents import TEXT, JsonSchema

_REFERENCE = {"reference": TEXT}
_CONCEPT = {"coding": [{"system": TEXT, "code": TEXT, "display": TEXT}], "text": TEXT}
_CODED = {"coding": [{"code": TEXT}]}
_DISPLAYED = {"coding": [{"code": TEXT, "display": TEXT}]}
_PERIOD = {"start": TEXT, "end": TEXT}
_AMOUNT = {"value": "string"}
_EXTENSION = {"url": TEXT, "valueString": TEXT}

ELEMENT_SHAPES: dict[str, JsonSchema] = {
    **dict.fromkeys(
        (
            "id",
            "status",
            "gender",
            "birthDate",
            "created",
            "authoredOn",
            "effectiveDateTime",
        ),
        TEXT,
    ),
    **dict.fromkeys(
        (
            "onsetDateTime",
            "abatementDateTime",
            "performedDateTime",
            "occurrenceDateTime",
        ),
        TEXT,
    ),
    **dict.fromkeys(
        ("subject", "patient", "encounter", "provider", "serviceProvider", "facility"),
        _REFERENCE,
    ),
    **dict.fromkeys(
        ("code", "medicationCodeableConcept", "vaccineCode", "valueCodeableConcept"),
        _CONCEPT,
    ),
    **dict.fromkeys(("period", "performedPeriod", "billablePeriod"), _PERIOD),
    "identifier": [{"type": _CODED, "system": TEXT, "value": TEXT}],
    "extension": [
        {**_EXTENSION, "valueAddress": {"city": TEXT}, "extension": [_EXTENSION]}
    ],
    "participant": [{"type": [_CODED], "individual": _REFERENCE}],
    "reasonCode": [_DISPLAYED],
    "reasonReference": [_REFERENCE],
    # If `value` were TEXT, any decimal value would force its bundle onto the VARIANT fallback path.
    "valueQuantity": {"value": "variant", "unit": TEXT},
    "dispenseRequest": {"validityPeriod": _PERIOD, "numberOfRepeatsAllowed": "string"},
    "qualification": [{"code": _CONCEPT}],
    "telecom": [{"value": TEXT}],
    "beneficiary": _REFERENCE,
    "payor": [_REFERENCE],
    "subscriber": {"display": TEXT},
    "claim": _REFERENCE,
    "insurer": {"display": TEXT},
    "insurance": [{"coverage": _REFERENCE}],
    "diagnosis": [{"diagnosisCodeableConcept": _CODED}],
    "payment": {"amount": _AMOUNT},
    "item": [
        {
            **dict.fromkeys(("net", "unitPrice", "quantity"), _AMOUNT),
            "productOrService": _DISPLAYED,
            "diagnosisSequence": ["string"],
            "adjudication": [{"amount": _AMOUNT}],
        }
    ],
}
