SELECT
    id, digest([id, patient, encounter]) AS surrogate_key,
    wall_time(r ->> '$.authoredOn') AS start, wall_time(r ->> '$.dispenseRequest.validityPeriod.end') AS stop,
    patient, encounter,
    coalesce(as_text(r -> '$.medicationCodeableConcept.coding[0].code'),
        ref_id(as_text(r -> '$.medicationReference.reference'))) AS code,
    concept_label(r -> '$.medicationCodeableConcept') AS description,
    coalesce(TRY_CAST(round(as_number(r ->> '$.dispenseRequest.numberOfRepeatsAllowed')) AS INT), 1) AS dispenses,
    ref_id(as_text(r -> '$.reasonReference[0].reference')) AS reasoncode_ref, loaded_at
FROM clinical_facts WHERE kind = 'MedicationRequest'
