SELECT
    id, digest([id, patient, date::VARCHAR]) AS surrogate_key, date, patient,
    ref_id(as_text(r -> '$.destination.reference')) AS encounter,
    as_text(r -> '$.suppliedItem.itemCodeableConcept.coding[0].code') AS code,
    concept_label(r -> '$.suppliedItem.itemCodeableConcept') AS description,
    coalesce(TRY_CAST(round(as_number(r ->> '$.suppliedItem.quantity.value')) AS INT), 1) AS quantity, loaded_at
FROM (SELECT *, wall_time(r ->> '$.occurrenceDateTime')::DATE AS date FROM clinical_facts WHERE kind = 'SupplyDelivery')
