SELECT
    id, digest([id, patient, encounter, strftime(date, '%Y-%m-%d %H:%M:%S.%g')]) AS surrogate_key, date, patient,
    encounter,
    as_text(r -> '$.category[0].coding[0].code') AS category,
    as_text(r -> '$.code.coding[0].code') AS code, concept_label(r -> '$.code') AS description,
    CASE
        WHEN (r ->> '$.valueQuantity.value') IS NOT NULL THEN as_text(r -> '$.valueQuantity.value')
        WHEN (r ->> '$.valueCodeableConcept') IS NOT NULL THEN concept_label(r -> '$.valueCodeableConcept')
        ELSE coalesce(as_text(r -> '$.valueString'), as_text(r -> '$.valueBoolean'))
    END AS value,
    as_text(r -> '$.valueQuantity.unit') AS units, if((r ->> '$.valueQuantity') IS NULL, 'text', 'numeric') AS type, loaded_at
FROM (SELECT *, wall_time(r ->> '$.effectiveDateTime') AS date FROM clinical_facts WHERE kind = 'Observation')
