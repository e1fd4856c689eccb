SELECT
    id, digest([id, patient, encounter]) AS surrogate_key, wall_time(r ->> '$.occurrenceDateTime') AS date, patient,
    encounter,
    as_text(r -> '$.vaccineCode.coding[0].code') AS code, concept_label(r -> '$.vaccineCode') AS description, loaded_at
FROM clinical_facts WHERE kind = 'Immunization'
