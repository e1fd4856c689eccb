SELECT
    id, digest([id, patient, encounter]) AS surrogate_key,
    wall_time(r ->> '$.onsetDateTime')::DATE AS start, wall_time(r ->> '$.abatementDateTime')::DATE AS stop,
    patient, encounter, as_text(r -> '$.code.coding[0].system') AS system, as_text(r -> '$.code.coding[0].code') AS code,
    concept_label(r -> '$.code') AS description, loaded_at
FROM clinical_facts WHERE kind = 'Condition'
