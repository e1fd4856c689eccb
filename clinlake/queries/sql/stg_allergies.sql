SELECT
    id, digest([id, patient, start::VARCHAR]) AS surrogate_key, start,
    wall_time(r ->> '$.lastOccurrence')::DATE AS stop,
    patient, encounter, as_text(r -> '$.code.coding[0].code') AS code, as_text(r -> '$.code.coding[0].system') AS system,
    concept_label(r -> '$.code') AS description, as_text(r -> '$.type') AS type, as_text(r -> '$.category[0]') AS category,
    as_text(r -> '$.reaction[0].manifestation[0].coding[0].code') AS reaction1,
    as_text(r -> '$.reaction[0].manifestation[0].coding[0].display') AS description1,
    as_text(r -> '$.reaction[0].severity') AS severity1,
    as_text(r -> '$.reaction[1].manifestation[0].coding[0].code') AS reaction2,
    as_text(r -> '$.reaction[1].manifestation[0].coding[0].display') AS description2,
    as_text(r -> '$.reaction[1].severity') AS severity2,
    loaded_at
FROM (SELECT *, wall_time(r ->> '$.onsetDateTime')::DATE AS start FROM clinical_facts WHERE kind = 'AllergyIntolerance')
