SELECT
    id, digest([id, patient, encounter]) AS surrogate_key,
    coalesce(wall_time(r ->> '$.performedPeriod.start'), wall_time(r ->> '$.performedDateTime')) AS start,
    wall_time(r ->> '$.performedPeriod.end') AS stop, patient, encounter,
    as_text(r -> '$.code.coding[0].system') AS system, as_text(r -> '$.code.coding[0].code') AS code,
    concept_label(r -> '$.code') AS description, ref_id(as_text(r -> '$.reasonReference[0].reference')) AS reasoncode_ref,
    loaded_at
FROM clinical_facts WHERE kind = 'Procedure'
