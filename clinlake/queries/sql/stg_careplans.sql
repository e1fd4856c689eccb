SELECT
    id, digest([id, patient, encounter]) AS surrogate_key,
    wall_time(r ->> '$.period.start')::DATE AS start, wall_time(r ->> '$.period.end')::DATE AS stop, patient, encounter,
    coalesce(as_text(r -> '$.category[1].coding[0].code'), as_text(r -> '$.category[0].coding[0].code')) AS code,
    coalesce(as_text(r -> '$.category[1].coding[0].display'), concept_label(r -> '$.category[0]')) AS description,
    ref_id(as_text(r -> '$.addresses[0].reference')) AS reasoncode_ref, loaded_at
FROM clinical_facts WHERE kind = 'CarePlan'
