WITH performers AS (
    SELECT id, max(ref_id(as_text(p -> '$.individual.reference'))) AS provider
    FROM current_resources, unnest(elements(r -> '$.participant')) t(p)
    WHERE kind = 'Encounter' AND as_text(p -> '$.type[0].coding[0].code') = 'PPRF'
    GROUP BY id
)
SELECT
    id, wall_time(r ->> '$.period.start') AS start, wall_time(r ->> '$.period.end') AS stop,
    ref_id(as_text(r -> '$.subject.reference')) AS patient, ref_id(as_text(r -> '$.serviceProvider.reference')) AS organization,
    provider,
    as_text(r -> '$.class.code') AS encounterclass,
    as_text(r -> '$.type[0].coding[0].code') AS code, as_text(r -> '$.type[0].coding[0].display') AS description,
    as_text(r -> '$.reasonCode[0].coding[0].code') AS reasoncode,
    as_text(r -> '$.reasonCode[0].coding[0].display') AS reasondescription,
    loaded_at
FROM current_resources LEFT JOIN performers USING (id)
WHERE kind = 'Encounter'
