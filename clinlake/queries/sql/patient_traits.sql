-- What the identifiers and extensions of each current patient say, in document order.
WITH patients AS (SELECT id, r FROM current_resources WHERE kind = 'Patient'),
named AS (
    SELECT id, i, e, split_part(as_text(e -> '$.url'), '/', -1) AS name
    FROM patients, unnest(elements(r -> '$.extension')) WITH ORDINALITY t(e, i)
)
SELECT id, as_text(e -> '$.type.coding[0].code') AS trait, as_text(e -> '$.value') AS value, i, 0 AS j
FROM patients, unnest(elements(r -> '$.identifier')) WITH ORDINALITY t(e, i)
UNION ALL
SELECT id, name, as_text(e -> '$.valueString'), i, 0 FROM named WHERE name = 'patient-mothersMaidenName'
UNION ALL
SELECT id, name, as_text(e -> '$.valueAddress.city'), i, 0 FROM named WHERE name = 'patient-birthPlace'
UNION ALL
SELECT id, name, as_text(child -> '$.valueString'), i, j
FROM named, unnest(elements(e -> '$.extension')) WITH ORDINALITY t(child, j)
WHERE name IN ('us-core-race', 'us-core-ethnicity') AND split_part(as_text(child -> '$.url'), '/', -1) = 'text'
