WITH visits AS (SELECT id, r FROM current_resources WHERE kind = 'Encounter'),
written AS (
    SELECT id, 'Patient' AS target_type, 0 AS position, as_text(r -> '$.subject.reference') AS ref FROM visits
    UNION ALL
    SELECT id, 'Organization', 0, as_text(r -> '$.serviceProvider.reference') FROM visits
    UNION ALL
    SELECT id, 'Practitioner', (n - 1)::INT, as_text(p -> '$.individual.reference')
    FROM visits, unnest(elements(r -> '$.participant')) WITH ORDINALITY t(p, n)
),
parsed AS (
    SELECT *, CASE
        WHEN starts_with(ref, 'urn:uuid:') THEN ['urn', substr(ref, 10)]
        WHEN contains(ref, '?') THEN ['search', if(contains(ref, '|'), split_part(ref, '|', -1), NULL)]
        WHEN contains(ref, '://') THEN ['url', split_part(ref, '/', -1)]
        WHEN contains(ref, '/') THEN ['relative', split_part(ref, '/', 2)]
        ELSE ['bare', ref]
    END AS reading
    FROM written WHERE ref IS NOT NULL
)
SELECT
    id AS encounter_id, target_type, position, reading[1] AS form, reading[2] AS target_id,
    resource_id IS NOT NULL AS resolved, display_name
FROM parsed LEFT JOIN int_reference_map ON resource_type = target_type AND resource_id = reading[2]
