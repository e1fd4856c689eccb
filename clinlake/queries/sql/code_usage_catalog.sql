WITH concepts AS (
    SELECT kind AS resource_type, CASE
        WHEN kind IN ('Condition', 'Observation', 'Procedure', 'AllergyIntolerance') THEN r -> '$.code'
        WHEN kind = 'MedicationRequest' THEN r -> '$.medicationCodeableConcept'
        WHEN kind = 'Immunization' THEN r -> '$.vaccineCode'
    END AS c
    FROM current_resources
),
spellings AS (
    SELECT
        resource_type, as_text(c -> '$.coding[0].system') AS system, coalesce(as_text(c -> '$.coding[0].code'), as_text(c -> '$.text')) AS code,
        concept_label(c) AS spelling, count(*) AS n
    FROM concepts GROUP BY ALL
)
SELECT
    resource_type, system, code, first(spelling ORDER BY n DESC, spelling) FILTER (spelling IS NOT NULL) AS display,
    sum(n)::BIGINT AS uses, count(spelling) AS display_variants
FROM spellings WHERE code IS NOT NULL GROUP BY ALL
