SELECT
    id,
    coalesce(
        quantity, concept, as_text(r -> '$.valueString'), as_text(r -> '$.valueBoolean'),
        as_text(r -> '$.valueInteger'),
        as_text(r -> '$.valueDecimal'), as_text(r -> '$.valueDateTime')
    ) AS any_value,
    CASE
        WHEN quantity IS NOT NULL THEN quantity
        WHEN (r ->> '$.valueCodeableConcept') IS NOT NULL THEN concept
        ELSE as_text(r -> '$.valueString')
    END AS simple_value,
    as_text(r -> '$.valueQuantity.unit') AS unit, if((r ->> '$.valueQuantity') IS NULL, 'text', 'numeric') AS value_type
FROM (
    SELECT *, as_text(r -> '$.valueQuantity.value') AS quantity, concept_label(r -> '$.valueCodeableConcept') AS concept
    FROM current_resources WHERE kind = 'Observation'
)
