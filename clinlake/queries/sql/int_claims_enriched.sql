SELECT
    'encounter' AS cost_type, id AS resource_id, patient AS patient_id, NULL::VARCHAR AS encounter_id,
    cost AS base_cost, cost AS total_cost, paid AS payer_coverage, NULL::INT AS dispenses
FROM encounter_costs
UNION ALL
SELECT 'procedure', procedure_key, NULL, encounter_id, base_cost, base_cost, 0, NULL FROM fct_procedures
UNION ALL
SELECT 'medication', medication_key, NULL, encounter_id, cost_per_dispense, total_cost, payer_coverage,
    number_of_dispenses
FROM fct_medications
UNION ALL
SELECT 'immunization', id, NULL, encounter, coalesce(price, 50), coalesce(price, 50), coalesce(price, 50), NULL
FROM stg_immunizations LEFT JOIN code_prices USING (code)
