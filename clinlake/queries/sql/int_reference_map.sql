SELECT
    id AS resource_id, 'Patient' AS resource_type, id AS patient_id, NULL::VARCHAR AS encounter_id,
    NULL::VARCHAR AS condition_id, first || ' ' || last AS display_name, loaded_at AS last_updated
FROM stg_patients
UNION ALL SELECT id, 'Encounter', patient, id, NULL, description, loaded_at FROM stg_encounters
UNION ALL SELECT id, 'Condition', patient, encounter, code, description, loaded_at FROM stg_conditions
UNION ALL SELECT id, 'Practitioner', NULL, NULL, NULL, name, loaded_at FROM stg_providers
UNION ALL SELECT id, 'Organization', NULL, NULL, NULL, name, loaded_at FROM stg_organizations
UNION ALL SELECT id, 'Payer', NULL, NULL, NULL, name, loaded_at FROM stg_payers
