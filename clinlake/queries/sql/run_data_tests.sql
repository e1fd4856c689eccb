WITH tested(table_name, column_name, tests) AS (
    VALUES ('fhir_bundles', 'file_key', ['unique', 'not_null']), ('dim_patients', 'patient_id', ['unique', 'not_null']),
        ('fhir_bundles', 'loaded_at', ['not_null']), ('fhir_bundles', 'bundle_data', ['not_null']),
        ('fct_encounters', 'encounter_id', ['unique', 'not_null']), ('fct_encounters', 'patient_id', ['not_null']),
        ('fct_medications', 'medication_key', ['unique', 'not_null']), ('fct_medications', 'patient_id', ['not_null']),
        ('fct_procedures', 'procedure_key', ['unique', 'not_null']), ('fct_procedures', 'patient_id', ['not_null']),
        ('fct_observations', 'observation_key', ['unique', 'not_null']),
        ('fct_observations', 'patient_id', ['not_null'])
),
counted AS (SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT
    table_name, column_name, test_name,
    if(test_name = 'unique', count(value) FILTER (n > 1),
        coalesce(sum(n) FILTER (value IS NULL), 0))::BIGINT AS failures,
    if(failures = 0, 'pass', 'fail') AS status
FROM (SELECT *, unnest(tests) AS test_name FROM tested) LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, test_name
