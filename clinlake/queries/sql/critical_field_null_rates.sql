WITH critical(table_name, names) AS (
    VALUES ('dim_patients', ['birth_date', 'gender', 'race', 'state', 'ssn']),
        ('fct_encounters', ['patient_id', 'provider_id', 'organization_id', 'encounter_class']),
        ('fct_encounters', ['encounter_start_datetime', 'encounter_end_datetime']),
        ('fct_medications', ['patient_id', 'encounter_id', 'medication_code']),
        ('fct_procedures', ['patient_id', 'encounter_id', 'procedure_code']),
        ('fct_observations', ['patient_id', 'observation_date', 'observation_value'])
)
SELECT
    table_name, column_name, count(c.table_name) AS row_count, row_count - count(value) AS null_count,
    count(*) FILTER (value = '') AS empty_count, 100 * null_count / nullif(row_count, 0) AS null_percent
FROM (SELECT table_name, unnest(names) AS column_name FROM critical) LEFT JOIN cells c USING (table_name, column_name)
GROUP BY table_name, column_name
