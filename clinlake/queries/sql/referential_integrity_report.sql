WITH foreign_keys(table_name, column_name, parent_table) AS (
    VALUES ('fct_encounters', 'patient_id', 'dim_patients'), ('fct_encounters', 'provider_id', 'dim_provider'),
        ('fct_encounters', 'organization_id', 'dim_organization'),
        ('fct_encounters', 'encounter_class', 'dim_encounter_class'),
        ('fct_encounters', 'start_date_key', 'dim_date'), ('fct_encounters', 'end_date_key', 'dim_date'),
        ('fct_medications', 'patient_id', 'dim_patients'), ('fct_medications', 'encounter_id', 'fct_encounters'),
        ('fct_procedures', 'patient_id', 'dim_patients'), ('fct_procedures', 'encounter_id', 'fct_encounters'),
        ('fct_observations', 'patient_id', 'dim_patients'), ('fct_observations', 'encounter_id', 'fct_encounters')
),
parent_keys(parent, key) AS (
    SELECT 'dim_patients', patient_id FROM dim_patients
    UNION ALL SELECT 'dim_provider', provider_id FROM dim_provider
    UNION ALL SELECT 'dim_organization', organization_id FROM dim_organization
    UNION ALL SELECT 'dim_encounter_class', encounter_class_code FROM dim_encounter_class
    UNION ALL SELECT 'dim_date', date_key::VARCHAR FROM dim_date
    UNION ALL SELECT 'fct_encounters', encounter_id FROM fct_encounters
)
SELECT
    table_name, column_name, parent_table, count(value) AS checked_rows,
    count(value) FILTER (key IS NULL) AS orphan_rows, count(DISTINCT value) FILTER (key IS NULL) AS orphan_values
FROM foreign_keys LEFT JOIN cells USING (table_name, column_name) LEFT JOIN parent_keys ON parent = parent_table
    AND key = value
GROUP BY ALL
