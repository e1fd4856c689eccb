SELECT
    md5(array_to_string(
        [coalesce(part, '_dbt_utils_surrogate_key_null_')
            FOR part IN [id, strftime(date, '%Y-%m-%d %H:%M:%S.%g'), patient]], '-'
    )) AS observation_key,
    patient AS patient_id, encounter AS encounter_id,
    COLUMNS('^(date|category|code|description|value|units)$') AS "observation_\1",
    type AS value_type, if(type = 'numeric', as_number(value), NULL) AS numeric_value, loaded_at AS last_updated_at
FROM stg_observations
