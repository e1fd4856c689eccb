-- The checked columns of the raw table and the marts, one row per value.
WITH wide AS (
    SELECT 'fhir_bundles' AS table_name, to_json({file_key: file_key, loaded_at: loaded_at,
        bundle_data: md5(bundle_data)}) AS doc
    FROM fhir_bundles
    UNION ALL SELECT 'dim_patients', to_json(t) FROM dim_patients t
    UNION ALL SELECT 'fct_encounters', to_json(t) FROM fct_encounters t
    UNION ALL SELECT 'fct_medications', to_json(t) FROM fct_medications t
    UNION ALL SELECT 'fct_procedures', to_json(t) FROM fct_procedures t
    UNION ALL SELECT 'fct_observations', to_json(t) FROM fct_observations t
)
SELECT table_name, column_name, doc ->> column_name AS value
FROM (SELECT *, unnest(json_keys(doc)) AS column_name FROM wide)
