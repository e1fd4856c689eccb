SELECT *, floor((epoch_us(TIMESTAMP '2027-01-01') - epoch_us(newest_at)) / 1e6)::BIGINT AS age_seconds
FROM (
    SELECT 'BACKLOG', 'bucket_objects', count(*), min(last_modified),
    max(last_modified) FROM bucket_files WHERE NOT known
    UNION ALL SELECT 'RAW', 'fhir_bundles', count(*), min(loaded_at), max(loaded_at) FROM fhir_bundles
    UNION ALL SELECT 'STAGING', 'stg_patients', count(*), min(loaded_at), max(loaded_at) FROM stg_patients
    UNION ALL SELECT 'STAGING', 'stg_encounters', count(*), min(loaded_at), max(loaded_at) FROM stg_encounters
    UNION ALL SELECT 'MARTS', 'dim_patients', count(*), min(last_updated_at), max(last_updated_at) FROM dim_patients
    UNION ALL SELECT 'MARTS', 'fct_encounters', count(*), min(last_updated_at), max(last_updated_at) FROM fct_encounters
) sizes(layer, table_name, row_count, oldest_at, newest_at)
