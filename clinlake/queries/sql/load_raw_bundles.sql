SELECT
    file_key, last_modified AS s3_last_modified,
    CASE WHEN known THEN 'skipped' WHEN doc IS NULL THEN 'rejected' ELSE 'loaded' END AS status,
    if(status = 'loaded', TIMESTAMPTZ '2027-01-01 00:00:00+00', NULL) AS loaded_at,
    if(status = 'loaded', count_entries(doc), NULL) AS record_count,
    if(status = 'loaded', (SELECT coalesce(max(load_id), 0) + 1 FROM load_watermark), NULL) AS load_id
FROM bucket_files
