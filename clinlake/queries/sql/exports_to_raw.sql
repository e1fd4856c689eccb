SELECT
    'raw/patients/' || folder || '/' || file_name AS file_key, if(doc IS NULL, 'rejected', 'loaded') AS status,
    count_entries(doc) AS record_count, md5(file_text) AS content_md5
FROM land_export_files JOIN (SELECT *, as_json(file_text) AS doc FROM export_files) USING (run_id, file_name)
QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY modified_at DESC, run_id DESC) = 1
