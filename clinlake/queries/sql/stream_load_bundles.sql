SELECT
    file_key, last_modified AS s3_last_modified, if(doc IS NULL, 'rejected', 'loaded') AS status,
    count_entries(doc) AS record_count, strlen(file_text) AS size_bytes
FROM bucket_files
