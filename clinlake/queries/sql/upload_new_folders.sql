SELECT
    folder, file_name, object_key, strlen(file_text) AS size_bytes, md5(file_text) AS content_md5,
    count(*) OVER (PARTITION BY folder) AS folder_files
FROM landed_json WHERE is_new
