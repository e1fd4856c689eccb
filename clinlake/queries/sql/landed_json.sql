SELECT
    *, as_json(file_text) AS doc, 'raw/patients/' || folder || '/' || file_name AS object_key,
    folder NOT IN (SELECT folder FROM landing_files WHERE file_name = '.uploaded') AS is_new
FROM landing_files WHERE ends_with(file_name, '.json')
