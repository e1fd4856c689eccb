SELECT
    folder, count(*) FILTER (is_json) AS json_files, min(modified_at) FILTER (is_json) AS oldest_modified_at,
    coalesce(oldest_modified_at < TIMESTAMPTZ '2026-12-31 00:00:00+00', false) AS expired,
    if(expired, json_files, 0) AS deleted_files, if(expired, 0, count(*)) AS kept_files
FROM (SELECT *, ends_with(file_name, '.json') AS is_json FROM landing_files)
GROUP BY folder
