SELECT folder, file_name, count(*) AS condition_count, count_entries(doc) AS entry_count, md5(file_text) AS content_md5
FROM landed_json, unnest(elements(doc -> '$.entry')) entries(e)
WHERE as_text(e -> '$.resource.resourceType') = 'Condition'
GROUP BY ALL
