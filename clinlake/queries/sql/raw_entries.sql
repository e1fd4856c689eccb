SELECT file_key, loaded_at, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry
FROM (SELECT file_key, loaded_at, elements(doc -> '$.entry') AS entries FROM raw_files)
