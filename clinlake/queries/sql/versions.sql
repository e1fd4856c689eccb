-- Every occurrence of a resource, with what makes it newer than another.
SELECT
    as_text(entry -> '$.resource.resourceType') AS kind, as_text(entry -> '$.resource.id') AS id, entry -> '$.resource' AS r,
    loaded_at, file_key, (loaded_at, file_key, place) AS recency
FROM raw_entries
WHERE json_type(entry, '$.resource') = 'OBJECT'
