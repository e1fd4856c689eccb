WITH checked AS (
    SELECT folder, file_name, doc, CASE WHEN as_text(doc -> '$.resourceType') = 'Bundle'
        AND json_type(doc, '$.entry') = 'ARRAY' THEN [
        json_type(e, '$.resource.resourceType') IS DISTINCT FROM 'VARCHAR'
            OR json_type(e, '$.resource.id') IS DISTINCT FROM 'VARCHAR'
        FOR e IN elements(doc -> '$.entry')
    ] END AS bad
    FROM landed_json
)
SELECT
    folder, file_name,
    CASE
        WHEN doc IS NULL THEN 'not_json'
        WHEN (doc ->> '$.resourceType') IS DISTINCT FROM 'Bundle' THEN 'not_bundle'
        WHEN bad IS NULL THEN 'no_entry_array'
        WHEN list_contains(bad, true) THEN 'bad_entry' ELSE 'ok'
    END AS verdict,
    verdict = 'ok' AS accepted, len(bad) AS entry_count, len([b FOR b IN bad IF b]) AS bad_entries,
    list_position(bad, true)::BIGINT - 1 AS first_bad_position
FROM checked
