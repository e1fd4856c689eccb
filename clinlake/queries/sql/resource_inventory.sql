SELECT
    kind AS resource_type, count(*) AS versions, count(*) - count(id) AS without_id, count(DISTINCT id) AS distinct_ids,
    count(DISTINCT id) FILTER (sent > 1) AS resent_ids, max(sent) AS max_versions,
    count(DISTINCT (file_key, loaded_at)) AS files, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT *, count(id) OVER (PARTITION BY kind, id) AS sent FROM versions)
GROUP BY kind
