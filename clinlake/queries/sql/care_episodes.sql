WITH RECURSIVE treatments AS (
    SELECT encounter, reasoncode_ref FROM stg_medications
    UNION SELECT encounter, reasoncode_ref FROM stg_procedures
    UNION SELECT encounter, reasoncode_ref FROM stg_careplans
),
pairs AS (
    SELECT t.encounter AS a, c.encounter AS b FROM treatments t JOIN stg_conditions c ON c.id = reasoncode_ref
    WHERE a IN (SELECT id FROM stg_encounters) AND b IN (SELECT id FROM stg_encounters)
),
links AS MATERIALIZED (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
reach(id, origin) AS (
    SELECT id, id FROM stg_encounters
    UNION
    SELECT b, origin FROM reach JOIN links ON a = id WHERE origin < b
)
SELECT
    id AS encounter_id, episode_id, count(*) OVER w AS episode_encounters,
    min(start) OVER w AS episode_start, max(start) OVER w AS episode_last_start
FROM stg_encounters JOIN (SELECT id, min(origin) AS episode_id FROM reach GROUP BY id) USING (id)
WINDOW w AS (PARTITION BY episode_id)
