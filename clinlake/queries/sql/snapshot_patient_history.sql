SELECT
    id, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, valid_to IS NULL AS is_current,
    row_number() OVER w AS version_no, as_text(r -> '$.name[0].family') AS last_name,
    as_text(r -> '$.maritalStatus.coding[0].code') AS marital,
    wall_time(r ->> '$.deceasedDateTime') AS deathdate, as_text(r -> '$.address[0].line[0]') AS address,
    as_text(r -> '$.address[0].city') AS city, as_text(r -> '$.address[0].state') AS state, as_text(r -> '$.address[0].postalCode') AS zip
FROM (SELECT id, loaded_at, arg_max(r, recency) AS r FROM versions WHERE kind = 'Patient'
    AND id IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY id ORDER BY loaded_at)
