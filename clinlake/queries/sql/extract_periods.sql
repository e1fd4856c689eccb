SELECT
    kind AS resource_type, id, wall_time(p ->> '$.start') AS period_start, wall_time(p ->> '$.end') AS period_end,
    CASE
        WHEN (p ->> '$.start') IS NOT NULL AND period_start IS NULL THEN 'unreadable'
        WHEN (p ->> '$.end') IS NOT NULL AND period_end IS NULL THEN 'unreadable'
        WHEN period_start IS NULL OR period_end IS NULL THEN 'open'
        WHEN period_end < period_start THEN 'reversed' ELSE 'closed'
    END AS state
FROM (SELECT *, if(kind = 'Procedure', r -> '$.performedPeriod', r -> '$.period') AS p FROM current_resources)
WHERE kind IN ('Encounter', 'CarePlan', 'Coverage', 'Procedure') AND json_type(p) = 'OBJECT'
