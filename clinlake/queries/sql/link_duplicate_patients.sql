WITH RECURSIVE held AS (
    SELECT * FROM (SELECT id, ssn, drivers,
        passport FROM stg_patients) UNPIVOT (value FOR kind IN (ssn, drivers, passport))
    WHERE regexp_matches(value, '[1-9]')
),
links AS (SELECT a.id AS a, b.id AS b FROM held a JOIN held b USING (kind, value)),
reach(node, origin) AS (
    SELECT id, id FROM stg_patients
    UNION
    SELECT b, origin FROM reach JOIN links ON a = node WHERE origin < b
)
SELECT node AS patient_id, min(origin) AS person_id, count(*) OVER (PARTITION BY min(origin)) AS records
FROM reach GROUP BY node
