WITH stays AS (
    SELECT * FROM stg_encounters
    WHERE encounterclass IN ('inpatient', 'emergency') AND patient IS NOT NULL AND start IS NOT NULL
)
SELECT
    s.id AS encounter_id, s.patient AS patient_id, s.stop AS discharged_at, n.id AS next_encounter_id,
    n.start AS next_start,
    coalesce(n.start <= s.stop + INTERVAL 720 HOUR, false) AS readmitted
FROM stays s LEFT JOIN stays n ON n.patient = s.patient AND n.id <> s.id AND n.start > s.stop
WHERE s.stop IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY n.start, n.id) = 1
