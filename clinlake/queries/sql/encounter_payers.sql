WITH claims AS (
    SELECT
        id, ref_id(as_text(r -> '$.patient.reference')) AS patient, wall_time(r ->> '$.created')::DATE AS day,
        as_text(r -> '$.insurer.display') AS insurer
    FROM current_resources WHERE kind = 'ExplanationOfBenefit' AND insurer IS NOT NULL
)
SELECT
    e.id AS encounter_id, e.patient AS patient_id, min(c.id) AS claim_id, md5(arg_min(insurer, c.id)) AS payer_id,
    arg_min(insurer, c.id) AS payer_name, count(DISTINCT insurer) AS candidate_payers
FROM stg_encounters e LEFT JOIN claims c ON c.patient = e.patient AND c.day = e.start::DATE
GROUP BY e.id, e.patient
