SELECT
    id AS careplan_id, patient, code AS careplan_code, start, reasoncode, reasondescription,
    reasons.reasoncode_ref IS NOT NULL AS resolved
FROM stg_careplans LEFT JOIN reasons USING (reasoncode_ref)
WHERE reasoncode_ref IS NOT NULL
