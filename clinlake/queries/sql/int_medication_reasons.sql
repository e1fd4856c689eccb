SELECT
    id AS medication_id, patient, encounter, code AS medication_code, description AS medication_description,
    reasoncode, reasondescription, loaded_at
FROM stg_medications LEFT JOIN reasons USING (reasoncode_ref)
WHERE reasoncode_ref IS NOT NULL
