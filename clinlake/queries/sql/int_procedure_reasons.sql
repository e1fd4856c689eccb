SELECT
    id AS procedure_id, patient, encounter, code AS procedure_code, description AS procedure_description,
    reasoncode, reasondescription, loaded_at
FROM stg_procedures LEFT JOIN reasons USING (reasoncode_ref)
WHERE reasoncode_ref IS NOT NULL
