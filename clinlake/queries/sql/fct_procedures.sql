SELECT
    id AS procedure_key, patient AS patient_id, encounter AS encounter_id, system AS code_system,
    code AS procedure_code,
    description AS procedure_description, start AS procedure_start, stop AS procedure_stop,
    date_diff('minute', start, stop) AS procedure_duration_minutes, reasoncode AS reason_code,
    reasondescription AS reason_description, coalesce(price, 0) AS base_cost, loaded_at AS last_updated_at
FROM stg_procedures LEFT JOIN reasons USING (reasoncode_ref) LEFT JOIN code_prices USING (code)
