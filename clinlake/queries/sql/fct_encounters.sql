SELECT
    id AS encounter_id, e.patient AS patient_id, provider AS provider_id, organization AS organization_id,
    NULL::VARCHAR AS payer_id, strftime(start, '%Y%m%d')::INT AS start_date_key,
    strftime(stop, '%Y%m%d')::INT AS end_date_key,
    encounterclass AS encounter_class, code, description, reasoncode AS reason_code,
    reasondescription AS reason_description,
    start AS encounter_start_datetime, stop AS encounter_end_datetime,
    date_diff('hour', start, stop) AS encounter_duration_hours, stop::DATE - start::DATE AS encounter_duration_days,
    cost AS base_encounter_cost, cost AS total_claim_cost, paid AS payer_coverage,
    cost - paid AS patient_responsibility,
    loaded_at AS last_updated_at
FROM stg_encounters e JOIN encounter_costs USING (id)
