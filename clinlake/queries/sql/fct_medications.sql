SELECT
    id AS medication_key, patient AS patient_id, encounter AS encounter_id, code AS medication_code,
    description AS medication_description, start AS prescription_start, stop AS prescription_stop,
    stop::DATE - start::DATE AS prescription_duration_days, dispenses AS number_of_dispenses,
    reasoncode AS reason_code, reasondescription AS reason_description, price AS cost_per_dispense,
    price * dispenses AS total_cost, paid AS payer_coverage, price * dispenses - paid AS patient_responsibility,
    loaded_at AS last_updated_at
FROM (
    SELECT
        *,
        (SELECT coalesce(avg(unitamount), 0) FROM stg_claims_transactions) AS price,
        (SELECT coalesce(avg(payments), 0) FROM stg_claims_transactions) AS paid
    FROM stg_medications
) LEFT JOIN reasons USING (reasoncode_ref)
