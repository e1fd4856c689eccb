SELECT
    patient_id,
    row_number() OVER (PARTITION BY patient_id ORDER BY observation_date DESC NULLS FIRST,
        observation_key) AS result_no,
    observation_key, observation_date, observation_description, observation_value, observation_units
FROM fct_observations WHERE observation_category = 'laboratory' AND patient_id IS NOT NULL
