SELECT
    patient_id, observation_code, observation_units, times[1] AS latest_at, readings[1] AS latest_value,
    times[2] AS previous_at, readings[2] AS previous_value, len(readings) AS measurements,
    list_min(readings) AS min_value, list_max(readings) AS max_value
FROM (
    SELECT
        patient_id, observation_code, observation_units,
        list(observation_date ORDER BY observation_date DESC, observation_key) AS times,
        list(numeric_value ORDER BY observation_date DESC, observation_key) AS readings
    FROM fct_observations
    WHERE patient_id IS NOT NULL AND observation_code IS NOT NULL AND observation_date IS NOT NULL
        AND numeric_value IS NOT NULL
    GROUP BY ALL
)
