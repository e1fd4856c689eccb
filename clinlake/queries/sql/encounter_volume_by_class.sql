SELECT
    encounter_class_friendly_name, count(DISTINCT encounter_id) AS encounter_count,
    count(DISTINCT patient_id) AS unique_patients, avg(total_claim_cost) AS avg_cost,
    sum(total_claim_cost) AS total_cost
FROM fct_encounters JOIN dim_encounter_class ON encounter_class = encounter_class_code
GROUP BY ALL
