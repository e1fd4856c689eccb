WITH visits AS (
    SELECT
        patient_id, total_claim_cost, year(encounter_start_datetime)::INT AS year,
        min(year(encounter_start_datetime)::INT) OVER (PARTITION BY patient_id) AS cohort_year
    FROM fct_encounters SEMI JOIN dim_patients USING (patient_id)
    WHERE encounter_start_datetime IS NOT NULL
),
sizes AS (SELECT cohort_year, count(DISTINCT patient_id) AS cohort_size FROM visits GROUP BY ALL)
SELECT
    cohort_year, year - cohort_year AS years_since, cohort_size, count(DISTINCT patient_id) AS active_patients,
    active_patients / cohort_size AS active_share, count(*) AS encounters, sum(total_claim_cost) AS total_cost
FROM visits JOIN sizes USING (cohort_year)
GROUP BY cohort_year, year, cohort_size
