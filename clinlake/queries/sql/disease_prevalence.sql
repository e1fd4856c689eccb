WITH living AS (
    SELECT *, count(*) OVER (PARTITION BY gender, age_band) AS population
    FROM (SELECT patient_id, gender, (floor(age / 10) * 10)::INT AS age_band FROM dim_patients WHERE is_alive)
)
SELECT code, gender, age_band, count(DISTINCT patient_id) AS cases, population, cases / population AS prevalence
FROM stg_conditions JOIN living ON patient = patient_id
WHERE code IS NOT NULL AND start <= DATE '2027-01-01' AND (stop IS NULL OR stop > DATE '2027-01-01')
GROUP BY code, gender, age_band, population
