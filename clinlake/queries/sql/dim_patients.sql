WITH lifetime AS (SELECT patient AS id, sum(cost) AS cost, sum(paid) AS paid FROM encounter_costs GROUP BY patient)
SELECT
    id AS patient_id, first AS first_name, last AS last_name, concat_ws(' ', first, last) AS full_name, gender,
    birthdate AS birth_date, deathdate AS death_date, (coalesce(year(deathdate), 2027) - year(birthdate))::INT AS age,
    deathdate IS NULL AS is_alive, race, ethnicity, marital AS marital_status, address, city, state, county, zip,
    lat AS latitude, lon AS longitude, ssn, drivers AS drivers_license, passport, birthplace,
    coalesce(cost, 0) AS lifetime_healthcare_expenses, coalesce(paid, 0) AS lifetime_healthcare_coverage,
    coalesce(cost - paid, 0) AS patient_out_of_pocket, loaded_at AS last_updated_at
FROM stg_patients LEFT JOIN lifetime USING (id)
