WITH traits AS (
    SELECT
        id,
        first(value ORDER BY i) FILTER (trait = 'SS') AS ssn,
        first(value ORDER BY i) FILTER (trait = 'DL') AS drivers_license,
        first(value ORDER BY i) FILTER (trait = 'PPN') AS passport,
        first(value ORDER BY i) FILTER (trait = 'patient-mothersMaidenName') AS maiden_name,
        first(value ORDER BY i, j) FILTER (trait = 'us-core-race') AS race,
        first(value ORDER BY i, j) FILTER (trait = 'us-core-ethnicity') AS ethnicity
    FROM patient_traits GROUP BY id
)
SELECT
    id, birthdate AS birth_date, deathdate AS death_date, gender, t.ssn, drivers_license, t.passport,
    prefix, first AS first_name, middle AS middle_name, last AS last_name, suffix, maiden_name, t.race, t.ethnicity,
    as_text(r -> '$.extension[0].valueAddress.city') AS birthplace, marital AS marital_status, address, city, state, zip,
    first_lat AS latitude, first_lon AS longitude,
    coalesce(TRY_CAST(as_text(r -> '$.multipleBirthBoolean') AS BOOLEAN), false) AS multiple_birth
FROM current_resources JOIN stg_patients USING (id) LEFT JOIN traits t USING (id) LEFT JOIN geolocations USING (recency)
WHERE kind = 'Patient'
