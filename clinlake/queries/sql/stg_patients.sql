WITH traits AS (
    SELECT
        id,
        max(value) FILTER (trait = 'SS') AS ssn,
        max(value) FILTER (trait = 'DL') AS drivers,
        max(value) FILTER (trait = 'PPN') AS passport,
        max(value) FILTER (trait = 'patient-mothersMaidenName') AS maiden,
        max(value) FILTER (trait = 'us-core-race') AS race,
        max(value) FILTER (trait = 'us-core-ethnicity') AS ethnicity,
        max(value) FILTER (trait = 'patient-birthPlace') AS birthplace
    FROM patient_traits GROUP BY id
)
SELECT
    id, wall_time(r ->> '$.birthDate')::DATE AS birthdate, wall_time(r ->> '$.deceasedDateTime') AS deathdate,
    as_text(r -> '$.gender') AS gender, ssn, drivers, passport,
    as_text(r -> '$.name[0].prefix[0]') AS prefix, as_text(r -> '$.name[0].given[0]') AS first, as_text(r -> '$.name[0].given[1]') AS middle,
    as_text(r -> '$.name[0].family') AS last, as_text(r -> '$.name[0].suffix[0]') AS suffix,
    maiden, as_text(r -> '$.maritalStatus.coding[0].code') AS marital, race, ethnicity, birthplace,
    as_text(r -> '$.address[0].line[0]') AS address, as_text(r -> '$.address[0].city') AS city, as_text(r -> '$.address[0].state') AS state,
    as_text(r -> '$.address[0].district') AS county, as_text(r -> '$.address[0].postalCode') AS zip, lat, lon, loaded_at
FROM current_resources LEFT JOIN traits USING (id) LEFT JOIN geolocations USING (recency)
WHERE kind = 'Patient'
