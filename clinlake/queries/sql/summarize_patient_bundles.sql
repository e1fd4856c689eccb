WITH bundles AS (SELECT *, as_json(file_text) AS doc FROM exported_json WHERE kind = 'patient'),
patients AS (
    SELECT *, [e -> '$.resource'
        FOR e IN elements(doc -> '$.entry') IF as_text(e -> '$.resource.resourceType') = 'Patient'][1] AS p
    FROM bundles WHERE json_type(doc) = 'OBJECT'
)
SELECT
    run_id, file_name, coalesce(as_text(p -> '$.id'), 'unknown') AS patient_id,
    if(
        (p ->> '$.name[0]') IS NULL,
        'unknown',
        trim(concat(
            array_to_string([coalesce(as_text(g), '') FOR g IN elements(p -> '$.name[0].given')], ' '), ' ',
            as_text(p -> '$.name[0].family')
        ), ' ')
    ) AS patient_name,
    coalesce(as_text(p -> '$.gender'), 'unknown') AS gender, coalesce(as_text(p -> '$.birthDate'), 'unknown') AS birth_date,
    coalesce(count_entries(doc), 0) AS resource_count, strlen(file_text) / 1024 AS size_kb
FROM patients
