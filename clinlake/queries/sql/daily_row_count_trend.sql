WITH days AS (SELECT DISTINCT make_timestamp(epoch_us(loaded_at))::DATE AS load_date FROM fhir_bundles),
tracked(of_kind, names) AS (
    VALUES ('Patient', ['stg_patients', 'dim_patients']), ('Encounter', ['stg_encounters', 'fct_encounters']),
        ('MedicationRequest', ['stg_medications', 'fct_medications']),
        ('Procedure', ['stg_procedures', 'fct_procedures']),
        ('Observation', ['stg_observations', 'fct_observations'])
),
sizes(load_date, table_name, row_count) AS (
    SELECT load_date, 'fhir_bundles', (SELECT count(*) FROM fhir_bundles
        WHERE epoch_us(loaded_at) < epoch_us(load_date + 1))
    FROM days
    UNION ALL
    SELECT
        load_date, unnest(names),
        (SELECT count(DISTINCT id) FROM versions WHERE kind = of_kind AND epoch_us(loaded_at) < epoch_us(load_date + 1))
    FROM (SELECT *, unnest((SELECT list(load_date) FROM days)) AS load_date FROM tracked)
)
SELECT *, row_count - lag(row_count, 1, 0) OVER (PARTITION BY table_name ORDER BY load_date) AS added_rows FROM sizes
