WITH kinds(table_name, kind) AS (
    VALUES ('stg_conditions', 'Condition'), ('stg_observations', 'Observation'),
    ('stg_medications', 'MedicationRequest'),
        ('stg_procedures', 'Procedure'), ('stg_immunizations', 'Immunization'), ('stg_allergies', 'AllergyIntolerance'),
        ('stg_careplans', 'CarePlan'), ('stg_devices', 'Device'), ('stg_supplies', 'SupplyDelivery'),
        ('stg_claims', 'ExplanationOfBenefit'), ('stg_payer_transitions', 'Coverage'),
        ('stg_imaging_studies', NULL), ('stg_claims_transactions', NULL), ('stg_payers', NULL)
),
offered AS (
    SELECT table_name, id, loaded_at FROM versions JOIN kinds USING (kind)
    UNION ALL SELECT 'stg_imaging_studies', id, loaded_at FROM image_versions
    UNION ALL SELECT 'stg_claims_transactions', id, loaded_at FROM line_versions
    UNION ALL SELECT 'stg_payers', as_text(r -> '$.insurer.display'),
    loaded_at FROM versions WHERE kind = 'ExplanationOfBenefit'
),
arrivals AS (
    SELECT *, min(arrived_in) OVER (PARTITION BY table_name, id) AS first_in
    FROM (
        SELECT *, CASE
            WHEN loaded_at < TIMESTAMPTZ '2026-12-12 00:00:00+00' THEN 1
            WHEN loaded_at < TIMESTAMPTZ '2026-12-22 00:00:00+00' THEN 2 ELSE 3
        END AS arrived_in
        FROM offered WHERE id IS NOT NULL
    )
)
SELECT
    run_no, table_name, count(DISTINCT id) FILTER (first_in = run_no) AS inserted,
    count(DISTINCT id) FILTER (arrived_in = run_no AND first_in < run_no) AS updated,
    count(DISTINCT id) FILTER (arrived_in <= run_no) AS row_count,
    max(loaded_at) FILTER (arrived_in <= run_no) AS watermark
FROM (SELECT table_name, unnest([1, 2, 3]) AS run_no FROM kinds) LEFT JOIN arrivals USING (table_name)
GROUP BY run_no, table_name
