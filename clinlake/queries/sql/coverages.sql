SELECT
    id, r, loaded_at, ref_id(as_text(r -> '$.beneficiary.reference')) AS patient, ref_id(as_text(r -> '$.payor[0].reference')) AS payer,
    wall_time(r ->> '$.period.start')::DATE AS first_day, wall_time(r ->> '$.period.end')::DATE AS last_day
FROM current_resources WHERE kind = 'Coverage'
