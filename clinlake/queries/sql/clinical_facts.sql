-- Current resources with the patient and the encounter that they name.
SELECT
    *,
    CASE WHEN kind IN ('Immunization', 'AllergyIntolerance', 'Device', 'SupplyDelivery')
        THEN ref_id(as_text(r -> '$.patient.reference')) ELSE ref_id(as_text(r -> '$.subject.reference')) END AS patient,
    ref_id(as_text(r -> '$.encounter.reference')) AS encounter
FROM current_resources
