SELECT
    patient_id, row_number() OVER (PARTITION BY patient_id ORDER BY encounter_start_datetime DESC,
        encounter_id) AS visit_no,
    encounter_id, full_name, encounter_start_datetime, encounter_class_friendly_name, description,
    p.name AS provider_name, speciality, o.name AS facility_name, payer_name AS insurance_name,
    total_claim_cost, payer_coverage, patient_responsibility
FROM insured_encounters
    JOIN dim_patients USING (patient_id)
    JOIN dim_organization o USING (organization_id)
    JOIN dim_provider p USING (provider_id)
    JOIN dim_encounter_class ON encounter_class = encounter_class_code
