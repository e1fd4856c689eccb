SELECT
    row_number() OVER (ORDER BY round(lifetime_healthcare_expenses, 2) DESC, patient_id)::INT AS position,
    patient_id, full_name, age, gender, race, city, state, lifetime_healthcare_expenses, lifetime_healthcare_coverage
FROM dim_patients WHERE is_alive QUALIFY position <= 10
