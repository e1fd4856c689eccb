SELECT *, 'success' AS status
FROM (
    SELECT 'stg_patients', 'staging', count(*) FROM stg_patients
    UNION ALL SELECT 'stg_encounters', 'staging', count(*) FROM stg_encounters
    UNION ALL SELECT 'stg_conditions', 'staging', count(*) FROM stg_conditions
    UNION ALL SELECT 'stg_observations', 'staging', count(*) FROM stg_observations
    UNION ALL SELECT 'stg_medications', 'staging', count(*) FROM stg_medications
    UNION ALL SELECT 'stg_procedures', 'staging', count(*) FROM stg_procedures
    UNION ALL SELECT 'stg_immunizations', 'staging', count(*) FROM stg_immunizations
    UNION ALL SELECT 'stg_allergies', 'staging', count(*) FROM stg_allergies
    UNION ALL SELECT 'stg_careplans', 'staging', count(*) FROM stg_careplans
    UNION ALL SELECT 'stg_devices', 'staging', count(*) FROM stg_devices
    UNION ALL SELECT 'stg_supplies', 'staging', count(*) FROM stg_supplies
    UNION ALL SELECT 'stg_imaging_studies', 'staging', count(*) FROM stg_imaging_studies
    UNION ALL SELECT 'stg_claims', 'staging', count(*) FROM stg_claims
    UNION ALL SELECT 'stg_claims_transactions', 'staging', count(*) FROM stg_claims_transactions
    UNION ALL SELECT 'stg_payers', 'staging', count(*) FROM stg_payers
    UNION ALL SELECT 'stg_payer_transitions', 'staging', count(*) FROM stg_payer_transitions
    UNION ALL SELECT 'stg_providers', 'staging', count(*) FROM stg_providers
    UNION ALL SELECT 'stg_organizations', 'staging', count(*) FROM stg_organizations
    UNION ALL SELECT 'int_reference_map', 'intermediate', count(*) FROM int_reference_map
    UNION ALL SELECT 'int_claims_enriched', 'intermediate', count(*) FROM int_claims_enriched
    UNION ALL SELECT 'int_medication_reasons', 'intermediate', count(*) FROM int_medication_reasons
    UNION ALL SELECT 'int_procedure_reasons', 'intermediate', count(*) FROM int_procedure_reasons
    UNION ALL SELECT 'dim_patients', 'marts', count(*) FROM dim_patients
    UNION ALL SELECT 'dim_provider', 'marts', count(*) FROM dim_provider
    UNION ALL SELECT 'dim_organization', 'marts', count(*) FROM dim_organization
    UNION ALL SELECT 'dim_payer', 'marts', count(*) FROM dim_payer
    UNION ALL SELECT 'dim_date', 'marts', count(*) FROM dim_date
    UNION ALL SELECT 'dim_encounter_class', 'marts', count(*) FROM dim_encounter_class
    UNION ALL SELECT 'fct_encounters', 'marts', count(*) FROM fct_encounters
    UNION ALL SELECT 'fct_medications', 'marts', count(*) FROM fct_medications
    UNION ALL SELECT 'fct_procedures', 'marts', count(*) FROM fct_procedures
    UNION ALL SELECT 'fct_observations', 'marts', count(*) FROM fct_observations
) sizes(table_name, layer, row_count)
