SELECT
    id AS provider_id, name, gender, speciality, NULL::VARCHAR AS organization_id, address, city, state, zip,
    lat AS latitude, lon AS longitude, loaded_at AS last_updated_at
FROM stg_providers
