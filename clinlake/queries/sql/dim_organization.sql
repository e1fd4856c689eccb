SELECT * RENAME (id AS organization_id, lat AS latitude, lon AS longitude, loaded_at AS last_updated_at)
FROM stg_organizations
