SELECT
    id AS payer_id, name, ownership, NULL::VARCHAR AS address, NULL::VARCHAR AS city, NULL::VARCHAR AS state,
    NULL::VARCHAR AS zip, NULL::VARCHAR AS phone, loaded_at AS last_updated_at
FROM stg_payers
