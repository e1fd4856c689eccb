SELECT
    id, as_text(r -> '$.name') AS name,
    as_text(r -> '$.address[0].line[0]') AS address, as_text(r -> '$.address[0].city') AS city, as_text(r -> '$.address[0].state') AS state,
    as_text(r -> '$.address[0].postalCode') AS zip, lat, lon, as_text(r -> '$.telecom[0].value') AS phone, loaded_at
FROM current_resources LEFT JOIN geolocations USING (recency)
WHERE kind = 'Organization'
