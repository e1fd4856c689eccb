WITH numbers AS (
    SELECT recency, max(as_text(e -> '$.value')) AS npi
    FROM versions, unnest(elements(r -> '$.identifier')) t(e)
    WHERE kind = 'Practitioner' AND ends_with(as_text(e -> '$.system'), '/us-npi')
    GROUP BY recency
)
SELECT
    npi AS id,
    concat_ws(
        ' ', as_text(r -> '$.name[0].prefix[0]'), as_text(r -> '$.name[0].given[0]'), as_text(r -> '$.name[0].family'),
        as_text(r -> '$.name[0].suffix[0]')
    ) AS name,
    as_text(r -> '$.gender') AS gender, coalesce(concept_label(r -> '$.qualification[0].code'),
        'General Practice') AS speciality,
    as_text(r -> '$.address[0].line[0]') AS address, as_text(r -> '$.address[0].city') AS city, as_text(r -> '$.address[0].state') AS state,
    as_text(r -> '$.address[0].postalCode') AS zip, lat, lon, loaded_at
FROM versions JOIN numbers USING (recency) LEFT JOIN geolocations USING (recency)
WHERE npi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY npi ORDER BY recency DESC) = 1
