-- The position of each version's first address: the greatest value of each axis, and the first.
SELECT
    recency,
    max(degrees) FILTER (axis = 'latitude') AS lat,
    max(degrees) FILTER (axis = 'longitude') AS lon,
    first(degrees ORDER BY i, j) FILTER (axis = 'latitude') AS first_lat,
    first(degrees ORDER BY i, j) FILTER (axis = 'longitude') AS first_lon
FROM (
    SELECT recency, i, j, split_part(as_text(child -> '$.url'), '/', -1) AS axis,
    as_number(child ->> '$.valueDecimal') AS degrees
    FROM versions,
        unnest(elements(r -> '$.address[0].extension')) WITH ORDINALITY parents(parent, i),
        unnest(elements(parent -> '$.extension')) WITH ORDINALITY children(child, j)
    WHERE split_part(as_text(parent -> '$.url'), '/', -1) = 'geolocation'
)
GROUP BY recency
