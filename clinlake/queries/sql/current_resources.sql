SELECT * FROM versions WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY recency DESC) = 1
