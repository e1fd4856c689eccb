SELECT * EXCLUDE (recency) FROM line_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY recency DESC) = 1
