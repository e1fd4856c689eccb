SELECT payer, year(month)::INT AS year, count(DISTINCT patient) AS members,
    count(DISTINCT (patient, month)) AS member_months
FROM (
    SELECT payer, patient, unnest(generate_series(date_trunc('month', first_day), until, INTERVAL 1 MONTH)) AS month
    FROM (SELECT *, least(last_day, DATE '2026-12-31') AS until FROM coverages)
    WHERE patient IS NOT NULL AND payer IS NOT NULL AND until >= first_day
)
GROUP BY ALL
