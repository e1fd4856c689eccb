SELECT year, month, month_name, quarter_name, count(*) AS encounter_count, sum(total_claim_cost) AS total_revenue
FROM fct_encounters JOIN dim_date ON start_date_key = date_key
WHERE year = 2026 GROUP BY ALL
