WITH visits AS (SELECT *, date_trunc('month', encounter_start_datetime)::DATE AS month FROM insured_encounters),
months AS (
    SELECT payer_name, unnest(generate_series(min(v.month), max(v.month), INTERVAL 1 MONTH))::DATE AS month
    FROM visits v GROUP BY payer_name
),
monthly AS (
    SELECT
        payer_name, month, count(encounter_id) AS encounters,
        coalesce(sum(total_claim_cost), 0) AS billed, coalesce(sum(payer_coverage), 0) AS paid
    FROM months LEFT JOIN visits USING (payer_name, month) GROUP BY ALL
)
SELECT
    *, lag(billed) OVER w AS previous_billed, billed / nullif(lag(billed) OVER w, 0) AS growth,
    sum(billed) OVER (w ROWS 11 PRECEDING) AS billed_12_months
FROM monthly WINDOW w AS (PARTITION BY payer_name ORDER BY month)
