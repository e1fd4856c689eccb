SELECT
    code, min(description) AS description, count(*) AS encounters,
    count(*) FILTER (round(total_claim_cost, 2) = 0) AS zero_cost_encounters,
    sum(total_claim_cost) AS total_cost, avg(total_claim_cost) AS mean_cost,
    quantile_cont(total_claim_cost, 0.5) AS median_cost, quantile_cont(total_claim_cost, 0.9) AS p90_cost
FROM fct_encounters GROUP BY code
