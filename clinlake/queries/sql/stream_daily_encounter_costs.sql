SELECT
    encounter_start_datetime::DATE AS day, encounter_class, count(*) AS encounters,
    sum(total_claim_cost) AS total_cost, sum(payer_coverage) AS payer_coverage
FROM fct_encounters WHERE encounter_start_datetime IS NOT NULL GROUP BY ALL
