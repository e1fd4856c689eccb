SELECT
    grouping(year) = 0 AS by_year, grouping(encounter_class) = 0 AS by_class, grouping(state) = 0 AS by_state,
    year, encounter_class, state, count(*) AS encounters, count(DISTINCT patient_id) AS patients,
    sum(total_claim_cost) AS total_cost, sum(payer_coverage) AS payer_coverage
FROM (SELECT *, year(encounter_start_datetime)::INT AS year FROM fct_encounters)
    LEFT JOIN dim_organization USING (organization_id)
GROUP BY CUBE (year, encounter_class, state)
HAVING count(*) > 0
