SELECT row_number() OVER (ORDER BY round(total_revenue, 2) DESC, provider_name, speciality,
    organization_name)::INT AS position, *
FROM (
    SELECT
        p.name AS provider_name, speciality, o.name AS organization_name, count(*) AS total_encounters,
        count(DISTINCT patient_id) AS unique_patients, sum(total_claim_cost) AS total_revenue
    FROM fct_encounters JOIN dim_organization o USING (organization_id) JOIN dim_provider p USING (provider_id)
    GROUP BY ALL
)
QUALIFY position <= 20
