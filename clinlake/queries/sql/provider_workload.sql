SELECT
    provider_id, name,
    (SELECT count(*) FROM fct_encounters e WHERE e.provider_id = p.provider_id) AS encounters,
    (SELECT count(DISTINCT patient_id) FROM fct_encounters e WHERE e.provider_id = p.provider_id) AS patients,
    (
        SELECT count(*) FROM fct_encounters e JOIN fct_procedures USING (encounter_id)
            WHERE e.provider_id = p.provider_id
    ) AS procedures,
    (SELECT coalesce(sum(total_claim_cost), 0) FROM fct_encounters e WHERE e.provider_id = p.provider_id) AS revenue,
    (
        SELECT e.organization_id FROM fct_encounters e JOIN dim_organization USING (organization_id)
        WHERE e.provider_id = p.provider_id GROUP BY ALL ORDER BY count(*) DESC, e.organization_id LIMIT 1
    ) AS main_organization_id
FROM dim_provider p
