SELECT
    organization_id, name, state, count(encounter_id) AS utilization,
    count(*) FILTER (encounter_class IN ('inpatient', 'emergency')) AS acute_encounters,
    count(DISTINCT patient_id) AS patients, coalesce(sum(total_claim_cost), 0) AS revenue,
    avg(encounter_duration_days) FILTER (encounter_class = 'inpatient'
        AND encounter_duration_days >= 0) AS mean_inpatient_days
FROM dim_organization LEFT JOIN fct_encounters USING (organization_id)
GROUP BY ALL
