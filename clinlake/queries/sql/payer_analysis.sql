SELECT
    payer_name, ownership, count(*) AS encounter_count, sum(total_claim_cost) AS total_billed,
    sum(payer_coverage) AS total_paid, sum(patient_responsibility) AS patient_responsibility,
    round(100 * total_paid / nullif(total_billed, 0), 2) AS coverage_percentage
FROM insured_encounters JOIN dim_payer ON name = payer_name
GROUP BY payer_name, ownership
