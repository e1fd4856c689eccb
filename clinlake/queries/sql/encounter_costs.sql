SELECT e.id, e.patient, coalesce(sum(amount), 0) AS cost, coalesce(sum(payments), 0) AS paid
FROM stg_encounters e LEFT JOIN stg_claims_transactions ON patientid = patient AND fromdate::DATE = start::DATE
GROUP BY ALL
