SELECT
    claimid, patientid, count(*) AS line_count, sum(amount) AS total_charge, sum(payments) AS total_payment,
    0::DOUBLE AS total_outstanding, max(fromdate) AS service_date
FROM stg_claims_transactions GROUP BY claimid, patientid
