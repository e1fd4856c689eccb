SELECT * FROM (
    SELECT
        c.id AS claim_id, c.patientid AS patient_id, count(l.id) AS line_count,
        outstanding1 AS header_total, coalesce(sum(amount), 0) AS line_total,
        outstandingp AS header_payment, coalesce(sum(payments), 0) AS line_payment,
        abs(header_total - line_total) > 0.005 AS total_differs,
        abs(header_payment - line_payment) > 0.005 AS payment_differs
    FROM stg_claims c LEFT JOIN stg_claims_transactions l ON claimid = c.id
    GROUP BY c.id, c.patientid, outstanding1, outstandingp
)
WHERE total_differs OR payment_differs
