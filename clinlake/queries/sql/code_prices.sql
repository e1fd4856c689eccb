SELECT procedurecode AS code, avg(unitamount) AS price FROM stg_claims_transactions GROUP BY ALL
