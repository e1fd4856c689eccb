-- Every line that any version of a claim offers.
SELECT
    md5(v.id || '|' || (n - 1)) AS id, v.id AS claimid, (n - 1)::INT AS chargeid,
    ref_id(as_text(r -> '$.patient.reference')) AS patientid, 'CHARGE' AS type,
    coalesce(as_number(item ->> '$.net.value'), 0) AS amount,
    wall_time(r ->> '$.created') AS fromdate, wall_time(r ->> '$.created') AS todate,
    ref_id(as_text(r -> '$.facility.reference')) AS placeofservice,
    as_text(item -> '$.productOrService.coding[0].code') AS procedurecode,
    TRY_CAST(as_text(item -> '$.diagnosisSequence[0]') AS INT) AS diagnosisref1,
    TRY_CAST(as_text(item -> '$.diagnosisSequence[1]') AS INT) AS diagnosisref2,
    TRY_CAST(as_text(item -> '$.diagnosisSequence[2]') AS INT) AS diagnosisref3,
    TRY_CAST(as_text(item -> '$.diagnosisSequence[3]') AS INT) AS diagnosisref4,
    coalesce(TRY_CAST(round(as_number(item ->> '$.quantity.value')) AS INT), 1) AS units,
    as_text(item -> '$.productOrService.coding[0].display') AS notes,
    coalesce(as_number(item ->> '$.unitPrice.value'), 0) AS unitamount,
    coalesce(as_number(item ->> '$.adjudication[0].amount.value'), 0) AS payments,
    ref_id(as_text(r -> '$.provider.reference')) AS providerid, loaded_at, recency
FROM versions v, unnest(elements(r -> '$.item')) WITH ORDINALITY items(item, n)
WHERE kind = 'ExplanationOfBenefit' AND v.id IS NOT NULL
