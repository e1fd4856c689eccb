SELECT
    id, ref_id(as_text(r -> '$.patient.reference')) AS patientid, ref_id(as_text(r -> '$.provider.reference')) AS providerid,
    ref_id(as_text(r -> '$.insurance[0].coverage.reference')) AS primarypatientinsuranceid,
    ref_id(as_text(r -> '$.insurance[1].coverage.reference')) AS secondarypatientinsuranceid,
    codes[1] AS diagnosis1, codes[2] AS diagnosis2, codes[3] AS diagnosis3, codes[4] AS diagnosis4,
    codes[5] AS diagnosis5, codes[6] AS diagnosis6, codes[7] AS diagnosis7, codes[8] AS diagnosis8,
    ref_id(as_text(r -> '$.claim.reference')) AS appointmentid, created AS currentillnessdate,
    wall_time(r ->> '$.billablePeriod.start') AS servicedate, as_text(r -> '$.status') AS status1, 'CLOSED' AS statusp,
    coalesce(as_number(r ->> '$.total[0].amount.value'), 0) AS outstanding1,
    coalesce(as_number(r ->> '$.payment.amount.value'), 0) AS outstandingp,
    created AS lastbilleddate1, created AS lastbilleddatep,
    if(as_text(r -> '$.type.coding[0].code') = 'institutional', 2, 1) AS healthcareclaimtypeid1, loaded_at
FROM (
    SELECT
        *, wall_time(r ->> '$.created') AS created,
        [as_text(d -> '$.diagnosisCodeableConcept.coding[0].code') FOR d IN elements(r -> '$.diagnosis')] AS codes
    FROM current_resources WHERE kind = 'ExplanationOfBenefit'
)
