SELECT
    id, digest([patient, payer, year(first_day)::VARCHAR]) AS surrogate_key, patient,
    as_text(r -> '$.subscriberId') AS memberid,
    year(first_day)::INT AS start_year, coalesce(year(last_day), 9999)::INT AS end_year,
    payer, ref_id(as_text(r -> '$.payor[1].reference')) AS secondary_payer,
    coalesce(
        MAP {'spouse': 'Spouse', 'child': 'Guardian', 'parent': 'Guardian'}[as_text(r -> '$.relationship.coding[0].code')],
        'Self'
    ) AS ownership,
    as_text(r -> '$.subscriber.display') AS owner_name, loaded_at
FROM coverages
