SELECT
    md5(name) AS id, name,
    CASE
        WHEN regexp_matches(lower(name), 'medicare|medicaid|tricare|dual eligible') THEN 'Government'
        WHEN name = 'NO_INSURANCE' THEN 'Self-Pay' ELSE 'Private'
    END AS ownership,
    max(loaded_at) AS loaded_at
FROM (SELECT as_text(r -> '$.insurer.display') AS name, loaded_at FROM versions WHERE kind = 'ExplanationOfBenefit')
WHERE name IS NOT NULL
GROUP BY name
