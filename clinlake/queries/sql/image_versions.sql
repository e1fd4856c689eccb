-- Every image that any version of a study offers.
SELECT
    digest([v.id, as_text(s -> '$.uid'), as_text(image -> '$.uid')]) AS id, v.id AS study_id, wall_time(r ->> '$.started') AS date,
    ref_id(as_text(r -> '$.subject.reference')) AS patient, ref_id(as_text(r -> '$.encounter.reference')) AS encounter,
    as_text(s -> '$.uid') AS series_uid, as_text(s -> '$.bodySite.code') AS bodysitecode,
    as_text(s -> '$.bodySite.display') AS bodysitedescription,
    as_text(s -> '$.modality.code') AS modalitycode, as_text(s -> '$.modality.display') AS modalitydescription,
    as_text(image -> '$.uid') AS instance_uid, as_text(image -> '$.sopClass.code') AS sopcode,
    as_text(image -> '$.sopClass.display') AS sopdescription,
    loaded_at, (recency, i, j) AS recency
FROM versions v,
    unnest(elements(r -> '$.series')) WITH ORDINALITY series(s, i),
    unnest(elements(s -> '$.instance')) WITH ORDINALITY images(image, j)
WHERE kind = 'ImagingStudy' AND v.id IS NOT NULL
