SELECT
    id, digest([id, patient]) AS surrogate_key,
    coalesce(wall_time(r ->> '$.manufactureDate'), make_timestamp(epoch_us(loaded_at))) AS start,
    wall_time(r ->> '$.expirationDate') AS stop, patient, as_text(r -> '$.type.coding[0].code') AS code,
    coalesce(concept_label(r -> '$.type'), as_text(r -> '$.deviceName[0].name')) AS description,
    as_text(r -> '$.udiCarrier[0].deviceIdentifier') AS udi, loaded_at
FROM clinical_facts WHERE kind = 'Device'
