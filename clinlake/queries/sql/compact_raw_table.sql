SELECT
    file_key, loaded_at, make_timestamp(epoch_us(loaded_at))::DATE AS load_date, s3_last_modified, count(*) AS copies,
    strlen(bundle_data) AS size_bytes, md5(bundle_data) AS content_md5
FROM fhir_bundles
GROUP BY ALL
