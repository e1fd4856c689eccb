-- Each load of a file once.
SELECT file_key, loaded_at, s3_last_modified, bundle_data, as_json(bundle_data) AS doc
FROM fhir_bundles
QUALIFY row_number() OVER (PARTITION BY file_key, loaded_at) = 1
