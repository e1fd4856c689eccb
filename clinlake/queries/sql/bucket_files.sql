-- The objects that the loader looks at, and whether the raw table has them.
SELECT
    object_key AS file_key, last_modified, file_text, as_json(file_text) AS doc,
    EXISTS (SELECT 1 FROM fhir_bundles b WHERE b.file_key = object_key AND b.s3_last_modified = last_modified) AS known
FROM bucket_objects
WHERE starts_with(object_key, 'raw/patients/') AND ends_with(object_key, '.json')
