SELECT
    f.file_key, f.loaded_at, b.invocation_id, b.finished_at AS available_at,
    floor((epoch_us(b.finished_at) - epoch_us(f.s3_last_modified)) / 1e6)::BIGINT AS latency_seconds,
    coalesce(epoch_us(b.finished_at), epoch_us(TIMESTAMP '2027-01-01')) - epoch_us(f.s3_last_modified) >= 901e6 AS is_late
FROM (SELECT DISTINCT file_key, loaded_at, s3_last_modified FROM fhir_bundles) f
LEFT JOIN (
    SELECT invocation_id, finished_at, load_timestamp
    FROM run_documents JOIN run_steps USING (invocation_id) JOIN load_watermark USING (load_id)
    WHERE layer = 'marts'
    GROUP BY ALL
    HAVING bool_and(status IS NOT DISTINCT FROM 'success')
) b ON f.loaded_at <= b.load_timestamp AND f.loaded_at <= b.finished_at
QUALIFY row_number() OVER (PARTITION BY f.file_key, f.loaded_at ORDER BY b.finished_at, b.invocation_id) = 1
