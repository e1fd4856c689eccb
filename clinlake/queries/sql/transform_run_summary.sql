SELECT
    invocation_id, load_id, layer, count(n) AS total, count(*) FILTER (status = 'success') AS successful,
    count(*) FILTER (status = 'error') AS failed, count(*) FILTER (status = 'skipped') AS skipped,
    string_agg(coalesce(unique_id, 'unknown') || ': ' || coalesce(message, 'No error message'), '; ' ORDER BY n)
        FILTER (status = 'error') AS failed_models
FROM run_documents LEFT JOIN run_steps USING (invocation_id)
GROUP BY ALL
