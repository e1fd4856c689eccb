SELECT
    layer, unique_id, count(*) AS runs, count(*) FILTER (status IN ('success', 'pass')) AS passed,
    count(*) FILTER (status IN ('error', 'fail')) AS failed, count(*) FILTER (status = 'warn') AS warned,
    count(*) FILTER (status = 'skipped') AS skipped, failed / nullif(passed + failed + warned, 0) AS failure_rate,
    avg(seconds) FILTER (status IS DISTINCT FROM 'skipped') AS mean_seconds,
    max(seconds) FILTER (status IS DISTINCT FROM 'skipped') AS max_seconds,
    max(finished_at) FILTER (status IN ('error', 'fail')) AS last_failed_at
FROM run_documents JOIN run_steps USING (invocation_id)
WHERE unique_id IS NOT NULL
GROUP BY layer, unique_id
