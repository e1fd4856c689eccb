SELECT
    invocation_id, n, as_text(step -> '$.unique_id') AS unique_id, as_text(step -> '$.status') AS status,
    as_text(step -> '$.message') AS message,
    as_number((step -> '$.execution_time')::VARCHAR) AS seconds
FROM run_documents, unnest(elements(doc -> '$.results')) WITH ORDINALITY steps(step, n)
