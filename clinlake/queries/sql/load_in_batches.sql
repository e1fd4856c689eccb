WITH batches AS (
    SELECT batch_no, max(file_key) AS last_key, count(*) AS files_processed, count(*) - count(doc) AS files_rejected
    FROM (SELECT *, (row_number() OVER (ORDER BY file_key) + 99) // 100 AS batch_no FROM bucket_files WHERE NOT known)
    GROUP BY batch_no
)
SELECT
    batch_no, batch_no + (SELECT coalesce(max(load_id), 0) FROM load_watermark) AS load_id,
    coalesce(
        lag(last_key) OVER (ORDER BY batch_no), (SELECT arg_max(last_processed_key, load_id) FROM load_watermark)
    ) AS previous_key,
    last_key AS last_processed_key, files_processed, files_rejected,
    (sum(files_processed) OVER (ORDER BY batch_no DESC) - files_processed)::BIGINT AS backlog_after
FROM batches
