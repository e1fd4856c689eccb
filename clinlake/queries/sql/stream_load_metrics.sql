SELECT
    to_timestamp(slot * 300) AS window_start, to_timestamp(slot * 300 + 300) AS window_end, count(*) AS files,
    count(*) - count(doc) AS unreadable_files, coalesce(sum(count_entries(doc)), 0)::BIGINT AS entries,
    coalesce(sum(strlen(bundle_data)), 0)::BIGINT AS size_bytes, max(delay) AS max_delay_seconds,
    count(*) FILTER (delay > 300) AS late_files
FROM (
    SELECT
        *, epoch_us(loaded_at) // 300000000 AS slot,
        floor((epoch_us(loaded_at) - epoch_us(s3_last_modified)) / 1e6)::BIGINT AS delay
    FROM raw_files
)
GROUP BY slot
