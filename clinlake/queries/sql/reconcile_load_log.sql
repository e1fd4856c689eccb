WITH logged AS (
    SELECT
        make_timestamp(epoch_us(load_timestamp))::DATE AS load_date, count(*) AS loads,
        sum(files_processed)::BIGINT AS claimed,
        max(load_id) AS last_load_id, arg_max(last_processed_key, load_id) AS last_processed_key
    FROM load_watermark GROUP BY load_date
),
held AS (
    SELECT
        make_timestamp(epoch_us(loaded_at))::DATE AS load_date, count(*) AS n,
        count(DISTINCT (file_key, loaded_at)) AS files,
        floor(max(epoch_us(loaded_at) - epoch_us(s3_last_modified)) / 1e6)::BIGINT AS max_delay_seconds
    FROM fhir_bundles GROUP BY load_date
)
SELECT
    load_date, coalesce(loads, 0) AS logged_loads, coalesce(claimed, 0) AS logged_files,
    coalesce(files, 0) AS loaded_files,
    coalesce(n - files, 0) AS repeated_rows, loaded_files - logged_files AS difference,
    last_load_id, last_processed_key, max_delay_seconds
FROM logged FULL JOIN held USING (load_date)
