WITH arrived AS (
    SELECT * RENAME (start AS start_date, stop AS stop_date) FROM stg_conditions
    WHERE loaded_at > (SELECT coalesce(max(loaded_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM prior_conditions)
)
SELECT *, if(id IN (SELECT id FROM prior_conditions), 'updated', 'inserted') AS action FROM arrived
UNION ALL BY NAME
SELECT * EXCLUDE (clinical_status), 'kept' AS action FROM prior_conditions ANTI JOIN arrived USING (id)
