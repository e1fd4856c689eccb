WITH runs AS (
    SELECT run_id, count(*) AS run_files, (min(file_name) FILTER (kind = 'patient'))[:-6] AS stem,
    string_split(stem, '_') AS pieces
    FROM exported_json GROUP BY run_id
)
SELECT
    run_id, file_name, kind, if(len(pieces) >= 3, array_to_string(pieces[3:], '_'), stem) AS patient_id,
    if(len(pieces) >= 3, pieces[1] || '_' || pieces[2], 'unknown') AS patient_name,
    patient_id || '_' || patient_name AS folder, run_files, run_files = 3 AS complete
FROM exported_json JOIN runs USING (run_id)
WHERE stem IS NOT NULL
