SELECT * FROM (SELECT DISTINCT invocation_id, load_id, layer, finished_at, as_json(file_text) AS doc FROM run_results)
WHERE json_type(doc) = 'OBJECT'
