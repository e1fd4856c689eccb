SELECT o.*, file_key FROM stg_observations o JOIN current_resources USING (id) WHERE kind = 'Observation'
