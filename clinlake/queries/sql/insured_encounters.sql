SELECT e.*, payer_name FROM fct_encounters e JOIN encounter_payers USING (encounter_id) WHERE payer_name IS NOT NULL
