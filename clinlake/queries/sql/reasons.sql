SELECT id AS reasoncode_ref, code AS reasoncode, description AS reasondescription FROM stg_conditions
