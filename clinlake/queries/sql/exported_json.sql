SELECT *, CASE
    WHEN starts_with(file_name, 'hospitalInformation') THEN 'hospital'
    WHEN starts_with(file_name, 'practitionerInformation') THEN 'practitioner' ELSE 'patient'
END AS kind
FROM export_files WHERE ends_with(file_name, '.json')
