SELECT DISTINCT
    encounterclass AS encounter_class_code, encounterclass AS encounter_class_description,
    coalesce(friendly, encounterclass) AS encounter_class_friendly_name,
    encounterclass IN ('inpatient', 'emergency') AS is_acute_care
FROM stg_encounters LEFT JOIN (
    VALUES ('ambulatory', 'Outpatient Visit'), ('emergency', 'Emergency Department'),
    ('inpatient', 'Hospital Admission'),
        ('wellness', 'Wellness / Preventive'), ('urgentcare', 'Urgent Care'), ('outpatient', 'Outpatient')
) friendly_names(encounterclass, friendly) USING (encounterclass)
WHERE encounterclass IS NOT NULL
