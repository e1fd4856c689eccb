"""Data dictionary for the warehouse: table descriptions, column descriptions and primary keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

TABLE_DESCRIPTIONS = {
    "stg_patients": "The current record of each patient, with identifiers, demographics and home address.",
    "stg_providers": "The current record of each clinician, keyed by NPI number.",
    "stg_organizations": "The current record of each facility, with its address and phone.",
    "stg_encounters": "Each visit, with its patient, facility, primary clinician, class and reason.",
    "stg_conditions": "Each diagnosis, with the days of its onset and abatement.",
    "stg_observations": "Each lab result, vital sign or questionnaire answer, with its value as text.",
    "stg_medications": "Each prescription, with its drug, dispenses and a reference to its reason.",
    "stg_procedures": "Each procedure performed, with its times and a reference to its reason.",
    "stg_immunizations": "Each vaccination given.",
    "stg_allergies": "Each allergy or intolerance, with up to two reactions.",
    "stg_careplans": "Each plan of care, with its most specific category and the condition that it addresses.",
    "stg_devices": "Each device given to a patient.",
    "stg_supplies": "Each delivery of supplies to a patient.",
    "stg_imaging_studies": "Each image taken, with its study, series, body site and modality.",
    "stg_claims": "The header of each claim, with its diagnoses, coverages and totals.",
    "stg_claims_transactions": "Each line of a claim, with what was billed and paid for it.",
    "stg_payers": "Each insurer named on a claim, classed as government or private.",
    "stg_payer_transitions": "Each period of insurance of a patient, with its years and payers.",
    "stg_claim_insurers": "The patient, day and insurer of each claim.",
    "stg_coverage_periods": "The patient, payer and dates of each insurance policy.",
    "int_claims_enriched": "The cost of every encounter, procedure, medication and immunization, from claim lines.",
    "int_reference_map": "A lookup from the id of a resource to its kind, patient, encounter and display name.",
    "int_medication_reasons": "The condition behind each prescription that names one.",
    "int_procedure_reasons": "The condition behind each procedure that names one.",
    "encounter_payers": "The payer of each visit, from the claims of its patient and day.",
    "dim_patients": "One row per patient, with demographics, age and lifetime expenses.",
    "dim_provider": "One row per clinician.",
    "dim_organization": "One row per facility.",
    "dim_payer": "One row per insurer.",
    "dim_date": "The calendar, one row per day, for joining on the date keys of the facts.",
    "dim_encounter_class": "The classes of visit in use, with names for reports.",
    "fct_encounters": "One row per visit, with its dimension keys, duration and costs.",
    "fct_medications": "One row per prescription, with its reason, duration and costs.",
    "fct_procedures": "One row per procedure, with its reason, duration and base cost.",
    "fct_observations": "One row per lab result, vital sign or other observation.",
    "encounter_summary_table": "Visits and costs by year, class and facility state, with all subtotals.",
}

_TABLE_KEYS = {
    "int_claims_enriched": ("cost_type", "resource_id"),
    "int_reference_map": ("resource_type", "resource_id"),
    "int_medication_reasons": ("medication_id",),
    "int_procedure_reasons": ("procedure_id",),
    "encounter_payers": ("encounter_id",),
    "dim_patients": ("patient_id",),
    "dim_provider": ("provider_id",),
    "dim_organization": ("organization_id",),
    "dim_payer": ("payer_id",),
    "dim_date": ("date_key",),
    "dim_encounter_class": ("encounter_class_code",),
    "fct_encounters": ("encounter_id",),
    "fct_medications": ("medication_key",),
    "fct_procedures": ("procedure_key",),
    "fct_observations": ("observation_key",),
    "encounter_summary_table": (
        "by_year",
        "by_class",
        "by_state",
        "year",
        "encounter_class",
        "state",
    ),
}

# Columns that have the same meaning in every table.
_COMMON_COLUMN_DESCRIPTIONS = {
    "patient_id": "The id of the Patient resource; the key of dim_patients.",
    "encounter_id": "The id of the Encounter resource; the key of fct_encounters.",
    "provider_id": "The NPI number of a clinician; the key of dim_provider.",
    "organization_id": "The id of a facility; the key of dim_organization. Null for clinicians, who name none.",
    "gender": "Administrative gender, as recorded.",
    "address": "The first line of the street address.",
    "city": "The town or city of the address.",
    "state": "The state of the address, as written.",
    "zip": "The postal code of the address.",
    "phone": "The first contact number on record.",
    "latitude": "Degrees north of the address.",
    "longitude": "Degrees east of the address.",
    "reason_code": "The code of the condition that gave rise to it, if one is named and known.",
    "reason_description": "The name of the condition that gave rise to it.",
    "payer_coverage": "What insurers paid towards the cost.",
    "patient_responsibility": "The cost less what insurers paid.",
    "loaded_at": "When the file with the current version was loaded.",
    "last_updated_at": "When the file with the current version of the underlying resource was loaded.",
}
_TABLE_COLUMN_DESCRIPTIONS = {
    "dim_patients": {
        "first_name": "The first given name.",
        "last_name": "The family name.",
        "full_name": "Given and family name, joined by a space.",
        "birth_date": "The day on which the patient was born.",
        "death_date": "When the patient died; null while alive.",
        "age": "The year of death, or else of the build, less the year of birth.",
        "is_alive": "Whether no death is on record.",
        "race": "The text of the race extension.",
        "ethnicity": "The text of the ethnicity extension.",
        "marital_status": "Whether single, married and so on, as recorded.",
        "county": "The district of the home address.",
        "ssn": "The social security number.",
        "drivers_license": "The number of the driving licence.",
        "passport": "The number of the passport.",
        "birthplace": "Where the patient was born.",
        "lifetime_healthcare_expenses": "The summed claim cost of all the patient's visits.",
        "lifetime_healthcare_coverage": "What insurers paid over all the patient's visits.",
        "patient_out_of_pocket": "Lifetime expenses less lifetime coverage.",
    },
    "dim_provider": {
        "name": "The clinician's full name with titles.",
        "speciality": "The first qualification, or General Practice if there is none.",
    },
    "dim_organization": {"name": "What the facility calls itself."},
    "dim_payer": {
        "payer_id": "The MD5 of the insurer's name.",
        "name": "The insurer as claims display it.",
        "ownership": "The kind of insurer, told from words in its name.",
    },
    "dim_date": {
        "date": "The calendar day.",
        "date_key": "The day as the number yyyymmdd.",
        "year": "The calendar year, in four digits.",
        "quarter": "The quarter of the year, from 1 to 4.",
        "month": "The month of the year, from 1 to 12.",
        "month_name": "The month in English, written out.",
        "week": "The ISO week of the year.",
        "day": "The day of the month, from 1.",
        "day_of_week": "From 0 for Sunday to 6 for Saturday.",
        "day_name": "The weekday in English, in three letters.",
        "is_weekend": "Whether it is a Saturday or a Sunday.",
        "quarter_name": "The label Q1, Q2, Q3 or Q4.",
    },
    "dim_encounter_class": {
        "encounter_class_code": "The class exactly as visits state it.",
        "encounter_class_description": "The same as the code, since visits carry no text for it.",
        "encounter_class_friendly_name": "What reports call the class; the code if it has no such name.",
        "is_acute_care": "Whether the class is inpatient or emergency.",
    },
    "fct_encounters": {
        "payer_id": "Always null, since visits name no insurer; encounter_payers has it.",
        "start_date_key": "The day on which the visit began, as a key of dim_date.",
        "end_date_key": "The day on which the visit ended, as a key of dim_date.",
        "encounter_class": "The setting of the visit; the key of dim_encounter_class.",
        "code": "The code of the type of visit.",
        "description": "The name of the type of visit.",
        "encounter_start_datetime": "When the visit began, by the local clock.",
        "encounter_end_datetime": "When the visit ended, by the local clock.",
        "encounter_duration_hours": "The full hours of the clock crossed during the visit.",
        "encounter_duration_days": "The midnights crossed during the visit.",
        "base_encounter_cost": "The same as total_claim_cost, since claims do not set a base fee apart.",
        "total_claim_cost": "All that the patient was billed on the day the visit began.",
    },
    "fct_medications": {
        "medication_key": "The id of the MedicationRequest resource.",
        "medication_code": "The code of the drug, or the id of the medication referred to.",
        "medication_description": "The name of the drug.",
        "prescription_start": "When the prescription was written.",
        "prescription_stop": "When the prescription ceases to be valid.",
        "prescription_duration_days": "The midnights between its start and its stop.",
        "number_of_dispenses": "The repeats allowed, or 1 if not stated.",
        "cost_per_dispense": "The mean unit price of all claim lines, the same for every drug.",
        "total_cost": "The cost per dispense times the number of dispenses.",
    },
    "fct_procedures": {
        "procedure_key": "The id of the Procedure resource.",
        "code_system": "The terminology that the code belongs to.",
        "procedure_code": "The code of what was done.",
        "procedure_description": "The name of what was done.",
        "procedure_start": "When it began, by the local clock.",
        "procedure_stop": "When it ended, by the local clock.",
        "procedure_duration_minutes": "The full minutes of the clock crossed while it lasted.",
        "base_cost": "The mean unit price of the claim lines with its code, or 0 if there are none.",
    },
    "fct_observations": {
        "observation_key": "A digest of the Observation's id, time and patient.",
        "observation_date": "When it was observed, by the local clock.",
        "observation_category": "The kind of observation, such as laboratory or vital-signs.",
        "observation_code": "The code of what was measured or asked.",
        "observation_description": "The name of what was measured or asked.",
        "observation_value": "The result as text, whatever form it came in.",
        "observation_units": "The unit of a quantity.",
        "value_type": "numeric for a quantity, and text for anything else.",
        "numeric_value": "The result as a number, if it is a quantity.",
    },
}


def get_key_columns(table: str) -> tuple[str, ...]:
    """Return a table's primary key columns. All staging tables are keyed by `id`."""
    return _TABLE_KEYS.get(table, ("id",))


def describe_column(table: str, column: str) -> str | None:
    """Return a column's description, if any. Every star schema column has one."""
    return _TABLE_COLUMN_DESCRIPTIONS.get(table, {}).get(
        column
    ) or _COMMON_COLUMN_DESCRIPTIONS.get(column)


def with_column_comments(table: str, df: DataFrame) -> DataFrame:
    """Attach the table's column descriptions to `df` as column comments."""
    comments = {
        name: {"comment": description}
        for name in df.columns
        if (description := describe_column(table, name))
    }
    return df.select(
        *(col(name).alias(name, metadata=comments.get(name)) for name in df.columns)
    )
