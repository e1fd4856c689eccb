"""Placeholders for columns of the conventional staging schema that FHIR bundles never populate.

These columns are not stored. The SQL views add them for compatibility with queries written against that schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_NO_TEXT, _NO_MONEY = "CAST(NULL AS string)", "0D"

# Table name -> {constant SQL expression: space-separated column names}.
PLACEHOLDERS = {
    "stg_patients": {
        _NO_TEXT: "fips",
        _NO_MONEY: "healthcare_expenses healthcare_coverage",
        "0": "income",
    },
    "stg_providers": {_NO_TEXT: "organization", "0": "encounters procedures"},
    "stg_organizations": {_NO_MONEY: "revenue", "0": "utilization"},
    "stg_encounters": {
        _NO_TEXT: "payer",
        _NO_MONEY: "base_encounter_cost total_claim_cost payer_coverage",
    },
    "stg_medications": {
        _NO_TEXT: "payer reasoncode reasondescription",
        _NO_MONEY: "base_cost payer_coverage totalcost",
    },
    "stg_procedures": {
        _NO_TEXT: "reasoncode reasondescription",
        _NO_MONEY: "base_cost",
    },
    "stg_immunizations": {_NO_MONEY: "cost"},
    "stg_careplans": {_NO_TEXT: "reasoncode reasondescription"},
    "stg_devices": {_NO_TEXT: "encounter"},
    "stg_imaging_studies": {_NO_TEXT: "procedurecode"},
    "stg_claims": {
        _NO_TEXT: "referringproviderid supervisingproviderid status2",
        _NO_MONEY: "outstanding2",
        "1": "departmentid patientdepartmentid",
        "CAST(NULL AS timestamp_ntz)": "lastbilleddate2",
        "CAST(NULL AS int)": "healthcareclaimtypeid2",
    },
    "stg_claims_transactions": {
        _NO_TEXT: "method modifier1 modifier2 transferoutid transfertype appointmentid linenote patientinsuranceid "
        "supervisingproviderid",
        _NO_MONEY: "adjustments transfers outstanding",
        "1": "departmentid feescheduleid",
    },
    "stg_payers": {
        _NO_TEXT: "address city state_headquartered zip phone",
        _NO_MONEY: "amount_covered amount_uncovered revenue qols_avg",
        "0": "covered_encounters uncovered_encounters covered_medications uncovered_medications covered_procedures "
        "uncovered_procedures covered_immunizations uncovered_immunizations unique_customers member_months",
    },
}


def with_placeholders(table_name: str, df: DataFrame) -> DataFrame:
    """Add a table's placeholder columns, if it has any."""
    constants = PLACEHOLDERS.get(table_name, {})
    return df.withColumns(
        {
            column: expr(value)
            for value, names in constants.items()
            for column in names.split()
        }
    )
