"""The intermediate layer: enriches staging tables with costs, reasons, payers and display names.

As in the marts, each positional parameter of a model is named after its input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    md5,
    min_by,
    to_date,
    when,
)

from clinlake.models import pricing
from clinlake.models.declarations import reads, rereads
from clinlake.operators.columns import project
from clinlake.operators.joins import lookup_join, union_all

# Condition columns required by `with_reason`, and fact columns required by the reason tables.
REASON_COLUMNS = "code description"
_FACT_COLUMNS = "patient encounter code description reasoncode_ref"


def with_reason(facts: DataFrame, conditions: DataFrame) -> DataFrame:
    """Add `reasoncode`, `reasondescription` and `resolved` by joining to conditions on `reasoncode_ref`."""
    reasons = project(
        conditions,
        reasoncode_ref="id",
        reasoncode="code",
        reasondescription="description",
        resolved=lit(True),
    )
    return lookup_join(facts, reasons, "reasoncode_ref").fillna(False, "resolved")


def _resolve_reason_references(facts: DataFrame, conditions: DataFrame) -> DataFrame:
    return with_reason(facts.filter(col("reasoncode_ref").isNotNull()), conditions)


def _build_reason_table(
    facts: DataFrame, conditions: DataFrame, prefix: str
) -> DataFrame:
    reasons = _resolve_reason_references(facts, conditions).select(
        "id",
        "patient",
        "encounter",
        "code",
        "description",
        "reasoncode",
        "reasondescription",
        "loaded_at",
    )
    return reasons.withColumnsRenamed(
        {column: f"{prefix}_{column}" for column in ("id", "code", "description")}
    )


@reads(stg_medications=_FACT_COLUMNS, stg_conditions=REASON_COLUMNS)
def int_medication_reasons(
    stg_medications: DataFrame, stg_conditions: DataFrame
) -> DataFrame:
    """Look up the condition for each prescription with a reason reference; unresolved reasons are null."""
    return _build_reason_table(stg_medications, stg_conditions, "medication")


@reads(stg_procedures=_FACT_COLUMNS, stg_conditions=REASON_COLUMNS)
def int_procedure_reasons(
    stg_procedures: DataFrame, stg_conditions: DataFrame
) -> DataFrame:
    """Look up the condition for each procedure with a reason reference; unresolved reasons are null."""
    return _build_reason_table(stg_procedures, stg_conditions, "procedure")


@reads(stg_conditions=REASON_COLUMNS)
def careplan_reasons(stg_careplans: DataFrame, stg_conditions: DataFrame) -> DataFrame:
    """Look up the condition for each care plan with a reason reference, and flag whether it resolved."""
    return project(
        _resolve_reason_references(stg_careplans, stg_conditions),
        careplan_id="id",
        patient="patient",
        careplan_code="code",
        start="start",
        reasoncode="reasoncode",
        reasondescription="reasondescription",
        resolved="resolved",
    )


@reads(
    stg_claims_transactions=f"{pricing.DAILY_COST_COLUMNS} {pricing.UNIT_PRICE_COLUMNS}",
    stg_encounters="patient start",
    stg_procedures="encounter code",
    stg_medications="encounter dispenses",
    stg_immunizations="encounter code",
)
@rereads("stg_claims_transactions")
def int_claims_enriched(
    stg_claims_transactions: DataFrame,
    stg_encounters: DataFrame,
    stg_procedures: DataFrame,
    stg_medications: DataFrame,
    stg_immunizations: DataFrame,
) -> DataFrame:
    """Union the costs of all encounters, procedures, medications and immunizations into one table."""
    claim_lines = stg_claims_transactions
    encounter_costs = project(
        pricing.price_encounters(stg_encounters, claim_lines),
        cost_type=lit("encounter"),
        resource_id="id",
        patient_id="patient",
        encounter_id=lit(None).cast("string"),
        base_cost="total_cost",
        total_cost="total_cost",
        payer_coverage="payer_coverage",
    )
    medication_costs = project(
        pricing.price_medications(stg_medications, claim_lines),
        cost_type=lit("medication"),
        resource_id="id",
        encounter_id="encounter",
        base_cost="base_cost",
        total_cost="total_cost",
        payer_coverage="payer_coverage",
        dispenses="dispenses",
    )
    facts = union_all(
        df.select(lit(cost_type).alias("cost_type"), "id", "encounter", "code")
        for cost_type, df in (
            ("procedure", stg_procedures),
            ("immunization", stg_immunizations),
        )
    )
    is_vaccine = col("cost_type") == "immunization"
    costs_by_code = project(
        pricing.price_by_code(
            facts,
            claim_lines,
            when(is_vaccine, pricing.DEFAULT_VACCINE_COST).otherwise(0.0),
        ),
        cost_type="cost_type",
        resource_id="id",
        encounter_id="encounter",
        base_cost="base_cost",
        total_cost="base_cost",
        payer_coverage=when(is_vaccine, col("base_cost")).otherwise(0.0),
    )
    return union_all([encounter_costs, medication_costs, costs_by_code])


def build_reference_entries(
    df: DataFrame, resource_type: str, **key_columns: str
) -> DataFrame:
    """Project a staging table to the `int_reference_map` schema; `key_columns` maps its keys to source columns."""
    display_names = {
        "Patient": concat("first", lit(" "), "last"),
        "Encounter": "description",
        "Condition": "description",
    }
    null_keys = dict.fromkeys(
        ("patient_id", "encounter_id", "condition_id"), lit(None).cast("string")
    )
    return project(
        df,
        resource_id="id",
        resource_type=lit(resource_type),
        **(null_keys | key_columns),
        display_name=display_names.get(resource_type, "name"),
        last_updated="loaded_at",
    )


@reads(
    stg_patients="first last",
    stg_encounters="patient description",
    stg_conditions="patient encounter code description",
    stg_providers="name",
    stg_organizations="name",
    stg_payers="name",
)
def int_reference_map(
    stg_patients: DataFrame,
    stg_encounters: DataFrame,
    stg_conditions: DataFrame,
    stg_providers: DataFrame,
    stg_organizations: DataFrame,
    stg_payers: DataFrame,
) -> DataFrame:
    """Map the ids of six resource types to their patient, encounter and display name. `condition_id` holds a code."""
    return union_all(
        [
            build_reference_entries(stg_patients, "Patient", patient_id="id"),
            build_reference_entries(
                stg_encounters, "Encounter", patient_id="patient", encounter_id="id"
            ),
            build_reference_entries(
                stg_conditions,
                "Condition",
                patient_id="patient",
                encounter_id="encounter",
                condition_id="code",
            ),
            build_reference_entries(stg_providers, "Practitioner"),
            build_reference_entries(stg_organizations, "Organization"),
            build_reference_entries(stg_payers, "Payer"),
        ]
    )


@reads(stg_claims_transactions=f"claimid {pricing.DAILY_COST_COLUMNS}")
def claim_summary(stg_claims_transactions: DataFrame) -> DataFrame:
    """Aggregate claim lines by claim and patient. Lines have no outstanding amount, so that total is always 0."""
    return stg_claims_transactions.groupBy("claimid", "patientid").agg(
        count("*").alias("line_count"),
        F.sum("amount").alias("total_charge"),
        F.sum("payments").alias("total_payment"),
        lit(0.0).alias("total_outstanding"),
        F.max("fromdate").alias("service_date"),
    )


def get_daily_payers(claim_insurers: DataFrame) -> DataFrame:
    """Return one payer per `patient` and `day`, taken from the lowest-id claim that has an insurer."""
    return (
        claim_insurers.filter(col("payer_name").isNotNull())
        .groupBy("patient", "day")
        .agg(
            F.min("id").alias("claim_id"),
            min_by("payer_name", "id").alias("payer_name"),
            count_distinct("payer_name").alias("candidate_payers"),
        )
        .withColumn("payer_id", md5("payer_name"))
    )


@reads(stg_encounters="patient start")
def encounter_payers(
    stg_encounters: DataFrame, stg_claim_insurers: DataFrame
) -> DataFrame:
    """Return each encounter's payer and the number of distinct insurers on the patient's claims that day."""
    encounters = stg_encounters.select("id", "patient", to_date("start").alias("day"))
    return project(
        lookup_join(
            encounters, get_daily_payers(stg_claim_insurers), ["patient", "day"]
        ),
        encounter_id="id",
        patient_id="patient",
        claim_id="claim_id",
        payer_id="payer_id",
        payer_name="payer_name",
        candidate_payers=coalesce("candidate_payers", lit(0)),
    )
