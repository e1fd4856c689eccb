"""The star schema: six dimensions, four fact tables and a dashboard summary.

The fact tables apply the pricing and reason logic directly to staging. Joining to the intermediate tables on id
would produce the same rows at the cost of an extra shuffle each.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    create_map,
    date_add,
    date_format,
    dayname,
    dayofmonth,
    dayofweek,
    format_string,
    grouping,
    isnull,
    lit,
    month,
    quarter,
    to_date,
    try_element_at,
    weekofyear,
    when,
    year,
)

from clinlake.functions import clock
from clinlake.functions.documents import to_number
from clinlake.functions.keys import mart_key
from clinlake.models import pricing
from clinlake.models.declarations import reads
from clinlake.models.intermediate import REASON_COLUMNS, with_reason
from clinlake.operators.columns import project
from clinlake.operators.joins import lookup_join

# Range of the date dimension: start inclusive, end exclusive.
CALENDAR_START = date(2000, 1, 1)
CALENDAR_END = date(2030, 12, 31)

# Encounter class display names for reports, and the classes that count as acute care.
FRIENDLY_CLASS_NAMES = {
    "ambulatory": "Outpatient Visit",
    "emergency": "Emergency Department",
    "inpatient": "Hospital Admission",
    "wellness": "Wellness / Preventive",
    "urgentcare": "Urgent Care",
    "outpatient": "Outpatient",
}
ACUTE_CLASSES = ("inpatient", "emergency")

_MART_COLUMN_RENAMES = {
    "lat": "latitude",
    "lon": "longitude",
    "loaded_at": "last_updated_at",
}


def dim_patients(
    stg_patients: DataFrame, fct_encounters: DataFrame, *, as_of: date
) -> DataFrame:
    """Build the patient dimension with lifetime expenses. `age` is the death (or `as_of`) year minus the birth year."""
    lifetime_costs = fct_encounters.groupBy(col("patient_id").alias("id")).agg(
        F.sum("total_claim_cost").alias("expenses"),
        F.sum("payer_coverage").alias("coverage"),
    )
    return project(
        stg_patients.join(lifetime_costs, "id", "left").fillna(
            0.0, ["expenses", "coverage"]
        ),
        patient_id="id",
        first_name="first",
        last_name="last",
        full_name=concat_ws(" ", "first", "last"),
        gender="gender",
        birth_date="birthdate",
        death_date="deathdate",
        age=clock.years_between(
            "birthdate", coalesce(to_date("deathdate"), lit(as_of))
        ),
        is_alive=isnull("deathdate"),
        race="race",
        ethnicity="ethnicity",
        marital_status="marital",
        address="address",
        city="city",
        state="state",
        county="county",
        zip="zip",
        latitude="lat",
        longitude="lon",
        ssn="ssn",
        drivers_license="drivers",
        passport="passport",
        birthplace="birthplace",
        lifetime_healthcare_expenses="expenses",
        lifetime_healthcare_coverage="coverage",
        patient_out_of_pocket=col("expenses") - col("coverage"),
        last_updated_at="loaded_at",
    )


def dim_provider(stg_providers: DataFrame) -> DataFrame:
    """Build the provider dimension. The source has no organization; `provider_workload` infers one from encounters."""
    null_org_id = lit(None).cast("string").alias("organization_id")
    return stg_providers.select(
        "id",
        "name",
        "gender",
        "speciality",
        null_org_id,
        "address",
        "city",
        "state",
        "zip",
        "lat",
        "lon",
        "loaded_at",
    ).withColumnsRenamed({"id": "provider_id", **_MART_COLUMN_RENAMES})


def dim_organization(stg_organizations: DataFrame) -> DataFrame:
    """Build the organization (facility) dimension."""
    return stg_organizations.withColumnsRenamed(
        {"id": "organization_id", **_MART_COLUMN_RENAMES}
    )


def dim_payer(stg_payers: DataFrame) -> DataFrame:
    """Build the payer dimension. Contact columns are null because claims have no payer contact details."""
    null_contacts = dict.fromkeys(
        ("address", "city", "state", "zip", "phone"), lit(None).cast("string")
    )
    return project(
        stg_payers,
        payer_id="id",
        name="name",
        ownership="ownership",
        **null_contacts,
        last_updated_at="loaded_at",
    )


def dim_date(
    *, spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension from `start` to `end` (exclusive). Weeks are ISO weeks, and Sunday is day 0."""
    dates = spark.range((end - start).days, numPartitions=1).select(
        date_add(lit(start), col("id").cast("int")).alias("date")
    )
    day_of_week = dayofweek("date") - 1
    return project(
        dates,
        date="date",
        date_key=clock.date_key("date"),
        year=year("date"),
        quarter=quarter("date"),
        month=month("date"),
        month_name=date_format("date", "MMMM"),
        week=weekofyear("date"),
        day=dayofmonth("date"),
        day_of_week=day_of_week,
        day_name=dayname("date"),
        is_weekend=day_of_week.isin(0, 6),
        quarter_name=format_string("Q%d", quarter("date")),
    )


@reads(stg_encounters="encounterclass")
def dim_encounter_class(stg_encounters: DataFrame) -> DataFrame:
    """Return the distinct encounter classes. Unmapped ones, such as `Emergency`, use the code as the friendly name."""
    code = col("encounterclass")
    friendly_names = create_map(
        *(lit(item) for pair in FRIENDLY_CLASS_NAMES.items() for item in pair)
    )
    return project(
        stg_encounters.select(code).dropna().distinct(),
        encounter_class_code=code,
        encounter_class_description=code,
        encounter_class_friendly_name=coalesce(
            try_element_at(friendly_names, code), code
        ),
        is_acute_care=code.isin(*ACUTE_CLASSES),
    )


@reads(stg_claims_transactions=pricing.DAILY_COST_COLUMNS)
def fct_encounters(
    stg_encounters: DataFrame, stg_claims_transactions: DataFrame
) -> DataFrame:
    """Return one row per encounter, with dimension keys, duration and costs. See `encounter_payers` for the payer."""
    return project(
        pricing.price_encounters(stg_encounters, stg_claims_transactions),
        encounter_id="id",
        patient_id="patient",
        provider_id="provider",
        organization_id="organization",
        payer_id=lit(None).cast("string"),
        start_date_key=clock.date_key("start"),
        end_date_key=clock.date_key("stop"),
        encounter_class="encounterclass",
        code="code",
        description="description",
        reason_code="reasoncode",
        reason_description="reasondescription",
        encounter_start_datetime="start",
        encounter_end_datetime="stop",
        encounter_duration_hours=clock.hours_between("start", "stop"),
        encounter_duration_days=clock.days_between("start", "stop"),
        base_encounter_cost="total_cost",
        total_claim_cost="total_cost",
        payer_coverage="payer_coverage",
        patient_responsibility=col("total_cost") - col("payer_coverage"),
        last_updated_at="loaded_at",
    )


@reads(
    stg_conditions=REASON_COLUMNS, stg_claims_transactions=pricing.UNIT_PRICE_COLUMNS
)
def fct_medications(
    stg_medications: DataFrame,
    stg_conditions: DataFrame,
    stg_claims_transactions: DataFrame,
) -> DataFrame:
    """Return one row per prescription, with reason, duration and costs."""
    return project(
        pricing.price_medications(
            with_reason(stg_medications, stg_conditions), stg_claims_transactions
        ),
        medication_key="id",
        patient_id="patient",
        encounter_id="encounter",
        medication_code="code",
        medication_description="description",
        prescription_start="start",
        prescription_stop="stop",
        prescription_duration_days=clock.days_between("start", "stop"),
        number_of_dispenses="dispenses",
        reason_code="reasoncode",
        reason_description="reasondescription",
        cost_per_dispense="base_cost",
        total_cost="total_cost",
        payer_coverage="payer_coverage",
        patient_responsibility=col("total_cost") - col("payer_coverage"),
        last_updated_at="loaded_at",
    )


@reads(
    stg_conditions=REASON_COLUMNS, stg_claims_transactions=pricing.UNIT_PRICE_COLUMNS
)
def fct_procedures(
    stg_procedures: DataFrame,
    stg_conditions: DataFrame,
    stg_claims_transactions: DataFrame,
) -> DataFrame:
    """Return one row per procedure, with reason, duration and base cost."""
    return project(
        pricing.price_by_code(
            with_reason(stg_procedures, stg_conditions), stg_claims_transactions
        ),
        procedure_key="id",
        patient_id="patient",
        encounter_id="encounter",
        code_system="system",
        procedure_code="code",
        procedure_description="description",
        procedure_start="start",
        procedure_stop="stop",
        procedure_duration_minutes=clock.minutes_between("start", "stop"),
        reason_code="reasoncode",
        reason_description="reasondescription",
        base_cost="base_cost",
        last_updated_at="loaded_at",
    )


def fct_observations(stg_observations: DataFrame) -> DataFrame:
    """Return one row per lab result, vital sign or other observation, with quantities parsed as numbers."""
    return project(
        stg_observations,
        observation_key=mart_key(
            "id", clock.format_timestamp_millis(col("date")), "patient"
        ),
        patient_id="patient",
        encounter_id="encounter",
        observation_date="date",
        observation_category="category",
        observation_code="code",
        observation_description="description",
        observation_value="value",
        observation_units="units",
        value_type="type",
        numeric_value=when(col("type") == "numeric", to_number("value")),
        last_updated_at="loaded_at",
    )


def encounter_summary_table(
    fct_encounters: DataFrame, dim_organization: DataFrame
) -> DataFrame:
    """Cube encounters by year, class and facility state. The `by_` flags distinguish subtotals from null values."""
    flags = {"by_year": "year", "by_class": "encounter_class", "by_state": "state"}
    dimensions = list(flags.values())
    encounters = lookup_join(
        fct_encounters,
        dim_organization.select("organization_id", "state"),
        "organization_id",
    )
    # Pre-aggregate by dimensions and patient, because the cube expands each input row into eight grouping sets.
    patient_totals = (
        encounters.withColumn("year", year("encounter_start_datetime"))
        .groupBy(*dimensions, "patient_id")
        .agg(
            count("*").alias("encounters"),
            F.sum("total_claim_cost").alias("total_cost"),
            F.sum("payer_coverage").alias("payer_coverage"),
        )
    )
    summary = patient_totals.cube(*dimensions).agg(
        *((grouping(dimension) == 0).alias(flag) for flag, dimension in flags.items()),
        F.sum("encounters").alias("encounters"),
        count_distinct("patient_id").alias("patients"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("payer_coverage").alias("payer_coverage"),
    )
    return summary.select(
        *flags, *dimensions, "encounters", "patients", "total_cost", "payer_coverage"
    )
