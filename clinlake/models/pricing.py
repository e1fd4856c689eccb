"""Cost estimates derived from claim lines, which have no foreign key to the encounter or clinical fact they bill.

Claim lines are always aggregated before they are joined to facts, to avoid join fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, struct, to_date

from clinlake.operators.joins import lookup_join

# Fallback price for a vaccine with no matching claim line.
DEFAULT_VACCINE_COST = 50.0

# Claim line columns required to price encounters, and those required to price all other facts.
DAILY_COST_COLUMNS = "patientid fromdate amount payments"
UNIT_PRICE_COLUMNS = "procedurecode unitamount payments"


def price_encounters(encounters: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Add `day`, `total_cost` and `payer_coverage` by summing the patient's claim lines on the encounter start date.

    Multiple encounters for the same patient and day each get the full daily totals.
    """
    daily_totals = claim_lines.groupBy(
        col("patientid").alias("patient"), to_date("fromdate").alias("day")
    ).agg(
        F.sum("amount").alias("total_cost"), F.sum("payments").alias("payer_coverage")
    )
    priced_df = lookup_join(
        encounters.withColumn("day", to_date("start")), daily_totals, ["patient", "day"]
    )
    return priced_df.fillna(0.0, ["total_cost", "payer_coverage"])


def price_by_code(
    facts: DataFrame, claim_lines: DataFrame, default: Column | float = 0.0
) -> DataFrame:
    """Add `base_cost`: the average unit price of the claim lines matching the fact's code, or `default`."""
    prices = claim_lines.groupBy(col("procedurecode").alias("code")).agg(
        avg("unitamount").alias("base_cost")
    )
    return lookup_join(facts, prices, "code").withColumn(
        "base_cost", coalesce("base_cost", lit(default))
    )


def price_medications(medications: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Add `base_cost`, `total_cost` and `payer_coverage` from global claim line averages; all drugs share one price."""
    means = claim_lines.agg(
        struct(avg("unitamount").alias("price"), avg("payments").alias("paid"))
    ).scalar()
    avg_price, avg_payment = (
        coalesce(f"means.{field}", lit(0.0)) for field in ("price", "paid")
    )
    costs = {
        "base_cost": avg_price,
        "total_cost": avg_price * col("dispenses"),
        "payer_coverage": avg_payment,
    }
    return medications.withColumn("means", means).withColumns(costs).drop("means")
