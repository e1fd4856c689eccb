"""Payer cost and membership reports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    month,
    sequence,
    to_date,
    try_divide,
    when,
    year,
)

from clinlake.functions.clock import month_start
from clinlake.models.intermediate import get_daily_payers
from clinlake.operators.joins import lookup_join


def insured_encounters(encounters: DataFrame, claim_insurers: DataFrame) -> DataFrame:
    """Join `payer_id` and `payer_name` to `fct_encounters` rows by patient and day, dropping unmatched rows.

    Payers are matched the same way as in `encounter_payers`.
    """
    payers = get_daily_payers(claim_insurers).selectExpr(
        "patient AS patient_id", "day", "payer_id", "payer_name"
    )
    encounters_with_day = encounters.drop("payer_id").withColumn(
        "day", to_date("encounter_start_datetime")
    )
    return lookup_join(encounters_with_day, payers, ["patient_id", "day"], "inner")


def payer_analysis(
    fct_encounters: DataFrame, stg_claim_insurers: DataFrame, dim_payer: DataFrame
) -> DataFrame:
    """Aggregate billed, paid and patient responsibility amounts per payer.

    The full cost of each encounter is attributed to its payer.
    """
    totals = (
        insured_encounters(fct_encounters, stg_claim_insurers)
        .groupBy("payer_id")
        .agg(
            count("*").alias("encounter_count"),
            F.sum("total_claim_cost").alias("total_billed"),
            F.sum("payer_coverage").alias("total_paid"),
            F.sum("patient_responsibility").alias("patient_responsibility"),
        )
        .withColumn(
            "coverage_percentage",
            F.round(try_divide(100 * col("total_paid"), "total_billed"), 2),
        )
    )
    payers = dim_payer.select("payer_id", col("name").alias("payer_name"), "ownership")
    return payers.join(totals, "payer_id").drop("payer_id")


def payer_cost_trend(
    fct_encounters: DataFrame, stg_claim_insurers: DataFrame
) -> DataFrame:
    """Compute monthly costs per payer, with the month-over-month ratio and rolling 12-month total of billed amounts.

    Gaps between a payer's first and last active months are filled with zeros.
    """
    monthly_totals = (
        insured_encounters(fct_encounters, stg_claim_insurers)
        .groupBy("payer_name", month_start("day").alias("active_month"))
        .agg(
            count("*").alias("encounters"),
            F.sum("total_claim_cost").alias("billed"),
            F.sum("payer_coverage").alias("paid"),
        )
    )
    # Window partitions stay small because each payer now has at most one row per month.
    payer_window = Window.partitionBy("payer_name")
    span_end = add_months(
        lead("active_month").over(payer_window.orderBy("active_month")), -1
    )
    spans = monthly_totals.withColumn("until", coalesce(span_end, "active_month"))
    month_spine = spans.withColumn(
        "month", explode(sequence("active_month", "until", expr("INTERVAL 1 MONTH")))
    )
    is_active = col("month") == col("active_month")
    filled_totals = month_spine.select(
        "payer_name",
        "month",
        *(
            when(is_active, col(metric)).otherwise(0).alias(metric)
            for metric in ("encounters", "billed", "paid")
        ),
    )
    previous_billed = lag("billed").over(payer_window.orderBy("month"))
    return filled_totals.withColumns(
        {
            "previous_billed": previous_billed,
            "growth": try_divide("billed", previous_billed),
            "billed_12_months": F.sum("billed").over(
                payer_window.orderBy("month").rowsBetween(-11, 0)
            ),
        }
    )


def payer_member_months(stg_coverage_periods: DataFrame, *, as_of: date) -> DataFrame:
    """Count members and member months per payer and year, through the day before `as_of`.

    A patient counts as a member in every month that overlaps a coverage period. Each period is encoded as a 12-bit
    mask per year, so overlapping periods are merged with a bitwise OR instead of exploding and deduplicating months.
    """
    periods = (
        stg_coverage_periods.dropna(subset=["patient", "payer", "first_day"])
        .withColumn("last_day", least("last_day", lit(as_of - timedelta(days=1))))
        .filter(col("last_day") >= col("first_day"))
        .withColumn("year", explode(sequence(year("first_day"), year("last_day"))))
    )
    first_month = when(col("year") == year("first_day"), month("first_day")).otherwise(
        1
    )
    last_month = when(col("year") == year("last_day"), month("last_day")).otherwise(12)
    month_mask = (F.pow(2, last_month) - F.pow(2, first_month - 1)).cast("int")
    return (
        periods.groupBy("payer", "year", "patient")
        .agg(bit_count(bit_or(month_mask)).alias("months"))
        .groupBy("payer", "year")
        .agg(count("*").alias("members"), F.sum("months").alias("member_months"))
    )
