"""Clinical outcome reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, when

from clinlake.models.marts import ACUTE_CLASSES
from clinlake.operators.columns import project
from clinlake.operators.joins import lookup_join
from clinlake.operators.ordered import with_running_totals

READMISSION_WINDOW = timedelta(days=30)


def acute_stays(encounters: DataFrame) -> DataFrame:
    """Return inpatient and emergency encounters with a non-null patient and start time."""
    return encounters.filter(col("encounterclass").isin(*ACUTE_CLASSES)).dropna(
        subset=["patient", "start"]
    )


def acute_readmissions(
    stg_encounters: DataFrame, *, within: timedelta = READMISSION_WINDOW
) -> DataFrame:
    """Match each completed acute stay to the patient's next acute admission after discharge, and flag readmissions.

    To avoid a quadratic self-join, admissions and discharges are combined into one timeline per patient with a
    running admission count. A discharge preceded by n admissions is then joined to admission n + 1.
    """
    event_cols = posexplode(array("start", "stop")).alias("is_discharge", "at")
    events = (
        acute_stays(stg_encounters)
        .select("patient", "id", event_cols)
        .dropna(subset="at")
    )
    timeline = with_running_totals(
        events,
        ["patient"],
        ["at", "is_discharge", "id"],
        admissions=1 - col("is_discharge"),
    )

    numbered_stays = (
        timeline.withColumn(
            "event", when(col("is_discharge") == 1, "discharge").otherwise("admission")
        )
        .groupBy("patient", "id")
        .pivot("event", ["admission", "discharge"])
        .agg(F.max("at").alias("at"), F.max("admissions").alias("count"))
    )
    # Skip the stay's own admission, which could otherwise match if its recorded stop precedes its start.
    next_admission_no = col("discharge_count") + 1
    discharges = numbered_stays.dropna(subset="discharge_at").withColumn(
        "next_no",
        when(
            next_admission_no == col("admission_count"), next_admission_no + 1
        ).otherwise(next_admission_no),
    )
    admissions = project(
        numbered_stays,
        patient="patient",
        next_no="admission_count",
        next_id="id",
        next_start="admission_at",
    )
    return project(
        lookup_join(discharges, admissions, ["patient", "next_no"]),
        encounter_id="id",
        patient_id="patient",
        discharged_at="discharge_at",
        next_encounter_id="next_id",
        next_start="next_start",
        readmitted=coalesce(
            col("next_start") - col("discharge_at") <= lit(within), lit(False)
        ),
    )
