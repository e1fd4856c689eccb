"""SCD Type 2 patient history: one row per patient per load, valid until the next load containing that patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from clinlake.models.resources import VERSION_COLUMNS, extract_resource_versions
from clinlake.models.staging.parties import stg_patients
from clinlake.operators.joins import lookup_join
from clinlake.operators.latest import get_latest_records
from clinlake.operators.ordered import with_row_number
from clinlake.plans.incremental import get_watermarks
from clinlake.sources.scratch import materialize
from clinlake.sources.tables import KeyedTable

TRACKED_COLUMNS = (
    "last_name",
    "marital",
    "deathdate",
    "address",
    "city",
    "state",
    "zip",
)


def extract_patient_states(raw_df: DataFrame) -> DataFrame:
    """Return the tracked columns of the latest record for each patient and load."""
    versions_df = extract_resource_versions(
        raw_df, [stg_patients.kind], stg_patients.elements
    )
    patients_df = (
        versions_df.select(*VERSION_COLUMNS, stg_patients.rows.alias("row"))
        .select(*VERSION_COLUMNS, "row.*")
        .dropna(subset="id")
    )
    states_df = get_latest_records(
        patients_df, ["id", "loaded_at"], ["file_key", "entry_no"]
    )
    return states_df.withColumnsRenamed(
        {"loaded_at": "valid_from", "last": "last_name"}
    ).select("id", "valid_from", *TRACKED_COLUMNS)


def with_validity_intervals(states_df: DataFrame) -> DataFrame:
    """Number each id's versions by `valid_from`, and set `valid_to` to the next version's `valid_from`."""
    versions_df = with_row_number(states_df, ["id"], ["valid_from"], "version_no")
    next_versions_df = versions_df.select(
        "id",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    tracked_columns = [
        column for column in states_df.columns if column not in ("id", "valid_from")
    ]
    return versions_df.join(next_versions_df, ["id", "version_no"], "left").select(
        "id",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
        "version_no",
        *tracked_columns,
    )


def snapshot_patients(
    raw_df: DataFrame, history: KeyedTable, lookback_days: float = 0
) -> DataFrame:
    """Merge the loads since the last snapshot into the history table, and return the full history.

    Only patients present in those loads are rewritten. Use `lookback_days` to include late-arriving loads.
    """
    watermark = get_watermarks({"history": history}, "valid_from", lookback_days).get(
        "history"
    )
    states_df = materialize(
        extract_patient_states(
            raw_df if watermark is None else raw_df.filter(col("loaded_at") > watermark)
        ),
        "states",
    )
    if watermark is not None:
        existing_df = (
            history.read()
            .filter(col("valid_from") <= watermark)
            .select(*states_df.columns)
        )
        states_df = states_df.unionByName(
            lookup_join(
                existing_df, states_df.select("id").distinct(), "id", "left_semi"
            )
        )
    history.merge(with_validity_intervals(states_df))
    return history.read()
