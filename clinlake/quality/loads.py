"""Load monitoring: volume, freshness, growth, and reconciliation of the load log with the raw table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count_distinct,
    count_if,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    sort_array,
    transform,
    when,
)

from clinlake.functions.clock import elapsed_seconds, utc_date
from clinlake.functions.documents import parse_fields, build_struct, text
from clinlake.ingest.loader import select_loadable_files, waiting
from clinlake.models.resources import deduplicate_loads, extract_resource_versions
from clinlake.operators.joins import union_all

# For each resource type, the staging table and mart that hold one row per resource.
TABLES_BY_RESOURCE_TYPE = {
    "Patient": ("stg_patients", "dim_patients"),
    "Encounter": ("stg_encounters", "fct_encounters"),
    "MedicationRequest": ("stg_medications", "fct_medications"),
    "Procedure": ("stg_procedures", "fct_procedures"),
    "Observation": ("stg_observations", "fct_observations"),
}


def resource_inventory(fhir_bundles: DataFrame) -> DataFrame:
    """Report volume, missing ids and duplicate ids for every resource type, including types that no model reads."""
    schema = (
        "entry: array<struct<resource: struct<resourceType: variant, id: variant>>>"
    )
    resources = array_compact(
        parse_fields("bundle_data", schema)["body"]["entry"]["resource"]
    )
    resource_keys = transform(
        resources,
        lambda x: build_struct({"kind": text(x["resourceType"]), "id": text(x["id"])}),
    )
    files_df = deduplicate_loads(
        fhir_bundles.select(
            "file_key", "loaded_at", sort_array(resource_keys).alias("found")
        )
    )

    # A file's resources are sorted by type, so flagging the first of each type counts files without a second shuffle.
    flagged_keys = transform(
        "found",
        lambda key, index: key.withField(
            "opens_kind",
            (index == 0) | ~key["kind"].eqNullSafe(get("found", index - 1)["kind"]),
        ),
    )
    id_stats_df = (
        files_df.select("loaded_at", inline(flagged_keys))
        .groupBy("kind", "id")
        .agg(
            F.count("*").alias("versions"),
            count_if("opens_kind").alias("files"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    versions_with_id = when(isnotnull("id"), col("versions")).otherwise(0)
    return id_stats_df.groupBy(col("kind").alias("resource_type")).agg(
        F.sum("versions").alias("versions"),
        F.sum(col("versions") - versions_with_id).alias("without_id"),
        F.count("id").alias("distinct_ids"),
        count_if(versions_with_id > 1).alias("resent_ids"),
        F.max(versions_with_id).alias("max_versions"),
        F.sum("files").alias("files"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def layer_freshness(
    bucket_objects: DataFrame,
    fhir_bundles: DataFrame,
    stg_patients: DataFrame,
    stg_encounters: DataFrame,
    dim_patients: DataFrame,
    fct_encounters: DataFrame,
    *,
    now: datetime,
) -> DataFrame:
    """Report row counts and freshness for the backlog and each layer's main tables, to help locate pipeline stalls."""
    monitored_tables = (
        (
            "BACKLOG",
            "bucket_objects",
            waiting(select_loadable_files(bucket_objects), fhir_bundles),
            "s3_last_modified",
        ),
        ("RAW", "fhir_bundles", fhir_bundles, "loaded_at"),
        ("STAGING", "stg_patients", stg_patients, "loaded_at"),
        ("STAGING", "stg_encounters", stg_encounters, "loaded_at"),
        ("MARTS", "dim_patients", dim_patients, "last_updated_at"),
        ("MARTS", "fct_encounters", fct_encounters, "last_updated_at"),
    )
    table_stats_df = union_all(
        df.agg(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.min(timestamp_column).alias("oldest_at"),
            F.max(timestamp_column).alias("newest_at"),
        )
        for layer, name, df, timestamp_column in monitored_tables
    )
    return table_stats_df.withColumn(
        "age_seconds", elapsed_seconds("newest_at", lit(now))
    )


def row_count_trend(fhir_bundles: DataFrame) -> DataFrame:
    """Return end-of-day row counts of the raw table and the `TABLES_BY_RESOURCE_TYPE` tables for each load date.

    A resource adds a row on the day its id is first seen, which avoids rebuilding the tables for each day.
    """
    first_seen_df = (
        extract_resource_versions(fhir_bundles, TABLES_BY_RESOURCE_TYPE)
        .groupBy("resourceType", text("id").alias("id"))
        .agg(F.min("loaded_at").alias("loaded_at"))
        .dropna(subset="id")
    )
    count_exprs = {"fhir_bundles": count_if(isnull("resourceType"))} | {
        table: count_if(col("resourceType") == resource_type)
        for resource_type, tables in TABLES_BY_RESOURCE_TYPE.items()
        for table in tables
    }
    daily_counts_df = (
        union_all([first_seen_df, fhir_bundles.select("loaded_at")])
        .groupBy(utc_date("loaded_at").alias("load_date"))
        .agg(*(count_expr.alias(table) for table, count_expr in count_exprs.items()))
        .unpivot("load_date", list(count_exprs), "table_name", "added_rows")
    )
    # Each window partition holds only one row per day.
    row_count = F.sum("added_rows").over(
        Window.partitionBy("table_name").orderBy("load_date")
    )
    return daily_counts_df.select(
        "load_date", "table_name", row_count.alias("row_count"), "added_rows"
    )


def reconcile_log(load_watermark: DataFrame, fhir_bundles: DataFrame) -> DataFrame:
    """Compare daily file counts in the load log and the raw table, and report each day's final watermark."""
    log_stats_df = load_watermark.groupBy(
        utc_date("load_timestamp").alias("load_date")
    ).agg(
        F.count("*").alias("logged_loads"),
        F.sum("files_processed").alias("logged_files"),
        F.max("load_id").alias("last_load_id"),
        max_by("last_processed_key", "load_id").alias("last_processed_key"),
    )
    file_count = count_distinct("file_key", "loaded_at")
    raw_stats_df = fhir_bundles.groupBy(utc_date("loaded_at").alias("load_date")).agg(
        file_count.alias("loaded_files"),
        (F.count("*") - file_count).alias("repeated_rows"),
        F.max(elapsed_seconds("s3_last_modified", "loaded_at")).alias(
            "max_delay_seconds"
        ),
    )
    count_columns = ["logged_loads", "logged_files", "loaded_files", "repeated_rows"]
    daily_stats_df = log_stats_df.join(raw_stats_df, "load_date", "full").fillna(
        0, count_columns
    )
    difference = (col("loaded_files") - col("logged_files")).alias("difference")
    return daily_stats_df.select(
        "load_date",
        *count_columns,
        difference,
        "last_load_id",
        "last_processed_key",
        "max_delay_seconds",
    )


def recent_loads(load_watermark: DataFrame, *, count: int = 5) -> DataFrame:
    """Return the latest `count` load log entries. The first row is the loader's current watermark."""
    return load_watermark.orderBy(desc("load_id")).limit(count)
