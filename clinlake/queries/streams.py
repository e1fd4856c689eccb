"""Streaming jobs that run until all available data in the dataset has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from clinlake.ingest.loader import BATCH_SIZE, read_processed_files
from clinlake.models.staging.clinical import stg_observations
from clinlake.plans.warehouse import Warehouse
from clinlake.queries.dataset import Dataset
from clinlake.streaming import dashboards, loader, staging
from clinlake.streaming.streams import read_raw_stream


def stream_load_bundles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = BATCH_SIZE,
) -> DataFrame:
    """Stream the bucket into an empty raw table and return each loaded or quarantined file."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, data.output(output))
    checkpoint_path = f"{warehouse.root}/progress/load"
    bucket_path = data.location("bucket_objects")
    loader.start_loading(
        warehouse, bucket_path, checkpoint_path, files_per_batch=files_per_batch
    ).awaitTermination()
    size_bytes = octet_length("file_text").cast("bigint").alias("size_bytes")
    return read_processed_files(warehouse).select(
        "file_key", "s3_last_modified", "status", "record_count", size_bytes
    )


def stream_upsert_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert observations from the raw bundle stream into their staging table."""
    data = Dataset(spark, data_dir)
    output = data.output(output)
    table = staging.get_versioned_table(
        spark, f"{output}/live/stg_observations", stg_observations
    )
    raw_df = read_raw_stream(spark, data.location("fhir_bundles"))
    staging.start_upserting(
        raw_df, stg_observations, table, f"{output}/progress/stg_observations"
    ).awaitTermination()
    return table.read().drop("entry_no")


def stream_daily_encounter_costs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update encounter counts and costs per day and class from the raw bundle stream, including corrections."""
    data = Dataset(spark, data_dir)
    output = data.output(output)
    costs = dashboards.DailyCosts(spark, f"{output}/live/daily_costs")
    costs.start(
        read_raw_stream(spark, data.location("fhir_bundles")),
        f"{output}/progress/daily_costs",
    ).awaitTermination()
    return costs.summary.read()


def stream_load_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update file, entry and unreadable file counts and latency per 5-minute window from the raw bundle stream."""
    data = Dataset(spark, data_dir)
    output = data.output(output)
    table = dashboards.get_metrics_table(spark, f"{output}/live/load_metrics")
    raw_df = read_raw_stream(spark, data.location("fhir_bundles"))
    dashboards.start_load_metrics(
        raw_df, table, f"{output}/progress/load_metrics"
    ).awaitTermination()
    return table.read()
