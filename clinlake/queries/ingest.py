"""Ingestion jobs that move, validate, transform and load files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from clinlake.conformance.definitions import Definitions, stored_definitions
from clinlake.conformance.validator import validate_conformance
from clinlake.ingest import landing, loader, ndjson, redaction, screening, upload
from clinlake.plans.warehouse import Warehouse
from clinlake.queries.dataset import NOW, Dataset
from clinlake.sources.stores import MANIFEST
from clinlake.sources.tables import Table


def land_export_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each export run's files to per-patient folders under `<output>/landing` and return their destinations."""
    data = Dataset(spark, data_dir)
    return landing.land_exports(
        data.read("export_files"), f"{data.output(output)}/landing"
    ).complete_rows()


def expire_landing_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Expire landing folders older than one day and report which were expired or retained.

    The dataset is not modified: the store's records are written to `<output>/landing` for `list_landing` to read.
    """
    data = Dataset(spark, data_dir)
    landing_path = data.location("landing_files")
    records_path = f"{data.output(output)}/landing"
    return landing.expire_folders(spark, landing_path, NOW, records=records_path).rows


def summarize_patient_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient, entry count and size of each exported patient bundle."""
    return landing.summarize_bundles(Dataset(spark, data_dir).read("export_files")).rows


def validate_bundles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each landing file's structure and route it to `<output>/accepted` or `<output>/quarantine`."""
    data = Dataset(spark, data_dir)
    output = data.output(output)
    result = screening.split_by_structure(
        data.read("landing_files"), f"{output}/accepted", f"{output}/quarantine"
    )
    return result.complete_rows()


def validate_fhir_conformance(
    spark: SparkSession, data_dir: str, definitions: Definitions | None = None
) -> DataFrame:
    """Return all FHIR conformance violations in the landing files, using the dataset's definitions by default."""
    files_df = Dataset(spark, data_dir).read("landing_files")
    return validate_conformance(
        files_df, definitions or stored_definitions(spark, data_dir)
    )


def keep_bundles_with_conditions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy landing bundles that contain a Condition resource to `<output>/kept`."""
    data = Dataset(spark, data_dir)
    result = screening.filter_bundles_by_resource_type(
        data.read("landing_files"), "Condition", f"{data.output(output)}/kept"
    )
    return result.complete_rows().withColumnRenamed("match_count", "condition_count")


def _upload(
    data: Dataset, output: str, transform: upload.Transform | None
) -> DataFrame:
    source_path = data.location("landing_files")
    bucket_path = f"{output}/bucket"
    markers_path = f"{output}/markers"
    result = upload.upload_folders(
        data.spark,
        source_path,
        bucket_path,
        markers=markers_path,
        transform=transform,
        now=NOW,
    )
    return result.complete_rows()


def upload_new_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upload landing folders that have no upload marker to `<output>/bucket` unchanged, and write their markers."""
    data = Dataset(spark, data_dir)
    return _upload(data, data.output(output), transform=None)


def upload_with_transforms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upload valid bundles from unmarked folders, redacting patient identifiers and adding processing metadata."""
    data = Dataset(spark, data_dir)
    output = data.output(output)
    return _upload(
        data, output, upload.Transform(quarantine=f"{output}/quarantine")
    ).drop("folder_files")


def load_raw_bundles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the bucket's new files into the raw table, quarantine the malformed ones, and log the load."""
    data = Dataset(spark, data_dir)
    return loader.load_bucket(
        data.warehouse(output), data.location("bucket_objects"), now=NOW
    )


def load_in_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_size: int = loader.BATCH_SIZE,
) -> DataFrame:
    """Load the bucket's backlog in batches, with one row per batch in both the result and the load log."""
    data = Dataset(spark, data_dir)
    return loader.load_backlog(
        data.warehouse(output),
        data.location("bucket_objects"),
        batch_size=batch_size,
        now=NOW,
    )


def exports_to_raw(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the export runs into an empty raw table, writing physical files to the landing folders and bucket.

    Returns each processed file, loaded or rejected, with an MD5 checksum to verify that its content is unchanged.
    Each job discovers its input files from the previous job's manifest, which avoids recursive directory listings.
    """
    data = Dataset(spark, data_dir)
    output = data.output(output)
    landing_path = f"{output}/landing"
    bucket_path = f"{output}/bucket"
    warehouse = Warehouse(spark, f"{output}/warehouse")
    landing.land_exports(data.read("export_files"), landing_path).complete_rows()
    upload.upload_folders(
        spark, landing_path, bucket_path, now=NOW, inventory=MANIFEST
    ).complete_rows()
    loader.load_bucket(warehouse, bucket_path, now=NOW, inventory=MANIFEST)
    processed_df = loader.read_processed_files(warehouse).withColumn(
        "content_md5", md5("file_text")
    )
    return processed_df.select("file_key", "status", "record_count", "content_md5")


def deidentify_bundles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw bundles with patient names, addresses, contact details and identifiers removed."""
    data = Dataset(spark, data_dir)
    return redaction.deidentify(
        data.read("fhir_bundles"), Table(spark, f"{data.output(output)}/deidentified")
    ).rows


def export_ndjson(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the raw bundles to `<output>/ndjson` as NDJSON, one entry per line."""
    data = Dataset(spark, data_dir)
    return ndjson.export_lines(
        data.read("fhir_bundles"), f"{data.output(output)}/ndjson"
    )
