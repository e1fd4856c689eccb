"""Jobs that build, refresh and maintain a warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, md5, octet_length, regexp_extract

from clinlake.operators.columns import project
from clinlake.plans import catalog, incremental
from clinlake.plans.dictionary import build_data_dictionary
from clinlake.plans.refresh import refresh_warehouse
from clinlake.plans.snapshots import snapshot_patients
from clinlake.plans.steps import raise_on_error
from clinlake.plans.storage import reclaimable_storage
from clinlake.plans.transform import run_transform
from clinlake.plans.warehouse import Warehouse
from clinlake.queries.dataset import NOW, Dataset
from clinlake.sources.literals import create_literal_df
from clinlake.sources.tables import COMPACT_FILE_BYTES, KeyedTable

# Simulated run times of the refreshes that precede the current one.
EARLIER_REFRESHES = (
    datetime(2026, 12, 12, tzinfo=timezone.utc),
    datetime(2026, 12, 22, tzinfo=timezone.utc),
)
EARLIER_COMPACTION = datetime(2026, 12, 22, 12, tzinfo=timezone.utc)


def transform_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and test the staging, intermediate and mart tables, and return each table's row count and status."""
    warehouse = Dataset(spark, data_dir).warehouse(output)
    outcomes = run_transform(warehouse, catalog.CORE_TABLES, as_of=NOW.date())
    raise_on_error(outcomes)
    results = [
        {
            "table_name": outcome.name,
            "layer": outcome.layer,
            "row_count": outcome.rows,
            "status": outcome.status,
        }
        for outcome in outcomes
        if outcome.layer in catalog.LAYERS
    ]
    return create_literal_df(
        spark,
        results,
        "table_name string, layer string, row_count bigint, status string",
    )


def bucket_to_marts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load pending files into a built warehouse, refresh it, and return each encounter's cost before and after."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(output)
    if not warehouse.table("fct_encounters").exists():
        raise_on_error(
            run_transform(warehouse, catalog.CORE_TABLES, as_of=NOW.date(), test=False)
        )
    previous_costs_df = project(
        warehouse.read("fct_encounters"),
        encounter_id="encounter_id",
        previous_claim_cost="total_claim_cost",
    )

    refresh_warehouse(
        warehouse,
        data.location("bucket_objects"),
        selection=catalog.CORE_TABLES,
        now=NOW,
        staging_mode="merge",
    )
    comparison_df = warehouse.read("fct_encounters").join(
        previous_costs_df, "encounter_id", "left"
    )
    return comparison_df.select(
        "encounter_id",
        "patient_id",
        "encounter_class",
        "start_date_key",
        "total_claim_cost",
        "payer_coverage",
        "previous_claim_cost",
        isnull("previous_claim_cost").alias("is_new"),
        "last_updated_at",
    )


def refresh_staging_incrementally(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    earlier_refreshes: Sequence[datetime] = EARLIER_REFRESHES,
    lookback_days: float = 0,
) -> DataFrame:
    """Replay the incremental staging refreshes and return merge statistics per refresh and table.

    Each earlier refresh is limited to bundles loaded before its timestamp; the final refresh has no cutoff.
    """
    warehouse = Dataset(spark, data_dir).warehouse(output)
    raw_df = warehouse.raw.read()
    names = [
        name
        for name, model in catalog.STAGING.items()
        if model.incremental and name in catalog.CORE_TABLES
    ]
    tables = {name: warehouse.table(name) for name in names}

    def get_table_folders() -> dict[str, list[str]]:
        return {name: table.folders() for name, table in tables.items()}

    snapshots = [get_table_folders()]
    refresh_inputs = [
        *(raw_df.filter(col("loaded_at") < cutoff) for cutoff in earlier_refreshes),
        raw_df,
    ]
    for bundles_df in refresh_inputs:
        watermarks = incremental.get_watermarks(tables, lookback_days=lookback_days)
        raise_on_error(
            incremental.refresh_staging(warehouse, bundles_df, names, watermarks)
        )
        snapshots.append(get_table_folders())
    return incremental.compute_merge_statistics(spark, snapshots)


def merge_prior_conditions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge newly loaded conditions into a copy of an earlier release's table, evolving its schema."""
    data = Dataset(spark, data_dir)
    table = KeyedTable(spark, f"{data.output(output)}/conditions")
    table.adopt(data.location("prior_conditions"))
    return incremental.upgrade_conditions(table, data.read("fhir_bundles"))


def snapshot_patient_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 patient history, with a validity interval for each loaded version."""
    warehouse = Dataset(spark, data_dir).warehouse(output)
    return snapshot_patients(
        warehouse.raw.read(), warehouse.snapshot("patient_history")
    )


def compact_raw_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_bytes: int = COMPACT_FILE_BYTES,
) -> DataFrame:
    """Load a new raw table in two batches, compact it by load date after each, and list the stored bundle files."""
    data = Dataset(spark, data_dir)
    raw_table = Warehouse(spark, data.output(output)).raw
    bundles_df = data.read("fhir_bundles")
    is_before_cutoff = col("loaded_at") < EARLIER_COMPACTION
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        if raw_table.read().filter(batch_filter).isEmpty():
            raw_table.append(bundles_df.filter(batch_filter))
        raw_table.compact(file_bytes)
    files_df = project(
        raw_table.read() if raw_table.folders() else bundles_df,
        file_key="file_key",
        loaded_at="loaded_at",
        load_date=regexp_extract(
            "_metadata.file_path", r"load_date=([^/]+)/[^/]+$", 1
        ).try_cast("date"),
        s3_last_modified="s3_last_modified",
        size_bytes=octet_length("bundle_data").cast("bigint"),
        content_md5=md5("bundle_data"),
    )
    counts_df = files_df.groupBy(*files_df.columns).agg(count("*").alias("copies"))
    return counts_df.select(*files_df.columns[:4], "copies", *files_df.columns[4:])


def document_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the warehouse, publish it with comments, and store its data dictionary: one row per table and column."""
    warehouse = Dataset(spark, data_dir).warehouse(output)
    raise_on_error(
        run_transform(warehouse, catalog.CORE_TABLES, as_of=NOW.date(), test=False)
    )
    return build_data_dictionary(warehouse, catalog.CORE_TABLES)


def list_reclaimable_storage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run two full warehouse builds, then list expired landing folders and superseded table versions."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(output)
    for cutoff in (EARLIER_REFRESHES[0], None):
        options = {
            "staging_mode": "replace",
            "loaded_before": cutoff,
            "as_of": NOW.date(),
        }
        raise_on_error(run_transform(warehouse, catalog.CORE_TABLES, **options))
    reclaimable_df = reclaimable_storage(warehouse, data.location("landing_files"), NOW)
    return reclaimable_df.filter(col("reason").isin("expired", "superseded"))
