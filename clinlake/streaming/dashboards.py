"""Dashboard tables updated incrementally from a stream of raw bundles."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from clinlake.functions.clock import elapsed_seconds, month_start, utc_date
from clinlake.models.pricing import DAILY_COST_COLUMNS, price_encounters
from clinlake.models.resources import (
    Flattener,
    deduplicate_loads,
    flatten_versions,
    get_latest_staging_rows,
    summarize_bundle,
)
from clinlake.models.staging.billing import stg_claims_transactions
from clinlake.models.staging.clinical import stg_encounters
from clinlake.operators.columns import project, with_column_once
from clinlake.operators.joins import union_all
from clinlake.sources.inputs import RAW_BUNDLES_SCHEMA
from clinlake.sources.scratch import materialize
from clinlake.sources.tables import KeyedTable, Table
from clinlake.streaming import streams

METRICS_WINDOW = "5 minutes"
LATE_AFTER_SECONDS = 300

_ENCOUNTER_FLATTENER = stg_encounters.only(["patient", "start", "encounterclass"])
_CLAIM_LINE_FLATTENER = stg_claims_transactions.only(DAILY_COST_COLUMNS.split())


class _MonthPartitionedTable:
    """The latest rows of a staging table, partitioned by the month of `time`, with an index of id, day and version.

    The month is part of the merge key, so month filters can prune partitions. A row that moves to another month
    leaves a tombstone with a null day in its old partition.
    """

    def __init__(
        self, spark: SparkSession, location: str, flattener: Flattener, time: str
    ):
        self._flattener, self._time = flattener, time
        empty_df = self._newest(
            flatten_versions(spark.createDataFrame([], RAW_BUNDLES_SCHEMA), [flattener])
        )
        self._indexed = ["id", "day", *flattener.version]
        self._stored = empty_df.drop(*flattener.version).columns
        self._index = KeyedTable(
            spark, f"{location}/index", schema=empty_df.select(*self._indexed).schema
        )
        schema = empty_df.select(*self._stored).schema
        self._rows = KeyedTable(
            spark,
            f"{location}/rows",
            key=["month", "id"],
            schema=schema,
            partition_by=["month"],
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_df = get_latest_staging_rows(versions_df, self._flattener)
        return latest_df.withColumns(
            {"day": to_date(self._time), "month": month_start(self._time)}
        )

    def changes(self, versions_df: DataFrame) -> DataFrame:
        """Return the `flatten_versions` rows that are new or newer than their index entry, adding `previous_day`."""
        version = struct(*self._flattener.version)
        index_df = project(
            self._index.read(), id="id", previous_day="day", previous=version
        )
        joined_df = self._newest(versions_df).join(index_df, "id", "left")
        return materialize(
            joined_df.filter(isnull("previous") | (version > col("previous"))),
            "changes",
        )

    def store(self, changes_df: DataFrame) -> None:
        """Upsert the changes into their month partitions and write tombstones for rows that changed month."""
        previous_df = project(
            changes_df, id="id", month=month_start("previous_day"), now="month"
        )
        tombstones_df = previous_df.filter(~col("month").eqNullSafe(col("now")))
        self._rows.merge(
            union_all([changes_df, tombstones_df])
            .select(*self._stored)
            .dropna(subset="month")
        )

    def remember(self, changes_df: DataFrame) -> None:
        """Upsert the changes into the index so that they are not detected again."""
        self._index.merge(changes_df.select(*self._indexed))

    def on(self, days: Collection[date]) -> DataFrame:
        """Read the rows for `days`, scanning only their month partitions."""
        months = {day.replace(day=1) for day in days}
        return self._rows.read().filter(
            _is_in_days("month", months) & _is_in_days("day", days)
        )


def _is_in_days(column: str, days: Collection[date]) -> Column:
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"{column} IN ({date_literals})")


class DailyCosts:
    """Encounter counts and costs per day and class, stored under `location` along with their source rows.

    A correction can move an encounter or claim line to another day, and a claim can arrive years after its
    encounter, so a streaming aggregation with bounded state cannot produce this table. Instead, each micro-batch
    recomputes the days it affects.
    """

    def __init__(self, spark: SparkSession, location: str):
        schema = "day date, encounter_class string, encounters bigint, total_cost double, payer_coverage double"
        self.summary = Table(spark, f"{location}/summary", schema)
        self._encounters = _MonthPartitionedTable(
            spark, f"{location}/encounters", _ENCOUNTER_FLATTENER, "start"
        )
        self._lines = _MonthPartitionedTable(
            spark, f"{location}/claim_lines", _CLAIM_LINE_FLATTENER, "fromdate"
        )

    def start(
        self, raw: streams.Stream, checkpoint: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the summary from a stream of raw bundles."""
        versions = raw.transform(
            lambda df: flatten_versions(
                df, [_ENCOUNTER_FLATTENER, _CLAIM_LINE_FLATTENER]
            )
        )
        return streams.start(versions, self._apply, checkpoint, trigger_interval)

    def recomputed(self, days: Collection[date]) -> DataFrame:
        """Recompute the summary rows for one or more days from the stored encounters and claim lines."""
        return _aggregate_daily_costs(self._encounters.on(days), self._lines.on(days))

    def _apply(self, versions_df: DataFrame) -> None:
        table_changes = {
            table: table.changes(versions_df)
            for table in (self._encounters, self._lines)
        }
        affected_df = union_all(
            df.select(explode(array("day", "previous_day")))
            for df in table_changes.values()
        )
        # The number of distinct days is small enough to collect.
        if days := [day for (day,) in affected_df.dropna().distinct().collect()]:
            for table, changes_df in table_changes.items():
                table.store(changes_df)
            self.summary.replace(
                self.summary.read()
                .filter(~_is_in_days("day", days))
                .unionByName(self.recomputed(days))
            )
        # Update the indexes last so that replaying a failed batch finds the same changes and repeats the same writes.
        for table, changes_df in table_changes.items():
            table.remember(changes_df)


def _aggregate_daily_costs(
    encounters_df: DataFrame, claim_lines_df: DataFrame
) -> DataFrame:
    return (
        price_encounters(encounters_df, claim_lines_df)
        .groupBy("day", col("encounterclass").alias("encounter_class"))
        .agg(
            count("*").alias("encounters"),
            F.sum("total_cost").alias("total_cost"),
            F.sum("payer_coverage").alias("payer_coverage"),
        )
    )


def compute_load_metrics(raw: DataFrame, max_lateness: str | None = None) -> DataFrame:
    """Compute file, entry and unreadable-file counts and upload-to-load delay per five-minute window of load time.

    Accepts batch or streaming input. By default, a stream keeps every file key in state, so duplicates are never
    counted and late rows are never dropped. `max_lateness`, such as `7 days`, sets a watermark that evicts older
    keys and drops older rows.
    """
    files_df = _compute_file_metrics(raw)
    if raw.isStreaming:
        files_df = streams.deduplicate_arrow_batches(files_df)
    if max_lateness is not None:
        files_df = files_df.withWatermark("loaded_at", max_lateness)
    return _aggregate_window_metrics(deduplicate_loads(files_df))


def _compute_file_metrics(raw: DataFrame) -> DataFrame:
    return project(
        with_column_once(raw, "outline", summarize_bundle("bundle_data")),
        file_key="file_key",
        loaded_at="loaded_at",
        unreadable=~col("outline.valid"),
        entries=coalesce("outline.entry_count", lit(0)),
        size_bytes=coalesce(octet_length("bundle_data"), lit(0)),
        delay=elapsed_seconds("s3_last_modified", "loaded_at"),
    )


def _aggregate_window_metrics(files_df: DataFrame) -> DataFrame:
    metrics_df = files_df.groupBy(window("loaded_at", METRICS_WINDOW)).agg(
        count("*").alias("files"),
        count_if("unreadable").alias("unreadable_files"),
        F.sum("entries").alias("entries"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("delay").alias("max_delay_seconds"),
        count_if(col("delay") > LATE_AFTER_SECONDS).alias("late_files"),
    )
    return metrics_df.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )


def get_metrics_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table that stores the output of `compute_load_metrics`."""
    return KeyedTable(spark, location, key=["window_start"])


def _upsert_file_metrics(
    files_df: DataFrame, table: KeyedTable, location: str, max_lateness: str | None
) -> None:
    """Upsert `files_df` into the state table at `location` and recompute the affected days. Safe to replay."""
    files_df = files_df.dropna(subset="loaded_at").withColumn(
        "day", utc_date("loaded_at")
    )
    # The number of distinct days is small enough to collect.
    if not (days := [day for (day,) in files_df.select("day").distinct().collect()]):
        return
    merge_key = ["day", "file_key", "loaded_at"]
    state_table = KeyedTable(
        table.spark, location, merge_key, schema=files_df.schema, partition_by=["day"]
    )
    if max_lateness is not None and state_table.exists():
        (max_loaded_micros,) = (
            state_table.read_written().agg(unix_micros(F.max("loaded_at"))).first()
        )
        watermark = timestamp_micros(lit(max_loaded_micros)) - lit(max_lateness).cast(
            "interval"
        )
        files_df = files_df.filter(col("loaded_at") >= watermark)
    state_table.merge(deduplicate_loads(files_df))
    table.merge(
        _aggregate_window_metrics(state_table.read().filter(_is_in_days("day", days)))
    )


def start_load_metrics(
    raw: streams.Stream,
    table: KeyedTable,
    checkpoint: str,
    trigger_interval: str | None = None,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's updated windows into `table` (see `get_metrics_table`).

    A `TableStream` only exposes rows within a micro-batch, so processed files are tracked in a table under
    `checkpoint` instead of Spark's state store. In that case, `max_lateness` drops late rows but never evicts keys.
    """
    if isinstance(raw, streams.TableStream):
        file_metrics = raw.transform(_compute_file_metrics)
        state_path = f"{checkpoint}/files"
        return streams.start(
            file_metrics,
            lambda df: _upsert_file_metrics(df, table, state_path, max_lateness),
            checkpoint,
            trigger_interval,
        )
    return streams.start(
        compute_load_metrics(raw, max_lateness),
        table.merge,
        checkpoint,
        trigger_interval,
        mode="update",
    )
