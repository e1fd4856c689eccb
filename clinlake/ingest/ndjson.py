"""Export bundles as newline-delimited JSON (NDJSON) for tools that load one entry per line."""

from __future__ import annotations

import logging
import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    spark_partition_id,
    transform,
    xxhash64,
)

from clinlake.functions.documents import (
    items_with_json,
    parse_fields,
    build_struct,
    text,
)
from clinlake.models.resources import deduplicate_loads
from clinlake.operators.columns import project, with_column_once
from clinlake.operators.parallel import BYTES_PER_TASK
from clinlake.session import sql_setting, unsorted_writes
from clinlake.sources.scratch import materialize
from clinlake.sources.tables import Table

log = logging.getLogger(__name__)


def _split_duplicate_candidates(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `raw` into unique rows and possible duplicates. Only the latter need a shuffle to deduplicate.

    The duplicate hashes are materialized so that Spark knows their size and can broadcast them.
    """
    hashed = raw.withColumn("load_hash", xxhash64("file_key", "loaded_at"))
    duplicate_hashes = materialize(
        hashed.groupBy("load_hash").count().filter(col("count") > 1).drop("count"),
        "repeats",
    )
    return hashed.join(duplicate_hashes, "load_hash", "left_anti"), hashed.join(
        duplicate_hashes, "load_hash", "left_semi"
    )


def bundle_lines(raw: DataFrame) -> DataFrame:
    """Return one row per loaded file that has entries, with each entry's JSON line, resource type and ID in `lines`.

    `lines` is null if any entry in the file exceeds the VARIANT size limit (128 MiB).
    """

    def build_line(entry: Column) -> Column:
        resource_type, resource_id = (
            text(entry["value"], f"resource.{field}")
            for field in ("resourceType", "id")
        )
        return build_struct(
            {
                "resource_type": resource_type,
                "resource_id": resource_id,
                "line": entry["json"],
            }
        )

    parsed_entries = parse_fields("bundle_data", "entry: array<variant>")["body"][
        "entry"
    ]
    entries = items_with_json("bundle_data", "entry", parsed_entries)
    raw_entries = parse_fields("bundle_data", "entry: array<string>")["body"]["entry"]
    has_entries = coalesce(array_size("lines"), array_size(raw_entries)) > 0

    def convert_to_lines(df: DataFrame) -> DataFrame:
        converted = with_column_once(
            df, "lines", transform(entries, build_line)
        ).filter(has_entries)
        return converted.select("file_key", "loaded_at", "lines")

    unique_rows, duplicate_candidates = map(
        convert_to_lines, _split_duplicate_candidates(raw)
    )
    return unique_rows.unionByName(deduplicate_loads(duplicate_candidates))


def _quarantine_oversized_bundles(converted: DataFrame, table: Table) -> None:
    oversized = converted.filter(isnull("line_count"))
    quarantined = table.replace(
        project(
            oversized,
            file_key="file_key",
            loaded_at="loaded_at",
            reason=lit("too_large"),
        )
    )
    if count := quarantined.count():
        log.warning(
            "%d bundles have an entry too large to export; they are listed in %s",
            count,
            table.location,
        )


def _write_shards(bundles: DataFrame, target: str, bytes_per_shard: int) -> None:
    """Write the materialized `bundles` as NDJSON shards, then write their index.

    Each scan task writes its own shards, so the text is never shuffled or sorted. All three scans must produce the
    same input partitions, even if executors are added or removed.
    """
    spark = bundles.sparkSession
    folder = f"lines/{uuid.uuid4().hex}"
    with sql_setting(
        spark, "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
    ):
        with_ids = bundles.withColumns(
            {"split": spark_partition_id(), "place": monotonically_increasing_id()}
        )
        max_split_bytes = (
            with_ids.groupBy("split")
            .agg(F.sum("size").alias("size"))
            .agg(F.max("size"))
            .first()[0]
        )
        shards_per_split = math.ceil((max_split_bytes or 1) / bytes_per_shard)
        shard_offset = pmod(xxhash64("file_key", "loaded_at"), lit(shards_per_split))
        sharded = with_ids.withColumn(
            "shard", col("split").cast("bigint") * shards_per_split + shard_offset
        )

        texts = sharded.select(concat_ws("\n", "lines.line").alias("text"), "shard")
        with unsorted_writes(spark, shards_per_split):
            texts.write.partitionBy("shard").text(f"{target}/{folder}")
        last_line = F.sum("line_count").over(
            Window.partitionBy("shard").orderBy("place")
        )
        index = project(
            sharded,
            file_key="file_key",
            loaded_at="loaded_at",
            folder=concat(lit(f"{folder}/shard="), "shard"),
            first_line=last_line - col("line_count") + 1,
            line_count="line_count",
        )
        Table(spark, f"{target}/index").replace(index)


def export_lines(
    raw: DataFrame, target: str, bytes_per_shard: int = BYTES_PER_TASK
) -> DataFrame:
    """Write all entries as NDJSON under `<target>/lines` and return one row per line.

    Each export creates a new subfolder with one file per `shard=<n>`. Bundles are never split across shards, and
    entry order is preserved. The final step replaces the `<target>/index` table, which records each bundle's
    `folder`, `first_line` and `line_count`, so every line is traceable to its source and an interrupted export is
    safe to rerun. Bundles with an entry over 128 MiB are skipped and listed in the `<target>/set_aside` table.
    """
    size_bytes = aggregate(
        "lines.line",
        lit(0).cast("bigint"),
        lambda acc, line: acc + octet_length(line) + 1,
    )
    with_sizes = bundle_lines(raw).withColumns(
        {"size": size_bytes, "line_count": array_size("lines")}
    )
    converted = materialize(with_sizes, "lines", compression="zstd")
    _quarantine_oversized_bundles(
        converted, Table(raw.sparkSession, f"{target}/set_aside")
    )
    bundles = converted.dropna(subset="line_count")
    _write_shards(bundles, target, bytes_per_shard)

    exploded = bundles.select(
        "file_key", "loaded_at", posexplode("lines").alias("position", "entry")
    )
    return exploded.select(
        "file_key",
        "loaded_at",
        (col("position") + 1).cast("bigint").alias("line_no"),
        "entry.*",
    )
