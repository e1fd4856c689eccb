"""Spark session configuration for processing JSON documents."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # JSON allows duplicate keys in an object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A raw row is a whole document of up to several MB, so the default 4,096-row scan batch can exhaust task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Likewise for Arrow batches sent to Python workers, which use memory in addition to the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20),
    # This also sets the minimum split size, and the default 4 MB of compressed JSON is too much work for one task.
    "spark.sql.files.openCostInBytes": str(2**20),
    # Spark's default INT96 timestamps have no statistics, which prevents row group skipping on load time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
_JSON_SPLIT_BYTES = 16 * 2**20
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Settings are session-wide, so one thread must not restore a setting while another still relies on the override.
_CONF_LOCK = threading.RLock()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL defaults to a session without overriding values the user has set."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def sql_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a SQL setting for jobs that run inside the `with` block."""
    with _CONF_LOCK:
        previous_value = spark.conf.get(key, None)
        spark.conf.set(key, str(value))
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def unsorted_writes(
    spark: SparkSession, partitions_per_task: int
) -> AbstractContextManager[None]:
    """Skip the sort in partitioned writes by letting each task keep one file open per output partition."""
    return sql_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", partitions_per_task + 1
    )


def unshredded_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Write VARIANT values without shredding them into columns."""
    return sql_setting(spark, "spark.sql.variant.inferShreddingSchema", False)


def small_scan_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Scan compressed JSON in smaller splits, unless the user has configured a split size.

    A default 128 MB split holds over 1 GB of text and takes minutes to parse, so stragglers leave most cores idle.
    """
    key = "spark.sql.files.maxPartitionBytes"
    with _CONF_LOCK:
        return sql_setting(spark, key, spark.conf.get(key, None) or _JSON_SPLIT_BYTES)


def build_session(
    app_name: str = "clinlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured SparkSession. Omit `master` when using `spark-submit`, which supplies it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.session.timeZone": "UTC",
            "spark.ui.enabled": "false",
            # Recording the Python call site of every expression triples the time it takes to declare a model.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # A warehouse run generates several hundred classes; cache them to avoid recompiling in every micro-batch.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # The load metrics stream keeps every file key in state, which would not fit in the executor heaps.
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())
