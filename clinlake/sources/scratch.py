"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clinlake.sources.hadoop import HadoopFolder

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clinlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/clinlake-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders this thread created in the block. Use it around each step of a long job."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_SCOPE.reset, _SCOPE.set(cleanup_stack))
        yield


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in the shared folder. It is deleted when its `scratch_scope` or the application exits."""
    folder = HadoopFolder(spark, new_scratch_path(spark, label))
    cleanup = folder.create_temporary()
    if scope := _SCOPE.get():
        scope.callback(cleanup)
    return folder.uri()


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
) -> DataFrame:
    """Eagerly write `rows` to a scratch Parquet table and return a DataFrame that reads it.

    This truncates the lineage like a checkpoint, but later scans also get column pruning and size statistics.
    """
    spark = rows.sparkSession
    location = f"{scratch_folder(spark, label)}/rows"
    rows.write.partitionBy(*partition_by).parquet(location, compression=compression)
    return spark.read.schema(rows.schema).parquet(location)
