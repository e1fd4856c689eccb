"""Holdout splitting and training data sampling for classifiers."""

from __future__ import annotations

from collections.abc import Hashable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    crc32,
    create_map,
    lit,
    pmod,
    xxhash64,
)

from clinlake.llm.rows import text_bytes
from clinlake.sources.scratch import materialize

MAX_LABELS = 512


def held_out(id_column: str, folds: int = 5) -> Column:
    """Return whether a row is in the holdout fold, i.e. the CRC-32 of its id as a string is 0 modulo `folds`."""
    return coalesce(crc32(col(id_column).cast("string")) % folds == 0, lit(False))


def sample_examples(
    rows: DataFrame, label: Column, text: str, per_label: int
) -> tuple[DataFrame, dict[Hashable, int]]:
    """Return a materialized stratified sample and the approximate number of distinct texts per label.

    The sample holds distinct (`label`, `text`) rows, with `text` as bytes. Labels with more than `per_label` texts
    are downsampled to roughly that many by text hash, so ids, row order and duplicates do not affect the sample.
    Rows with a null label or text are dropped. Raises ValueError for more than `MAX_LABELS` labels, because model
    size grows with the label count.
    """
    labelled = rows.filter(label.isNotNull() & col(text).isNotNull())
    examples = labelled.select(label.alias("label"), text_bytes(text).alias("text"))
    counts_df = (
        examples.groupBy("label")
        .agg(approx_count_distinct("text"))
        .orderBy("label")
        .limit(MAX_LABELS + 1)
    )
    counts = dict(counts_df.collect())
    if len(counts) > MAX_LABELS:
        raise ValueError(f"a classifier takes at most {MAX_LABELS} labels")
    if counts:
        fractions = create_map(
            *(
                lit(arg)
                for value, count in counts.items()
                for arg in (value, per_label / count)
            )
        )
        examples = examples.filter(
            pmod(xxhash64("text"), 2**52) / 2**52 < fractions[col("label")]
        )
    return materialize(examples.distinct(), "examples"), counts
