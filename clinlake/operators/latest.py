"""Top-N selection and deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number


def top_n_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `n` rows per key, numbered from 1 in `rank_column`.

    Spark plans this as a partial window group limit: each map task emits at most `n` rows per key, so even a heavily
    skewed key costs no more to shuffle than any other.
    """
    ranked_df = df.withColumn(
        rank_column,
        row_number().over(Window.partitionBy(*key_columns).orderBy(*order_by)),
    )
    return ranked_df.filter(col(rank_column) <= n)


def get_latest_records(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, as ordered by `version_columns`."""
    return top_n_per_key(
        df, key_columns, [desc(column) for column in version_columns], 1, "_rank"
    ).drop("_rank")
