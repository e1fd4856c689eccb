"""Helpers for joining results back to DataFrames that may have null or duplicate ids and arbitrary column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def text_bytes(column: str) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty. Passing bytes keeps invalid encodings from failing tasks."""
    return coalesce(col(column).cast("binary"), lit(b""))


def row_key(id_column: str, text: str) -> Column:
    """Build a compact, non-null join key for a document. Rows with the same key have the same id and text."""
    return struct(col(id_column).alias("id"), xxhash64(text).alias("text_hash"))


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    return next(
        name
        for suffix in range(len(existing_names) + 1)
        if (name := f"_work{suffix}") not in existing_names
    )


def with_struct_fields(
    df: DataFrame, struct_column: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given fields of `struct_column` as top-level columns."""
    return df.withColumns({name: struct_column[name] for name in field_names})


def join_results(
    df: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `df` to `results`, matching the `key` expression to the `key` column, which must be unique in `results`."""
    join_column = temp_column_name(df)
    keyed = df.withColumn(join_column, struct(key.alias("key"))).drop(
        *results.drop("key").columns
    )
    # Wrapping the key in a struct gives the join its own shuffle, so Spark can split partitions skewed by duplicates.
    return keyed.join(
        results.withColumn(join_column, struct("key")).drop("key"), join_column, how
    ).drop(join_column)
