"""Column projection helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def project(rows: DataFrame, /, **columns: Column | str) -> DataFrame:
    """Select and alias columns. Each keyword maps an output name to an expression or a source column name."""
    return rows.select(*columns.values()).toDF(*columns)


def with_column_once(rows: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column like `withColumn`, but evaluate an expensive expression (e.g. document parsing) only once.

    Predicate pushdown inlines the projected expression into the filter, which would parse every document twice.
    Wrapping it in a generator prevents this, as Spark cannot push a filter below the generator that produces its input.
    """
    return rows.withColumn(name, explode(array(column)))
