"""Spark literals for small driver-side values, such as a run's result or a model's weights."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a literal of the given DDL type, passing it to the JVM in a single call."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict[str, Any]], schema: str
) -> DataFrame:
    """Embed `rows` in the query plan as a literal. Unlike `createDataFrame`, this needs no Python worker to read."""
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )
