"""Joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a possibly skewed `facts_df` to a `lookup_df` that has one row per join key.

    Lookup tables grow with the data, so there is no broadcast hint: Spark broadcasts when the runtime size allows,
    and otherwise splits the skewed partitions of the shuffle join. It can only split partitions shuffled for this
    join alone, not those shared with an upstream or downstream aggregation on the same key. Adding the key's hash
    to the join key forces a dedicated shuffle and provides a cheap sort prefix.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys)
    hashed_facts_df, hashed_lookup_df = (
        df.withColumn("_key_hash", key_hash) for df in (facts_df, lookup_df)
    )
    return hashed_facts_df.join(hashed_lookup_df, ["_key_hash", *join_keys], how).drop(
        "_key_hash"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
