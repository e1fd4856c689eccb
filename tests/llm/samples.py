"""Helpers for building small test corpora. All texts, addresses and chat turns are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_df

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "words",
    "_work0",
    "_key_hash",
    "label",
    "first",
    "size",
    "order",
    "id",
    "part",
    "odd.name",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko mi tu re sa lo ne"
) -> str:
    """Generate `num_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string, lang string", rows)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
