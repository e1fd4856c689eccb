"""Read corpus tables and train models on them. A corpus is a directory that stores each table as `<name>.parquet`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from clinlake.llm.language import LanguageModel, fit_languages
from clinlake.llm.segmentation import read_vocabulary
from clinlake.llm.toxicity import ToxicityModel, fit_toxicity
from clinlake.operators.joins import lookup_join
from clinlake.session import configure_session
from clinlake.sources.scratch import materialize

# Maximum number of (id, label) rows to broadcast. Larger label tables use a shuffle join.
MAX_BROADCAST_LABELS = 1_000_000


def read_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `pages`, `conversations` or `embeddings`."""
    return configure_session(spark).read.parquet(f"{corpus}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the labelled documents. Documents with conflicting labels are treated as toxic."""
    doc_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = materialize(doc_labels, "labels")
    if doc_labels.count() <= MAX_BROADCAST_LABELS:
        doc_labels = broadcast(doc_labels)
    return fit_toxicity(
        lookup_join(documents.select("doc_id", "text"), doc_labels, "doc_id", "inner")
    )


def train_language_model(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> LanguageModel:
    """Train a language ID model on documents with a non-null `lang`, using a multilingual byte-level vocabulary."""
    return fit_languages(
        documents,
        read_vocabulary(tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)),
    )
