"""Pipeline that turns a document corpus into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus> <output>

Each stage consumes the previous stage's output. Filter stages only drop rows and preserve all input columns,
regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from clinlake.llm import decontamination, language, simhash, toxicity
from clinlake.llm.corpus import train_language_model, read_table, train_toxicity_model
from clinlake.llm.queries import pack_and_list_pieces
from clinlake.llm.training import held_out
from clinlake.session import build_session, configure_session
from clinlake.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels. Keep all if there are no labels."""
    train_labels_df = read_table(spark, sf_dir, "labels").filter(~held_out("doc_id"))
    return toxicity.drop_toxic(docs, train_toxicity_model(docs, train_labels_df))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters (including null or empty text) or no confident match to a trained language."""
    configure_session(spark)
    return language.filter_by_language(
        docs, train_language_model(docs.filter(~held_out("doc_id")))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    configure_session(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per piece with its token ids and position."""
    configure_session(spark)
    return pack_and_list_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, decontaminate and pack a corpus's documents, storing each stage in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
