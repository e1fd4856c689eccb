"""Queries that run each operator over a full corpus table, given a Spark session and the corpus directory."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from clinlake.llm import (
    decontamination,
    language,
    licenses,
    neighbours,
    packing,
    simhash,
    toxicity,
    urls,
    warc,
)
from clinlake.llm.corpus import (
    train_language_model,
    read_table,
    tokenizer_path,
    train_toxicity_model,
)
from clinlake.llm.training import held_out
from clinlake.sources.scratch import scratch_folder

URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Pages have no capture timestamp, so use a fixed one to keep the archives reproducible.
CAPTURED_AT = datetime(2027, 1, 1, tzinfo=timezone.utc)


def url_verdicts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule from `URL_RULES`. Unmatched pages are allowed."""
    classified = urls.classify_urls(read_table(spark, corpus, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def license_scan(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the licences detected in each document, and the primary licence's Dice similarity to its template."""
    scanned = licenses.scan_licenses(read_table(spark, corpus, "documents"))
    return scanned.select("doc_id", "license", "dice", "licenses")


def simhash_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and the smallest id in its near-duplicate group.

    Groups are the connected components formed by linking documents within a Hamming distance of 3.
    """
    return simhash.group_near_duplicates(
        read_table(spark, corpus, "documents"), shingle_words=3, max_distance=3
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity, using a model trained without the labels of the 20% `held_out` split."""
    documents = read_table(spark, corpus, "documents")
    model = train_toxicity_model(
        documents, read_table(spark, corpus, "labels").filter(~held_out("doc_id"))
    )
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", "predicted"
    )


def language_id(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, using a model trained without the 20% `held_out` split."""
    documents = read_table(spark, corpus, "documents")
    model = train_language_model(documents.filter(~held_out("doc_id")), tokenizer_dir)
    predictions = language.identify_language(documents, model)
    return predictions.select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score"
    )


def warc_round_trip(
    spark: SparkSession, corpus: str, output: str | None = None
) -> DataFrame:
    """Write all pages as WARC to `output` (a scratch directory by default), then read the records back."""
    output = output or scratch_folder(spark, "warc")
    warc.write_warc(
        read_table(spark, corpus, "pages"), output, CAPTURED_AT, min_revisit_bytes=0
    )
    return warc.read_warc(spark, output).select(
        col("headers")["page-id"].cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("headers")["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    documents, benchmark = (
        read_table(spark, corpus, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def pack_and_list_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position, `token_ids` and their CRC-32."""
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    sequences = packing.pack_documents(
        documents,
        tokenizer_file,
        END_OF_DOCUMENT_ID,
        packing.PackingConfig(capacity=4096),
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    columns = (
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )
    return packing.explode_pieces(sequences).select(*columns)


def packed_pieces(
    spark: SparkSession, corpus: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document piece after packing the corpus into 4,096-token sequences."""
    return pack_and_list_pieces(
        read_table(spark, corpus, "documents"), tokenizer_dir
    ).drop("token_ids")


def nearest_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, corpus, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter(col("vec_id") % 20 == 0),
        count=20,
    )
