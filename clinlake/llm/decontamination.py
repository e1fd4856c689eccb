"""Detect benchmark contamination in training text by winnowing, using only DataFrame functions.

Winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003) hashes every word k-gram and keeps the minimum hash in each
span of t words, where t is the guarantee threshold. The selection depends only on the span, so whenever a document
shares t consecutive words with the benchmark, both select the same fingerprint at the same offset in that span.
Document and benchmark fingerprints are joined, and each candidate match is expanded to the full windows for that
fingerprint and compared word for word. There are no false negatives, and no false positives from hash collisions.

Both joins match at most one benchmark row per join key, so even a passage found in a third of all documents or
items causes no fan-out. If the benchmark index is small enough to broadcast, only verified matches are shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from clinlake.functions.documents import let
from clinlake.llm.rows import join_results, row_key
from clinlake.operators.columns import project, with_column_once
from clinlake.operators.joins import union_all
from clinlake.sources.scratch import materialize

# Approximate size limit for broadcasting the index. Larger indexes use a shuffle join.
MAX_BROADCAST_BYTES = 128 * 2**20

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_BYTES_PER_WINDOW = 128

# Long documents are winnowed in overlapping chunks. A k-gram's position in its chunk is packed into the low bits of
# its hash, so the minimum value selects the leftmost smallest hash and also encodes its position.
_CHUNK_WORDS = 2**9
_POSITION_MASK = 2 * _CHUNK_WORDS - 1


def _split_words(text: str) -> Column:
    normalized = translate(
        text,
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _position_range(count: Column, step: int = 1) -> Column:
    """Return an array column equivalent to `range(0, count, step)`."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(array())


def _ngram_hashes(gram: int) -> Column:
    """Hash each k-gram in the `words` column, storing its position in the low bits."""

    def hash_with_position(pos: Column) -> Column:
        return (
            xxhash64(*(get("words", pos + offset) for offset in range(gram)))
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(pos)
        )

    return transform(_position_range(F.size("words") - gram + 1), hash_with_position)


def _fingerprint(threshold: Column | int) -> Column:
    """Build a fingerprint from the minimum hash (`least`), replacing its position bits with the guarantee threshold."""
    return (
        col("least")
        .bitwiseAND(~_POSITION_MASK)
        .bitwiseOR(threshold)
        .alias("fingerprint")
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct window as a `phrase`, with its `length` in words and the `items` that contain it."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item"), _split_words("text").alias("words")
    )
    length = least(F.size("words"), lit(window))
    starts = _position_range(when(length > 0, F.size("words") - length + 1))
    phrases = transform(
        starts, lambda start: array_join(F.slice("words", start + 1, length), " ")
    )
    windows = items.select(
        "item", length.alias("length"), explode(phrases).alias("phrase")
    )
    return windows.groupBy("phrase", "length").agg(
        sort_array(collect_set("item")).alias("items")
    )


def _index(windows: DataFrame, threshold: int, gram: int) -> DataFrame:
    """Index window `extents` (offset and length) by the `fingerprint` of each window's first `threshold` words."""
    prefixes = windows.select(
        "length", F.slice(split("phrase", " "), 1, threshold).alias("words")
    )
    with_min_hash = with_column_once(prefixes, "least", array_min(_ngram_hashes(gram)))
    extent = struct(
        col("least").bitwiseAND(_POSITION_MASK).cast("int").alias("before"), "length"
    )
    extents = with_min_hash.select(_fingerprint(threshold), extent.alias("extent"))
    return extents.groupBy("fingerprint").agg(collect_set("extent").alias("extents"))


def _chunk_documents(
    documents: DataFrame, key: Column, text: str, window: int
) -> DataFrame:
    def build_chunk(start: Column) -> Column:
        return struct(
            start.alias("first"),
            F.slice("all", start + 1, _CHUNK_WORDS + window - 1).alias("words"),
        )

    tokenized = documents.select(key.alias("key"), _split_words(text).alias("all"))
    return tokenized.select(
        "key",
        inline(transform(_position_range(F.size("all"), _CHUNK_WORDS), build_chunk)),
    )


def _rolling_min_hashes(threshold: int, gram: int) -> Column:
    """Return the distinct minimum k-gram hashes over all spans of `threshold` words in the `words` column."""
    width = threshold - gram + 1

    def rolling_min(hashes: Column) -> Column:
        starts = _position_range(F.size(hashes) - width + 1)
        return transform(
            starts,
            lambda start: least(
                *(get(hashes, start + offset) for offset in range(width))
            ),
        )

    return (
        array_distinct(let(_ngram_hashes(gram), rolling_min))
        if width > 1
        else _ngram_hashes(gram)
    )


def _winnow(chunks: DataFrame, gram_sizes: Mapping[int, int], window: int) -> DataFrame:
    """Return the fingerprints for each threshold, with their document position (`place`) and surrounding `context`."""
    threshold = col("stretch")
    min_hashes = coalesce(
        *(
            when(threshold == size, _rolling_min_hashes(size, gram))
            for size, gram in gram_sizes.items()
        )
    )
    winnowed = with_column_once(
        chunks.withColumn("stretch", explode(lit(list(gram_sizes)))),
        "minima",
        min_hashes,
    )
    # Whole-stage codegen fuses the remaining steps, so the context is only sliced for fingerprints with a join match.
    exploded = winnowed.withColumn("least", explode("minima"))
    pos = col("least").bitwiseAND(_POSITION_MASK).cast("int")
    words_before = least(pos, threshold - 1)
    context = F.slice("words", pos - words_before + 1, words_before + window)
    return project(
        exploded,
        key="key",
        fingerprint=_fingerprint(threshold),
        place=col("first") + pos,
        lead=words_before,
        context=context,
    )


def _find_window_matches(
    chunks: DataFrame,
    benchmark: DataFrame,
    window: int,
    gram: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Return the `key`, `start`, `length` and `items` of every occurrence of a benchmark window."""
    if gram < 1 or not 1 <= window <= _CHUNK_WORDS:
        raise ValueError(
            f"a k-gram has at least one word, and a window from 1 to {_CHUNK_WORDS}"
        )
    windows = materialize(
        _build_benchmark_windows(benchmark, window), "benchmark-windows"
    )
    row_bytes = (
        octet_length("phrase") + 3 * octet_length(to_json("items")) + _BYTES_PER_WINDOW
    )
    estimated_bytes, min_length = windows.agg(F.sum(row_bytes), F.min("length")).first()

    # Items shorter than a window need a lower guarantee threshold, so they use a second, denser set of fingerprints.
    gram_sizes = {
        threshold: min(gram, threshold) for threshold in (window, min_length or window)
    }
    row_threshold = when(col("length") == window, window).otherwise(min_length)
    index = union_all(
        _index(windows.filter(row_threshold == threshold), threshold, k)
        for threshold, k in gram_sizes.items()
    )
    if (estimated_bytes or 0) <= max_broadcast_bytes:
        index, windows = broadcast(index), broadcast(windows)

    candidates = _winnow(chunks, gram_sizes, window).join(index, "fingerprint")
    expanded = candidates.select("*", inline("extents")).filter(
        col("before") <= col("lead")
    )
    phrase = array_join(
        F.slice("context", greatest(col("lead") - col("before") + 1, lit(1)), "length"),
        " ",
    )
    spans = expanded.select(
        "key", (col("place") - col("before")).alias("start"), phrase.alias("phrase")
    )
    return spans.join(windows, "phrase").drop("phrase")


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct word positions into maximal contiguous spans."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with `benchmark`, a DataFrame of `item_id` and `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is `window`
    consecutive words of an item, or the whole item if it is shorter. `gram` only affects performance.

    Adds `n_words` (total word count), `n_hit` (words covered by a matching window), `spans` (their zero-based word
    offsets, end exclusive), `item_ids` (matching items, sorted as strings) and `contaminated` (any word matched).

    Null and empty texts have no words. Items with the same id are reported once; items with a null id can match but
    are not listed. All document rows are kept, including duplicates and null ids, and each is evaluated on its own text.
    """
    key = row_key(id_column, text)
    matches = _find_window_matches(
        _chunk_documents(documents, key, text, window),
        benchmark,
        window,
        gram,
        max_broadcast_bytes,
    )

    def collect_union(arrays: Column | str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    positions = sequence("start", col("start") + col("length") - 1)
    overlap = matches.groupBy("key").agg(
        collect_union(positions).alias("places"),
        collect_union("items").alias("item_ids"),
    )
    overlap = overlap.select(
        "key",
        F.size("places").alias("n_hit"),
        _positions_to_spans(col("places")).alias("spans"),
        "item_ids",
    )
    n_words = coalesce(array_size(_split_words(text)), lit(0)).cast("bigint")
    return join_results(
        documents.withColumn("n_words", n_words), key, overlap
    ).withColumns(
        {
            "n_hit": coalesce("n_hit", lit(0)).cast("bigint"),
            "spans": coalesce("spans", array()),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": col("n_hit").isNotNull(),
        }
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    id_column: str = "doc_id",
    text: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, leaving all columns unchanged."""
    key = row_key(id_column, text)
    matches = _find_window_matches(
        _chunk_documents(documents, key, text, window),
        benchmark,
        window,
        gram,
        max_broadcast_bytes,
    )
    return join_results(
        documents,
        key,
        materialize(matches.select("key").distinct(), "contaminated"),
        "left_anti",
    )
