"""Detect licences in text using the Dice coefficient over word bigrams, with DataFrame functions only.

A licence may be a whole file or any part of one, with arbitrary line wrapping, so each text is split into segments at
newlines and sentence boundaries, and spans of consecutive segments are compared with the templates. For sets of a and
b bigrams the coefficient is at most 2 min(a, b) / (a + b), so a passage is joined only to templates of similar size,
and the longest template determines the maximum span length. Longer texts, paragraphs, lines and sentences are compared
whole, since repetition may leave them with few distinct bigrams. Similarity is computed within each row, so only
matches are shuffled.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_prepend,
    array_remove,
    arrays_overlap,
    asc,
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from clinlake.llm.license_templates import built_in_templates
from clinlake.llm.rows import join_results, row_key
from clinlake.operators.columns import with_column_once
from clinlake.operators.joins import union_all
from clinlake.operators.latest import top_n_per_key
from clinlake.sources.literals import typed_literal
from clinlake.sources.scratch import materialize

# Broadcast the templates up to this many bigrams (8 bytes each); use a shuffle join above that.
MAX_BROADCAST_BIGRAMS = 4_000_000

_PUNCTUATION = (
    "".join(sorted(set(string.punctuation) - set(".!?"))) + "\t\r\v\f\xa0©®‘’“”«»–—•"
)

# Remove differences between copies of a licence: spelling, the copyright notice, and a version's trailing ".0".
_NORMALIZATION_RULES = (
    ("licence", "license"),
    ("https", "http"),
    (r"copyright {1,9}(?:c {1,9})?\d{4}[^\n.]{0,80}", ""),
    (r"\.(?:0\b|(?=\S))", " "),
)
_SIZE_BUCKET_RATIO = 1.25
_EPSILON = 1e-9
_BITSET_WORDS = 2**13


def _normalize_text(text: str) -> Column:
    """Lowercase A-Z and normalise the text to words separated by spaces, newlines and sentence-ending full stops."""
    replacement_chars = string.ascii_lowercase + ".." + " " * len(_PUNCTUATION)
    normalized = translate(
        text, string.ascii_uppercase + "!?" + _PUNCTUATION, replacement_chars
    )
    for pattern, replacement in _NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    return normalized


def _with_bigrams(passages: DataFrame) -> DataFrame:
    """Add each `passage`'s ordered word-bigram `hashes`, its distinct `bigrams`, and their count as `size`.

    Passages with no bigrams are dropped.
    """
    num_bigrams = greatest(F.size("words") - 1, lit(0))
    hashes = zip_with(
        F.slice("words", 1, num_bigrams),
        F.slice("words", 2, num_bigrams),
        lambda a, b: xxhash64(a, b),
    )
    space_delimited = replace(
        replace("passage", lit("."), lit(" ")), lit("\n"), lit(" ")
    )
    tokenized = passages.withColumn(
        "words", array_remove(split(space_delimited, " "), "")
    )
    hashed = with_column_once(
        with_column_once(tokenized, "hashes", hashes),
        "bigrams",
        array_distinct("hashes"),
    )
    return (
        hashed.drop("words")
        .withColumn("size", F.size("bigrams"))
        .filter(col("size") > 0)
    )


def _normalize_documents(documents: DataFrame, key: Column, text: str) -> DataFrame:
    return documents.select(key.alias("key"), _normalize_text(text).alias("passage"))


def _extract_long_passages(
    texts: DataFrame, known_bigrams: Column, max_span_bigrams: int
) -> DataFrame:
    """Return whole texts, paragraphs, lines and sentences with over `max_span_bigrams` bigrams, counting duplicates."""
    paragraphs = split("passage", r"\n[ .]*+\n")
    lines = split("passage", "\n")
    sentences = split(replace("passage", lit("\n"), lit(".")), r"\.")
    passages = F.filter(
        concat(array("passage"), paragraphs, lines, sentences),
        lambda p: length(p) > 2 * max_span_bigrams,
    )
    hashed = _with_bigrams(
        texts.select("key", explode(array_distinct(passages)).alias("passage"))
    )
    long_passages = with_column_once(
        hashed.filter(F.size("hashes") > max_span_bigrams), "known", known_bigrams
    )
    return long_passages.select("key", "passage", "size", "known")


def _is_segment_boundary(token: Column) -> Column:
    return token.contains(".") | token.contains("\n")


def _split_overlapping_blocks(texts: DataFrame, stride: int) -> DataFrame:
    """Split texts into blocks with 50% overlap, to bound row size regardless of text length.

    `tokens` holds the words with their trailing delimiters. `ends` holds the last token position of each segment, and
    `starts` the first token position of each segment that begins in the first half of the block. Both are 1-based and
    relative to the block's `offset`.
    """
    tokens = regexp_extract_all(
        concat("passage", lit("\n")), lit(r"[^ .\n]++[ .\n]++"), 0
    )

    def build_block(offset: Column) -> Column:
        starts_segment = (offset == 0) | _is_segment_boundary(get("tokens", offset - 1))
        block_tokens = F.slice("tokens", offset + 1, 2 * stride)
        return struct(
            offset.alias("offset"),
            starts_segment.alias("opens"),
            block_tokens.alias("tokens"),
        )

    offsets = sequence(lit(0), greatest(F.size("tokens") - 1, lit(0)), lit(stride))
    blocks = with_column_once(texts, "tokens", tokens).select(
        "key", inline(transform(offsets, build_block))
    )
    ends = array_remove(
        transform(
            "tokens",
            lambda token, i: when(_is_segment_boundary(token), i + 1).otherwise(0),
        ),
        0,
    )
    inner_starts = transform(
        F.filter("ends", lambda end: end < stride), lambda end: end + 1
    )
    starts = when(col("opens"), array_prepend(inner_starts, 1)).otherwise(inner_starts)
    return with_column_once(blocks, "ends", ends).withColumns(
        {"starts": starts, "passage": array_join("tokens", "")}
    )


def _extract_candidate_spans(
    texts: DataFrame,
    known_bigrams: Column,
    max_span_bigrams: int,
    min_known: float,
    min_ratio: float,
) -> DataFrame:
    """Return spans of consecutive segments with at most `max_span_bigrams` bigrams, counting duplicates.

    `first` and `last` are the span's word positions. Spans are pruned if they cannot match, or if they would match at
    least as well without their first or last segment.
    """
    first, last = col("first"), col("last")

    def slice_bigrams(end: Column) -> Column:
        return F.slice("hashes", first, end - first)

    def segment_has_known_bigram(start: Column) -> Column:
        end = get("ends", array_position("ends", start - 1).cast("int"))
        return arrays_overlap(F.slice("hashes", start, end - start + 1), "known")

    blocks = with_column_once(
        _with_bigrams(_split_overlapping_blocks(texts, max_span_bigrams)),
        "known",
        known_bigrams,
    )
    candidates = blocks.filter(F.size("known") >= min_known)
    candidates = candidates.withColumn(
        "first", explode(F.filter("starts", segment_has_known_bigram))
    )

    # A span's distinct bigrams are a prefix of `ahead`, so some prefix must contain enough known bigrams.
    candidates = with_column_once(
        candidates, "ahead", array_distinct(slice_bigrams(first + max_span_bigrams))
    )
    known_positions = sort_array(
        array_remove(
            transform("known", lambda bigram: array_position("ahead", bigram)), 0
        )
    )
    dense_prefixes = F.filter(
        known_positions,
        lambda position, i: i + 1 >= greatest(position * min_ratio, lit(min_known)),
    )
    candidates = with_column_once(
        candidates, "dense", F.size(dense_prefixes) > 0
    ).filter("dense")

    candidates = with_column_once(
        candidates,
        "lasts",
        F.filter("ends", lambda end: end.between(first + 1, first + max_span_bigrams)),
    )
    known_counts = transform(
        "lasts", lambda end: F.size(array_intersect(slice_bigrams(end), "known"))
    )
    candidate_ends = F.filter(
        "lasts", lambda _, i: get("counts", i) > coalesce(get("counts", i - 1), lit(0))
    )
    spans = with_column_once(candidates, "counts", known_counts).withColumn(
        "last", explode(candidate_ends)
    )
    span = struct(
        rtrim(
            array_join(F.slice("tokens", first, last - first + 1), ""), lit(" .\n")
        ).alias("passage"),
        F.size(array_distinct(slice_bigrams(last))).alias("size"),
        array_intersect(slice_bigrams(last), "known").alias("known"),
        (col("offset") + first).alias("first"),
        (col("offset") + last).alias("last"),
    )
    return with_column_once(spans, "run", span).select("key", "run.*")


def _size_bucket(size: Column) -> Column:
    return floor(log(_SIZE_BUCKET_RATIO, size))


def _prefilter_bigrams(templates: DataFrame) -> Column:
    """Filter `bigrams` to those that may occur in a template, using a fixed-size Bloom filter (no false negatives)."""

    def get_word_index(bigram: Column) -> Column:
        return shiftright(bigram, 6).bitwiseAND(_BITSET_WORDS - 1)

    grouped = templates.select(explode("bigrams").alias("bigram")).groupBy(
        get_word_index(col("bigram"))
    )
    bitmask_expr = "shiftleft(1L, int(bigram & 63)) | shiftleft(1L, int(shiftrightunsigned(bigram, 58)))"
    bitmasks = dict(grouped.agg(bit_or(expr(bitmask_expr))).collect())
    bloom_filter = typed_literal(
        [bitmasks.get(i, 0) for i in range(_BITSET_WORDS)], "array<bigint>"
    )

    def might_contain(bigram: Column) -> Column:
        bit_positions = bigram.bitwiseAND(63), shiftrightunsigned(bigram, 58)
        low, high = (
            bit_get(
                get(bloom_filter, get_word_index(bigram).cast("int")), pos.cast("int")
            )
            == 1
            for pos in bit_positions
        )
        return low & high

    return F.filter("bigrams", might_contain)


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate spans that mostly overlap in words and `shared` bigrams, keeping the highest `shared_bigrams * dice`.

    One licence often contains another: BSD-3-Clause starts with the clauses of BSD-2-Clause. Long passages are always
    kept.
    """

    def overlaps(existing: Column, candidate: Column) -> Column:
        overlap_length = (
            least(existing["last"], candidate["last"])
            - greatest(existing["first"], candidate["first"])
            + 1
        )
        min_length = (
            least(
                existing["last"] - existing["first"],
                candidate["last"] - candidate["first"],
            )
            + 1
        )
        num_common_bigrams = F.size(
            array_intersect(existing["shared"], candidate["shared"])
        )
        return when(
            2 * overlap_length > min_length,
            2 * num_common_bigrams > candidate["shared_bigrams"],
        ).otherwise(False)

    def append_unless_overlapping(acc: Column, match: Column) -> Column:
        return when(
            exists(acc, lambda existing: overlaps(existing, match)), acc
        ).otherwise(array_append(acc, match))

    window = Window.partitionBy("key").orderBy("first", "last")
    starts_new_group = col("first") > F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_group_ids = matches.withColumn("apart", starts_new_group).withColumn(
        "stretch", count_if("apart").over(window)
    )
    match = struct(
        "first", "last", "passage", "license", "dice", "shared_bigrams", "shared"
    ).alias("match")
    ranked = sort_array(
        collect_list(struct(-col("shared_bigrams") * col("dice"), match))
    )["match"]
    grouped = with_group_ids.groupBy("key", "stretch").agg(ranked.alias("ranked"))
    empty_array = array().cast(grouped.schema["ranked"].dataType.simpleString())
    return grouped.select(
        "key", inline(aggregate("ranked", empty_array, append_unless_overlapping))
    ).drop("first", "last", "shared")


def _match_templates(
    texts: DataFrame,
    templates: DataFrame | None,
    threshold: float,
    max_broadcast_bigrams: int,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies above 0 and at most at 1")
    min_ratio = threshold / (2 - threshold) * (1 - _EPSILON)
    if templates is None:
        templates = built_in_templates(texts.sparkSession)
    normalized = templates.filter(col("license").isNotNull()).select(
        "license", _normalize_text("text").alias("passage")
    )
    size_buckets = sequence(
        _size_bucket(col("size") * min_ratio), _size_bucket(col("size") / min_ratio)
    )
    hashed = _with_bigrams(normalized).withColumn("length", F.size("hashes"))
    bucketed = hashed.select(
        "license",
        "bigrams",
        "size",
        "length",
        explode(size_buckets).alias("size_class"),
    )
    template_index = materialize(bucketed, "templates")
    candidate_templates = template_index.drop("length").toDF(
        "license", "template", "template_size", "size_class"
    )
    total_bigrams, min_size, max_length = (
        template_index.agg(F.sum("size"), F.min("size"), F.max("length"))
        .fillna(1)
        .first()
    )
    if total_bigrams <= max_broadcast_bigrams:
        candidate_templates = broadcast(candidate_templates)

    # A passage cannot share more bigrams than its full text, so drop texts with too few known bigrams before splitting.
    known_bigrams = _prefilter_bigrams(template_index)
    min_known = min_size * min_ratio
    max_span_bigrams = math.ceil(max_length / min_ratio)
    candidate_texts = with_column_once(
        _with_bigrams(texts), "known", known_bigrams
    ).filter(F.size("known") >= min_known)
    candidate_texts = materialize(candidate_texts.select("key", "passage"), "texts")
    spans = _extract_candidate_spans(
        candidate_texts, known_bigrams, max_span_bigrams, min_known, min_ratio
    )
    combined_size = col("size") + col("template_size")
    matches = (
        union_all(
            [
                spans,
                _extract_long_passages(
                    candidate_texts, known_bigrams, max_span_bigrams
                ),
            ]
        )
        .filter(F.size("known") >= col("size") * min_ratio)
        .withColumn("size_class", _size_bucket(col("size")))
        .join(candidate_templates, "size_class")
        .filter(
            2 * least(F.size("known"), "template_size") / combined_size >= threshold
        )
        .withColumn("shared", array_intersect("known", "template"))
        .withColumns(
            {
                "shared_bigrams": F.size("shared"),
                "dice": 2 * F.size("shared") / combined_size,
            }
        )
        .select(
            "key",
            "first",
            "last",
            "passage",
            "license",
            "dice",
            "shared_bigrams",
            "shared",
        )
        .filter(col("dice") >= threshold)
    )
    rank_order = [desc("dice"), desc("shared_bigrams"), asc("license")]
    return _resolve_overlapping_matches(
        top_n_per_key(matches, ["key", "first", "passage"], rank_order, 1, "rank")
    ).distinct()


def find_license_passages(
    documents: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = 0.85,
    id_column: str = "doc_id",
    text: str = "text",
    max_broadcast_bigrams: int = MAX_BROADCAST_BIGRAMS,
) -> DataFrame:
    """Return one row per document and distinct normalised `passage` scoring at least `threshold` against a template.

    `license`, `dice` and `shared_bigrams` come from the best-matching template; ties are broken by most shared
    bigrams, then by licence name. Where passages mostly overlap, only the best match is returned. `templates` must
    have `license` and `text` columns; rows with a null or fewer than two words never match.
    """
    matches = _match_templates(
        _normalize_documents(documents, row_key(id_column, text), text),
        templates,
        threshold,
        max_broadcast_bigrams,
    )
    return matches.select(col("key.id").alias(id_column), *matches.columns[1:])


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = 0.85,
    id_column: str = "doc_id",
    text: str = "text",
    max_broadcast_bigrams: int = MAX_BROADCAST_BIGRAMS,
) -> DataFrame:
    """Add each document's sorted `licenses` (see `find_license_passages`) and its primary `license` and `dice` score.

    The primary licence has the most shared bigrams; ties are broken by highest Dice coefficient, then by name.
    Documents with no match, including null and empty texts, get an empty list and two nulls. All rows are preserved,
    including duplicates and rows with a null id, and each is matched on its own text, regardless of length.
    """
    key = row_key(id_column, text)
    matches = _match_templates(
        _normalize_documents(documents, key, text),
        templates,
        threshold,
        max_broadcast_bigrams,
    )
    sort_key = struct(-col("shared_bigrams"), -col("dice"), "license")
    document_licenses = matches.groupBy("key").agg(
        min_by("license", sort_key).alias("license"),
        min_by("dice", sort_key).alias("dice"),
        sort_array(collect_set("license")).alias("licenses"),
    )
    return join_results(documents, key, document_licenses).withColumn(
        "licenses", coalesce("licenses", array())
    )
