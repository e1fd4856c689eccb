"""Language identification using unigram models over a fixed vocabulary, marginalised over all segmentations.

Each language has its own probability distribution over the tokens of a public tokenizer's vocabulary. A text's
likelihood is summed over all possible segmentations, which avoids bias toward any one language. Tokens never cross
word boundaries, so the sum factorises over words and each task computes it once per distinct word.

The probabilities are fitted by expectation maximisation (EM) over a table of word counts: tasks compute expected
token counts and Spark aggregates them. Prediction broadcasts the model and requires no shuffle.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, length, lit, struct

from clinlake.llm.rows import text_bytes, with_struct_fields
from clinlake.llm.segmentation import Trie, build_trie, expected_counts, log_likelihoods
from clinlake.llm.training import sample_examples
from clinlake.llm.words import WordCache
from clinlake.sources.scratch import materialize

UNDETERMINED = "und"

# Runs of more than 64 letters, which occur in scripts without spaces, are split into multiple words.
_WORD_PATTERN = regex.compile(r"\p{L}[\p{L}\p{M}]{0,63}")

# Fraction of each language's probability mass spread uniformly, so that unseen tokens have nonzero probability.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities by token and language, plus language log priors. Model size is independent of corpus size."""

    languages: list[str]
    trie: Trie
    log_probs: np.ndarray
    log_priors: np.ndarray


def _extract_words(text: str) -> list[bytes]:
    """Extract lowercased runs of letters, each prefixed with a space (the vocabulary's word-start marker)."""
    return [b" " + word.encode() for word in _WORD_PATTERN.findall(text.lower())]


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for language in batch["language"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["language"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, group in itertools.chain.from_iterable(
        map(_group_by_language, batches)
    ):
        chunk_counts = Counter(
            itertools.chain.from_iterable(
                text.split() for text in group["text"].to_pylist()
            )
        )
        word_counts: Counter[bytes] = Counter()
        for chunk, count in chunk_counts.items():
            for word in _extract_words(chunk.decode(errors="replace")):
                word_counts[word] += count
        if word_counts:
            yield pa.record_batch(
                {
                    "language": [language] * len(word_counts),
                    "word": [*word_counts],
                    "count": [*word_counts.values()],
                }
            )


def _reestimate_log_probs(
    word_counts: DataFrame, trie: Trie, log_probs: np.ndarray
) -> np.ndarray:
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(
        (trie, np.ascontiguousarray(log_probs.T))
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_trie, local_log_probs = broadcast_model.value
        for language, group in itertools.chain.from_iterable(
            map(_group_by_language, batches)
        ):
            counts = expected_counts(
                local_trie,
                group["word"].to_pylist(),
                group["count"].to_numpy(),
                local_log_probs[language],
            )
            token_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "piece": token_ids,
                    "language": np.full(len(token_ids), language),
                    "count": counts[token_ids],
                }
            )

    partial_counts = word_counts.mapInArrow(
        run_e_step, "piece bigint, language bigint, count double"
    )
    totals = (
        partial_counts.groupBy("piece", "language")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    broadcast_model.unpersist()
    counts = np.zeros(log_probs.shape)
    counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    return np.log((1 - _SMOOTHING) * probs + _SMOOTHING / len(counts)).astype(
        np.float32
    )


def fit_languages(
    labelled: DataFrame,
    vocabulary: Iterable[bytes],
    label: str = "lang",
    text: str = "text",
    examples_per_language: int = 5_000,
    passes: int = 3,
) -> LanguageModel:
    """Fit token probabilities per `label` value on whole texts, running `passes` EM iterations from a uniform start.

    Each language is downsampled to at most about `examples_per_language` distinct texts. Its prior is its fraction
    of all distinct texts. Rows with a null label or text are dropped, and the rest are deduplicated.
    """
    examples, class_counts = sample_examples(
        labelled, col(label).cast("string"), text, examples_per_language
    )
    trie, tokens = build_trie(vocabulary)
    log_probs = np.full(
        (len(tokens), len(class_counts)), -np.log(len(tokens)), np.float32
    )
    if class_counts:
        language_index = array_position(lit(list(class_counts)), col("label")) - 1
        indexed_examples = examples.select(language_index.alias("language"), "text")
        partial_counts = indexed_examples.mapInArrow(
            _count_words, "language bigint, word binary, count bigint"
        )
        totals = partial_counts.groupBy("language", "word").agg(
            F.sum("count").alias("count")
        )
        # Words with the same language and length share a lattice, so batching them together is fastest.
        word_counts = materialize(
            totals.sortWithinPartitions("language", length("word")), "words"
        )
        for _ in range(passes):
            log_probs = _reestimate_log_probs(word_counts, trie, log_probs)
    return LanguageModel(
        list(class_counts),
        trie,
        log_probs,
        np.log([count / sum(class_counts.values()) for count in class_counts.values()]),
    )


def _score_chunks(trie: Trie, log_probs: np.ndarray, chunks: list[str]) -> list[bytes]:
    """Return packed scores per space-delimited chunk: a log likelihood per `log_probs` column, then total word bytes."""
    chunk_words = list(map(_extract_words, chunks))
    encoded = pa.array(
        list(itertools.chain.from_iterable(chunk_words)), pa.binary()
    ).dictionary_encode()
    words = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_scores = np.column_stack(
        [log_likelihoods(trie, words, log_probs), pc.binary_length(encoded.dictionary)]
    )
    lengths = np.fromiter(map(len, chunk_words), np.int64, len(chunk_words))
    chunk_scores = np.zeros((len(chunks), word_scores.shape[1]))
    starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    chunk_scores[lengths > 0] = np.add.reduceat(
        word_scores[encoded.indices.to_numpy()], starts
    )
    return chunk_scores.view(f"V{chunk_scores.strides[0]}").ravel().tolist()


def _predict_languages(
    model: LanguageModel, cache: WordCache, texts: pa.Array
) -> Iterator[tuple[str, float, float]]:
    packed_scores, chunk_ids, offsets = cache.look_up(texts)
    chunk_scores = np.frombuffer(b"".join(packed_scores)).reshape(
        -1, len(model.languages) + 2
    )
    for start, end in itertools.pairwise(offsets):
        unique_ids, counts = np.unique(chunk_ids[start:end], return_counts=True)
        totals = counts @ chunk_scores[unique_ids]
        uniform_baseline, n_bytes = totals[-2:]
        if not n_bytes:
            yield UNDETERMINED, 0.0, 0.0
            continue
        log_joint = totals[:-2] + model.log_priors
        best = log_joint.argmax()
        yield model.languages[best], round(
            1 / np.exp(log_joint - log_joint[best]).sum(), 9
        ), (totals[best] - uniform_baseline) / n_bytes


def _prediction_column(spark: SparkSession, model: LanguageModel, text: str) -> Column:
    """Return a struct of `lang_pred`, `score` and `gain` (per-byte log-likelihood gain over a uniform token model)."""
    if not model.languages:
        return struct(
            lit(UNDETERMINED).alias("lang_pred"),
            lit(0.0).alias("score"),
            lit(0.0).alias("gain"),
        )
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        log_probs_with_baseline = np.pad(
            local_model.log_probs,
            ((0, 0), (0, 1)),
            constant_values=-np.log(len(local_model.log_probs)),
        )
        cache = WordCache(
            lambda chunks: _score_chunks(
                local_model.trie, log_probs_with_baseline, chunks
            )
        )
        arrow_type = pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "gain": pa.float64()}
        )
        for texts in batches:
            yield pa.array(_predict_languages(local_model, cache, texts), arrow_type)

    return arrow_udf(predict_batches, "lang_pred string, score double, gain double")(
        text_bytes(text)
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole text, and `score`, its posterior probability.

    Ties are broken by language name, ascending. Null texts and texts without letters get `und` with score 0, as do
    all texts if the model has no languages. Each row is scored independently, including duplicates.
    """
    return with_struct_fields(
        documents,
        _prediction_column(documents.sparkSession, model, text),
        ("lang_pred", "score"),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    wanted: Iterable[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
    min_gain: float = -0.25,
) -> DataFrame:
    """Keep rows that `identify_language` assigns to a `wanted` language (default: any) with at least `min_score`.

    The score only compares the model's languages with each other, so it also approaches 1 for gibberish and unseen
    languages. A text's per-byte log-likelihood gain over a uniform token model must therefore reach `min_gain` too.
    The default is slightly below that baseline, to keep short texts with some unseen words.

    A model with no languages cannot classify anything, so by default only texts without letters are dropped.
    """
    if wanted is None and not model.languages:
        return documents.filter(col(text).rlike(r"\p{L}"))
    prediction = _prediction_column(documents.sparkSession, model, text)
    allowed_languages = [
        name
        for name in (model.languages if wanted is None else wanted)
        if name != UNDETERMINED
    ]
    meets_thresholds = (prediction["score"] >= min_score) & (
        prediction["gain"] >= min_gain
    )
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages) & meets_thresholds
    )
