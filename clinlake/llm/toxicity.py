"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-Proximal.

The optimiser follows McMahan et al., "Ad click prediction: a view from the trenches" (KDD 2013). Per-coordinate
learning rates let the model learn a rare insult from few examples, and L1 regularisation keeps all but a few hundred
of the millions of weights at exactly zero. Examples are hash-partitioned into shards of bounded size, each shard is
trained in one task, and Spark averages the weights. Scoring broadcasts the weights and requires no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, length, pmod

from clinlake.llm.rows import text_bytes
from clinlake.llm.training import sample_examples

SHARD_BYTES = 32 * 2**20

_WORD_PATTERN = re.compile(r"\w+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Words and word pairs hash into separate halves of the feature space; the last index is the intercept.
_FEATURE_HASH_BITS = 21
_PAIR_INDEX_OFFSET = 2**_FEATURE_HASH_BITS
_INTERCEPT_INDEX = 2 * _PAIR_INDEX_OFFSET
_PAIR_DISTANCES = (1, 2, 3)

# Down-weight word pairs: a text has several times as many pairs as words, and each is less informative.
_PAIR_FEATURE_VALUE = 0.25
_NEGLIGIBLE_ERROR = 1e-3


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. `toxic_share` is the toxic class's share of total sample weight, however rare it is."""

    alpha: float = 2.0
    beta: float = 2.0
    l1: float = 20.0
    l2: float = 0.1
    epochs: int = 10
    toxic_share: float = 0.35

    def fit(self, examples: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Train on examples given as distinct feature indices and return each feature's log-odds contribution."""
        num_toxic = int(labels.sum())
        odds = self.toxic_share / (1 - self.toxic_share)
        toxic_weight = (
            odds * (len(labels) - num_toxic) / num_toxic
            if 0 < num_toxic < len(labels)
            else 1.0
        )
        z_acc, n_acc = np.zeros((2, _INTERCEPT_INDEX + 1), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(labels)):
                indices, label = examples[i], labels[i]
                z = z_acc[indices]
                n = n_acc[indices]
                values = _feature_values(indices)
                weights = self._weights(indices, z, n)
                error = float(_sigmoid(weights @ values) - label) * (
                    toxic_weight if label else 1.0
                )
                if abs(error) > _NEGLIGIBLE_ERROR:
                    gradient = error * values
                    n_acc[indices] = updated_n = n + gradient**2
                    z_acc[indices] = (
                        z
                        + gradient
                        - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
                    )
        indices = np.arange(_INTERCEPT_INDEX + 1, dtype=np.int32)
        return self._weights(indices, z_acc, n_acc) * _feature_values(indices)

    def _weights(self, indices: np.ndarray, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -self.l1, self.l1) * (
            indices != _INTERCEPT_INDEX
        )
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero `weights` and their feature indices (`slots`). The fixed feature space caps the model at 50 MB."""

    slots: np.ndarray
    weights: np.ndarray


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _feature_values(indices: np.ndarray) -> np.ndarray:
    return np.where(
        (indices >= _PAIR_INDEX_OFFSET) & (indices < _INTERCEPT_INDEX),
        np.float32(_PAIR_FEATURE_VALUE),
        np.float32(1),
    )


def _hash_features(text: bytes) -> np.ndarray:
    """Return feature indices for unigrams, bigrams, 1- and 2-skip bigrams and the intercept, including duplicates."""
    words = _WORD_PATTERN.findall(text.decode(errors="replace").lower())
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )
    pair_hashes = [
        ((hashes[:-gap] * _HASH_MULTIPLIER + np.uint64(gap)) ^ hashes[gap:])
        * _HASH_MULTIPLIER
        for gap in _PAIR_DISTANCES
    ]
    indices = (
        np.concatenate([hashes, *pair_hashes]) >> np.uint64(64 - _FEATURE_HASH_BITS)
    ).astype(np.int32)
    indices[len(hashes) :] += _PAIR_INDEX_OFFSET
    return np.append(indices, np.int32(_INTERCEPT_INDEX))


def _unique_indices(indices: np.ndarray) -> np.ndarray:
    sorted_indices = np.sort(indices)
    return np.concatenate(
        [
            sorted_indices[:1],
            sorted_indices[1:][sorted_indices[1:] != sorted_indices[:-1]],
        ]
    )


def fit_toxicity(
    labelled: DataFrame,
    label: str = "toxic",
    text: str = "text",
    examples_per_label: int = 20_000,
    optimiser: FtrlConfig | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> ToxicityModel:
    """Train a toxicity model on full texts. A `label` of 0 or false means non-toxic; other values mean toxic.

    Each class is downsampled to at most roughly `examples_per_label` distinct texts. Rows with a null label or text
    are dropped and duplicates count once. With no training examples, the model scores every text as 0.
    """
    optimiser = optimiser or FtrlConfig()
    examples, _ = sample_examples(
        labelled, col(label).cast("boolean"), text, examples_per_label
    )
    total_bytes = examples.agg(F.sum(length("text") + 1)).first()[0]
    if not total_bytes:
        return ToxicityModel(np.array([_INTERCEPT_INDEX]), np.array([-np.inf]))
    num_shards = math.ceil(total_bytes / shard_bytes)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
        weights = optimiser.fit(
            [_unique_indices(_hash_features(value.as_py())) for value in shard["text"]],
            shard["label"].to_numpy(),
        )
        return pa.table(
            {"slot": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    sharded = examples.withColumn(
        "shard", pmod(F.hash("text"), num_shards)
    ).repartitionById(num_shards, "shard")
    shard_weights = sharded.groupBy("shard").applyInArrow(
        fit_shard, "slot bigint, weight float"
    )
    mean_weights = (
        shard_weights.groupBy("slot")
        .agg((F.sum("weight") / num_shards).alias("weight"))
        .toArrow()
        .sort_by("slot")
    )
    return ToxicityModel(
        mean_weights["slot"].to_numpy().astype(np.int32),
        mean_weights["weight"].to_numpy(),
    )


def _score_column(spark: SparkSession, model: ToxicityModel, text: str) -> Column:
    broadcast_model = spark.sparkContext.broadcast((model.slots, model.weights))

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        active_indices, weights = broadcast_model.value
        is_active = np.zeros(_INTERCEPT_INDEX + 1, bool)
        is_active[active_indices] = True
        for texts in batches:
            features = (
                _unique_indices(indices[is_active[indices]])
                for indices in map(_hash_features, texts.to_pylist())
            )
            log_odds = np.fromiter(
                (
                    weights[np.searchsorted(active_indices, indices)].sum()
                    for indices in features
                ),
                np.float64,
            )
            yield pa.array(_sigmoid(log_odds))

    return arrow_udf(score_batches, "double")(text_bytes(text))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add `score` (the probability that the full text is toxic) and `predicted` (1 if score >= `threshold`, else 0).

    Each word or word pair counts once regardless of frequency, so an insult has the same weight in a text of any
    length. Null or empty text gets the intercept-only score. Rows are scored independently, including duplicates.
    """
    scored = documents.withColumn(
        "score", _score_column(documents.sparkSession, model, text)
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, with their columns unchanged."""
    return documents.filter(
        _score_column(documents.sparkSession, model, text) < threshold
    )
