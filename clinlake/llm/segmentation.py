"""Vectorised forward-backward algorithm over the subword segmentations of a batch of words.

Under a unigram model, the probability of a segmentation is the product of its piece probabilities (Kudo, "Subword
regularization", ACL 2018). The forward pass sums these over all segmentations; combined with the backward pass, it
gives each piece's expected count.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np

_CELLS_PER_BLOCK = 2**19

# (transitions, piece id per node). Transitions are sorted and encoded as node * 256 + byte; the one at index i leads
# to node i + 1. The piece id is -1 for non-terminal nodes.
Trie = tuple[np.ndarray, np.ndarray]


def read_vocabulary(path: str) -> list[bytes]:
    """Read the vocabulary from a rank file, where each line holds a base64-encoded piece and its rank."""
    return [
        base64.b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line
    ]


def build_trie(pieces: Iterable[bytes]) -> tuple[Trie, list[bytes]]:
    """Return the trie and its pieces ordered by id. All single bytes are added, so any word can be segmented."""
    vocabulary = sorted(
        {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
    )
    prefixes = {
        piece[:length] for piece in vocabulary for length in range(len(piece) + 1)
    }
    nodes = {
        prefix: node
        for node, prefix in enumerate(
            sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        )
    }
    transitions = np.array(
        [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
    )
    node_piece_ids = np.full(len(nodes), -1)
    node_piece_ids[[nodes[piece] for piece in vocabulary]] = np.arange(len(vocabulary))
    return (transitions, node_piece_ids), vocabulary


class _Lattice:
    """Segmentation lattice for equal-length words. `arcs` are (start, end, word indices, piece ids), sorted by start."""

    def __init__(self, trie: Trie, word_bytes: np.ndarray):
        transitions, node_piece_ids = trie
        self._count, self._length = word_bytes.shape
        self.arcs = []
        for start in range(self._length):
            word_indices = np.arange(self._count)
            nodes = np.zeros(self._count, np.int64)
            for end in range(start + 1, self._length + 1):
                lookup_keys = nodes * 256 + word_bytes[word_indices, end - 1]
                positions = np.minimum(
                    np.searchsorted(transitions, lookup_keys), len(transitions) - 1
                )
                has_transition = transitions[positions] == lookup_keys
                word_indices = word_indices[has_transition]
                nodes = positions[has_transition] + 1
                if not len(word_indices):
                    break
                is_terminal = node_piece_ids[nodes] >= 0
                self.arcs.append(
                    (
                        start,
                        end,
                        word_indices[is_terminal],
                        node_piece_ids[nodes[is_terminal]],
                    )
                )

    def sums(self, log_probs: np.ndarray, backward: bool = False) -> np.ndarray:
        """Return prefix log probabilities (suffix if `backward`), indexed by position, word and model."""
        log_sums = np.full((self._length + 1, self._count, log_probs.shape[1]), -np.inf)
        log_sums[-1 if backward else 0] = 0
        for start, end, word_indices, piece_ids in (
            reversed(self.arcs) if backward else self.arcs
        ):
            source, target = (
                (log_sums[end], log_sums[start])
                if backward
                else (log_sums[start], log_sums[end])
            )
            path_log_probs = source.take(word_indices, axis=0) + log_probs.take(
                piece_ids, axis=0
            )
            target[word_indices] = np.logaddexp(
                target.take(word_indices, axis=0), path_log_probs
            )
        return log_sums


def _build_lattices(
    trie: Trie, words: Sequence[bytes], num_models: int
) -> Iterator[tuple[np.ndarray, _Lattice]]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    word_bytes = np.frombuffer(b"".join(words), np.uint8)
    for length in np.unique(lengths):
        word_indices = np.flatnonzero(lengths == length)
        for block in np.array_split(
            word_indices,
            math.ceil(len(word_indices) * (length + 1) * num_models / _CELLS_PER_BLOCK),
        ):
            yield block, _Lattice(
                trie, word_bytes[starts[block, None] + np.arange(length)]
            )


def log_likelihoods(
    trie: Trie, words: Sequence[bytes], log_probs: np.ndarray
) -> np.ndarray:
    """Return log-likelihoods marginalised over all segmentations, indexed by word and model.

    `log_probs` is indexed by piece and model.
    """
    totals = np.empty((len(words), log_probs.shape[1]))
    for block, lattice in _build_lattices(trie, words, log_probs.shape[1]):
        totals[block] = lattice.sums(log_probs)[-1]
    return totals


def expected_counts(
    trie: Trie, words: Sequence[bytes], frequencies: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count, weighted by word frequency, given one model's per-piece log probabilities."""
    counts = np.zeros(len(log_probs))
    for block, lattice in _build_lattices(trie, words, 1):
        log_alpha, log_beta = (
            lattice.sums(log_probs[:, None], backward)[..., 0]
            for backward in (False, True)
        )
        for start, end, word_indices, piece_ids in lattice.arcs:
            posteriors = np.exp(
                log_alpha[start, word_indices]
                + log_probs[piece_ids]
                + log_beta[end, word_indices]
                - log_alpha[-1, word_indices]
            )
            np.add.at(counts, piece_ids, posteriors * frequencies[block[word_indices]])
    return counts
