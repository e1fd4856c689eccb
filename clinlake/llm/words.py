"""Per-task cache that computes a result once per distinct word rather than once per occurrence."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Memory overhead of a dict entry with a bytes key and value, excluding their contents.
_ENTRY_BYTES = 130


class WordCache:
    """Cache of `compute` results for ASCII-whitespace-delimited words, cleared once it exceeds `capacity` bytes."""

    def __init__(
        self,
        compute: Callable[[list[str]], Iterable[bytes]],
        capacity: int = 160 * 2**20,
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}
        self._size = 0

    def look_up(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Return one result per distinct word, each occurrence's index into those results, and per-text word offsets."""
        words = pc.ascii_split_whitespace(
            texts.cast(pa.large_binary()).view(pa.large_string())
        )
        dict_encoded = words.flatten().view(pa.large_binary()).dictionary_encode()
        vocabulary = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._size > self._capacity:
            self._known, self._size = {}, 0
        if cache_misses := [word for word in vocabulary if word not in self._known]:
            results = list(
                self._compute([word.decode(errors="replace") for word in cache_misses])
            )
            self._known.update(zip(cache_misses, results, strict=True))
            self._size += (
                _ENTRY_BYTES * len(cache_misses)
                + sum(map(len, cache_misses))
                + sum(map(len, results))
            )
        return (
            list(map(self._known.__getitem__, vocabulary)),
            dict_encoded.indices.to_numpy(),
            words.offsets.to_numpy(),
        )
