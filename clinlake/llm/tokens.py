"""Batch tokenization using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clinlake.llm.words import WordCache

ID_TYPE = np.dtype("<u4")

_PROBE_TEXT = " Two  words,\tthen\n\n3 more.\r\n\x0b\x0c Süß "
_SEPARATOR = "^"
_WORDS_PER_CALL = 256


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
    """Yield the packed token ids of each word, encoding the words in separator-delimited batches.

    A batch falls back to one call per word if any of its words contains the separator token.
    """
    separator_ids = _encode(tokenizer, _SEPARATOR)
    id_size = ID_TYPE.itemsize
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[batch_start : batch_start + _WORDS_PER_CALL]
        ids = _encode(tokenizer, f" {_SEPARATOR} ".join([*batch, ""]))
        end_offsets = (np.flatnonzero(ids == separator_ids) * id_size).tolist()
        if len(end_offsets) == len(batch):
            packed = ids.tobytes()
            yield from (
                packed[start + id_size : end]
                for start, end in itertools.pairwise([-id_size, *end_offsets])
            )
        else:
            yield from (_encode(tokenizer, word).tobytes() for word in batch)


class BatchTokenizer:
    """Batch encoder that exactly matches `Tokenizer.encode` without special tokens, padding or truncation.

    If the tokenizer treats whitespace purely as a word delimiter, a text's token ids are the concatenation of its
    words' ids. In that case each distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._memo = WordCache(partial(_encode_words, tokenizer))
        per_word_ids = np.concatenate(
            [_encode(tokenizer, word) for word in _PROBE_TEXT.split()]
        )
        self._by_word = len(_encode(tokenizer, _SEPARATOR)) == 1 and np.array_equal(
            _encode(tokenizer, _PROBE_TEXT), per_word_ids
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 encoded text."""
        if not self._by_word:
            return [
                _encode(self._tokenizer, text.decode(errors="replace"))
                for text in texts.to_pylist()
            ]
        encoded, word_indices, word_offsets = self._memo.look_up(texts)
        _, offsets_buffer, data_buffer = (
            pa.array(encoded, pa.large_binary()).take(word_indices).buffers()
        )
        token_offsets = (
            np.frombuffer(offsets_buffer, np.int64, len(word_indices) + 1)[word_offsets]
            // ID_TYPE.itemsize
        )
        ids = np.frombuffer(data_buffer, ID_TYPE, token_offsets[-1])
        return [ids[start:end] for start, end in itertools.pairwise(token_offsets)]
