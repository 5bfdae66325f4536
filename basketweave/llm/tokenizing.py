"""Batch encoding of texts to token ids, using a tokenizer file from the ``tokenizers`` library."""

import itertools
import os

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from basketweave.llm.words import Words, enumerate_groups, group_sums, sizes_to_offsets

# Per-task word cache limit, at about 40 bytes per word. The cache is cleared once it exceeds this size.
_REMEMBERED_WORDS = 2_000_000

# Uncached words are encoded in batches of this size, joined by a rare separator. This halves the library's overhead.
_WORDS_PER_CALL = 100
_SEPARATOR = "\x01"

# Sample text used to detect whether a tokenizer is sensitive to whitespace.
_PROBE_TEXT = " One\ttwo  three's,\n\n4 ́ \v\f\r(five) "


class TextEncoder:
    """Encodes whole texts, without special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def highest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def ignores_white_space(self) -> bool:
        """Check whether the probe text produces the same token ids when encoded whole and word by word."""
        return self._ids(_PROBE_TEXT) == [
            token for word in _PROBE_TEXT.split() for token in self._ids(word)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Null text is treated as empty."""
        return self._each(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.binary()).fill_null(b"").tolist()
            ]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded_texts = [np.array(self._ids(text), np.uint32) for text in texts]
        return np.concatenate(encoded_texts), np.array(
            [len(token_ids) for token_ids in encoded_texts]
        )


class WordEncoder(TextEncoder):
    """Caches token ids per distinct word. Matches ``TextEncoder`` for tokenizers that ignore whitespace."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self._separator = self._ids(_SEPARATOR)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._hashes) > _REMEMBERED_WORDS:
            self._forget()
        words = Words.split(texts)
        codes, hashes = pd.factorize(words.hashes(), sort=True)
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        is_cache_miss = np.searchsorted(self._hashes, hashes) == np.searchsorted(
            self._hashes, hashes, side="right"
        )
        if is_cache_miss.any():
            data = words.data.tobytes()
            starts = words.starts[unique_indices[is_cache_miss]]
            ends = words.ends[unique_indices[is_cache_miss]]
            spans = map(slice, starts.tolist(), ends.tolist())
            self._learn(
                hashes[is_cache_miss],
                [data[span].decode(errors="replace") for span in spans],
            )

        cache_indices = self._entries[np.searchsorted(self._hashes, hashes)]
        token_starts = self._offsets[cache_indices][codes]
        sizes = (self._offsets[cache_indices + 1] - self._offsets[cache_indices])[codes]
        word_indices, token_offsets = enumerate_groups(sizes)
        return self._known_ids[token_starts[word_indices] + token_offsets], group_sums(
            sizes, words.bounds
        )

    def _forget(self) -> None:
        self._hashes, self._entries = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._known_ids, self._offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        token_ids, sizes = zip(
            *map(self._together, itertools.batched(words, _WORDS_PER_CALL)), strict=True
        )
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._entries = np.insert(
            self._entries, insert_positions, len(self._hashes) + np.arange(len(hashes))
        )
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._offsets = np.append(
            self._offsets,
            len(self._known_ids) + sizes_to_offsets(np.concatenate(sizes))[1:],
        )
        self._known_ids = np.concatenate([self._known_ids, *token_ids])

    def _together(self, words: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words in one call, falling back to one call per word if the separator is ambiguous."""
        token_ids = np.array(self._ids(f" {_SEPARATOR} ".join([*words, ""])), np.uint32)
        separator_positions = (
            np.flatnonzero(token_ids == self._separator[0])
            if len(self._separator) == 1
            else ()
        )
        if len(separator_positions) != len(words):
            return self._each(list(words))
        return (
            np.delete(token_ids, separator_positions),
            np.diff(separator_positions, prepend=-1) - 1,
        )
