"""Word tokenization and hashing, vectorized over Arrow batches or as column expressions.

A word is a run of any characters except space, tab, line feed, vertical tab, form feed and carriage return.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text that a task processes at a time. The intermediate arrays are about thirty times as large.
CHUNK_BYTES = 2 * 1024 * 1024

# Fixed overhead added to each row's size, so that large batches of empty texts are also chunked.
ROW_OVERHEAD_BYTES = 64

# Odd bases of the two polynomial hashes.
_ROUTE_BASE = 0x9E3779B97F4A7C15
_CHECK_BASE = 0xD1342543DE82EF95

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize ``text`` into an array of words. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


class Fingerprints(NamedTuple):
    """Two independent 64-bit hashes per word sequence."""

    route: np.ndarray
    check: np.ndarray

    def take(self, indexer: np.ndarray) -> "Fingerprints":
        return Fingerprints(self.route[indexer], self.check[indexer])


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch."""

    data: np.ndarray  # the UTF-8 bytes of all texts, each followed by a line feed
    text_starts: (
        np.ndarray
    )  # start offset of each text in ``data``, plus the final end offset
    starts: np.ndarray  # start offset of each word in ``data``
    ends: np.ndarray
    bounds: np.ndarray  # text i contains the words from bounds[i] up to bounds[i + 1]

    @classmethod
    def split(cls, texts: pa.Array, *, lower: bool = False) -> "Words":
        """Tokenize ``texts``, lowercasing A-Z if ``lower`` is set. Nulls are treated as empty texts."""
        empty = pa.scalar(b"", pa.large_binary())
        line_feed = pa.scalar(b"\n", pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, line_feed
        )
        data, text_starts = unpack(terminated, np.uint8)
        if lower:
            data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)
        is_whitespace = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
        starts, ends = (
            np.flatnonzero(np.diff(is_whitespace, prepend=True)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes in 8-byte blocks."""
        block_counts = (self.ends - self.starts + 7) >> 3
        word_index, block_index = enumerate_groups(block_counts)
        offsets = self.starts[word_index] + 8 * block_index
        remaining = self.ends[word_index] - offsets
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = (
            np.ndarray(len(self.data), "<u8", padded, strides=(1,))[offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return group_sums(
            mix64(blocks + remaining.view(np.uint64) * np.uint64(_ROUTE_BASE)),
            sizes_to_offsets(block_counts),
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``length`` words within a text."""
        text_index, window_index = enumerate_groups(
            np.maximum(self.counts - length + 1, 0)
        )
        return text_index, self.bounds[text_index] + window_index

    def covered(self, window_starts: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the words covered by the windows at ``window_starts``, which must be distinct."""
        deltas = np.zeros(len(self.starts) + 1, np.int32)
        deltas[window_starts] += 1
        deltas[window_starts + length] -= 1
        return np.cumsum(deltas[:-1]) > 0


def rabin_karp(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _ROUTE_BASE
) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of each run ``hashes[start:end]``.

    Uses prefix sums instead of a rolling update, so each run takes constant time regardless of its length.
    """
    powers = np.cumprod(np.full(len(hashes), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    prefix_sums = sizes_to_offsets(hashes * inverse_powers)
    return (prefix_sums[ends] - prefix_sums[starts]) * powers[ends - 1]


def fingerprint_runs(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Fingerprints:
    return Fingerprints(
        *(
            mix64(rabin_karp(hashes, starts, ends, base))
            for base in (_ROUTE_BASE, _CHECK_BASE)
        )
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.cumulative_sum(sizes, include_initial=True)


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_index = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_index,
        np.arange(len(group_index)) - sizes_to_offsets(sizes)[group_index],
    )


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group of consecutive values. Groups may be empty."""
    return np.diff(sizes_to_offsets(values)[offsets])


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each group of consecutive values into one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into values and offsets. Inverse of :func:`pack`."""
    array = packed.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets, data = array.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        if len(array)
        else np.zeros(1, np.int64)
    )
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    """Estimate the size of each row as its text length in bytes plus a fixed overhead."""
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Iterate over consecutive row slices of about ``chunk_bytes`` each. A text is never split across chunks."""
    chunk_index = sizes_to_offsets(estimate_row_bytes(texts))[:-1] // chunk_bytes
    boundaries = [
        *np.flatnonzero(np.diff(chunk_index, prepend=-1)).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])
