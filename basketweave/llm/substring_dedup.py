"""Substring deduplication across the corpus, using Rabin-Karp hashes of sliding word windows."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.llm.slabs import SlabResponse, Entries, Slabs
from basketweave.llm.words import (
    Words,
    enumerate_groups,
    fingerprint_runs,
    group_sums,
    sizes_to_offsets,
    pack,
)

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same text. All windows are
    evaluated against the original input, so the first occurrence of a passage is kept. Returns one row per input
    row: ``doc_id``, ``n_words``, ``n_removed``, the maximal ``removed`` word intervals (zero-based, end-exclusive)
    and the remaining ``text``. Whitespace outside those intervals is preserved.

    Null text is treated as empty, and texts shorter than a window are unchanged. Null ids sort last.
    Rows with the same id are not deduplicated against each other. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    slabs = Slabs(docs.select(F.col("doc_id").cast("long"), "text"))
    earliest = slabs.tally(
        lambda slab: _extract_windows(slab, Words.split(slab["text"]), window),
        np.minimum,
    )
    return slabs.judge([earliest], partial(_remove_repeats, window), _RESULT_SCHEMA)


def _extract_windows(docs: pa.RecordBatch, words: Words, window: int) -> Entries:
    """Return the distinct windows in a slab, each with the smallest ``doc_id`` that contains it."""
    doc_indices, window_starts = words.windows(window)
    return Entries.of(
        fingerprint_runs(words.hashes(), window_starts, window_starts + window),
        _get_document_ranks(docs)[doc_indices],
        np.minimum,
    )


def _get_document_ranks(docs: pa.RecordBatch) -> np.ndarray:
    return docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def _remove_repeats(window: int, docs: pa.RecordBatch, earliest: SlabResponse) -> tuple:
    words = Words.split(docs["text"])
    windows = _extract_windows(docs, words, window)
    doc_indices, window_starts = words.windows(window)
    seen_in_earlier_doc = (
        earliest.totals(windows)[windows.codes] < _get_document_ranks(docs)[doc_indices]
    )
    seen_in_same_doc = pd.Index(windows.codes * len(docs) + doc_indices).duplicated()
    is_duplicate = seen_in_earlier_doc | seen_in_same_doc

    doc_indices, starts, ends = _merge_windows(
        doc_indices[is_duplicate], window_starts[is_duplicate], window
    )
    doc_offsets = np.searchsorted(doc_indices, np.arange(len(docs) + 1))
    intervals = pa.StructArray.from_arrays(
        [starts - words.bounds[doc_indices], ends - words.bounds[doc_indices]],
        ["start", "end"],
    )
    deduplicated_texts = _remove_byte_ranges(
        words, words.starts[starts], words.ends[ends - 1], doc_offsets
    )
    removed_intervals = pa.ListArray.from_arrays(doc_offsets, intervals)
    return (
        docs["doc_id"],
        words.counts,
        group_sums(ends - starts, doc_offsets),
        removed_intervals,
        deduplicated_texts,
    )


def _merge_windows(
    doc_indices: np.ndarray, window_starts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each document's sorted overlapping or adjacent windows. Return the document indices, starts and ends."""
    is_interval_start = (np.diff(doc_indices, prepend=-1) > 0) | (
        np.diff(window_starts, prepend=0) > window
    )
    return (
        doc_indices[is_interval_start],
        window_starts[is_interval_start],
        window_starts[np.roll(is_interval_start, -1)] + window,
    )


def _remove_byte_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray, doc_offsets: np.ndarray
) -> pa.Array:
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.text_starts[1:] - 1] = False
    range_indices, byte_offsets = enumerate_groups(ends - starts)
    keep_mask[starts[range_indices] + byte_offsets] = False
    sizes = np.diff(words.text_starts) - 1 - group_sums(ends - starts, doc_offsets)
    return pack(words.data[keep_mask], sizes_to_offsets(sizes)).view(pa.string())
