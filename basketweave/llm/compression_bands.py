"""Document quality filters based on simple counts and compression ratio bands.

The compression ratio of prose falls in a band that depends mostly on its length. Repetitive text falls below the
band, and encoded or random data above it. Ratios are computed for whole documents and for fixed-size chunks,
because the two kinds of low-quality content can cancel out over a whole document.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.llm.words import Words, group_sums, iter_chunks, rabin_karp, mix64


class CompressionBand(NamedTuple):
    """The allowed range of compressed-to-uncompressed size ratios for a text of ``n_bytes`` UTF-8 bytes."""

    n_bytes: int
    lowest: float
    highest: float


# Thresholds for Latin-script prose at Zstandard level 3. For other scripts or source code, use ``fit_bands``.
PROSE_BANDS = (
    CompressionBand(64, 0.60, 1.30),
    CompressionBand(256, 0.52, 0.86),
    CompressionBand(512, 0.49, 0.77),
    CompressionBand(1024, 0.465, 0.72),
    CompressionBand(2048, 0.44, 0.68),
    CompressionBand(4096, 0.42, 0.65),
    CompressionBand(16384, 0.39, 0.62),
    CompressionBand(65536, 0.365, 0.60),
    CompressionBand(1048576, 0.30, 0.58),
)

_COMPRESSION_LEVEL = 3
_REPEAT_WINDOW = 3
_SYMBOLS = b"#*$%&|<>"

# Removing whitespace and UTF-8 continuation bytes leaves one byte for each code point in a word.
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_PROFILE_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, n_bytes long, ratio double, n_chunks long, n_odd_chunks long, reason string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Ratio limits are interpolated between ``bands`` by log length and clamped to the nearest band outside their
    range. A chunk is an outlier ("odd") if its ratio is outside the band for ``chunk_bytes``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[CompressionBand, ...] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_odd_chunk_percent: int = 34

    def limits(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum allowed compression ratios for the given text lengths."""
        lengths, min_ratios, max_ratios = zip(*sorted(self.bands), strict=True)
        log_bytes = np.log(np.maximum(n_bytes, 1))
        knots = np.log(lengths)
        return np.interp(log_bytes, knots, min_ratios), np.interp(
            log_bytes, knots, max_ratios
        )


def profile_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and evaluate the rules for each row, without a shuffle. Returns ``doc_id`` and:

    - ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``, the count of ``#*$%&|<>``
    - ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``, the number of words covered by repeated trigrams
    - ``base_failed``, whether the word count or word repetition check failed
    - ``n_bytes`` and compression ``ratio`` of the whole text; ``n_chunks`` and ``n_odd_chunks`` (outliers)
    - ``kept``, or the first rejection ``reason``: short, repeated words, repetitive, incompressible or odd chunks

    Null text is treated as empty: all counts are 0 and the ratio is 1. Each row is evaluated on its text alone,
    so duplicate rows and null ids pass through. Other columns are ignored.
    """
    return docs.select("doc_id", _build_profile_column(rules).alias("profile")).select(
        "doc_id", "profile.*"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass the quality rules, preserving all columns."""
    return docs.where(_build_profile_column(rules)["kept"])


def fit_bands(
    reference_docs: DataFrame, tail: float = 0.01, margin: float = 0.05
) -> tuple[CompressionBand, ...]:
    """Fit bands to the ``tail`` and ``1 - tail`` ratio quantiles of ``reference_docs``, widened by ``margin``.

    Documents are bucketed by byte length, rounded to a power of two. Returns one band per non-empty bucket, or
    no bands if all texts are empty.
    """
    profiles = profile_documents(reference_docs).where(F.col("n_bytes") > 0)
    quantiles = F.percentile_approx("ratio", [tail, 1 - tail])
    buckets = (
        profiles.groupBy(F.round(F.log2("n_bytes")).cast("int"))
        .agg(quantiles)
        .collect()
    )
    return tuple(
        sorted(
            CompressionBand(2**power, low * (1 - margin), high * (1 + margin))
            for power, (low, high) in buckets
        )
    )


def _build_profile_column(rules: QualityRules) -> Column:
    def profile(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_evaluate_quality(texts[rows], rules) for rows in iter_chunks(texts)]
        )

    return F.arrow_udf(profile, _PROFILE_SCHEMA)("text")


def _evaluate_quality(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    words = Words.split(texts)
    n_repeat_words = _count_repeated_words(words)
    encoded_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    compressor = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, write_content_size=False
    )

    def compute_ratio(text: bytes) -> float:
        return len(compressor.compress(text)) / len(text) if text else 1.0

    n_bytes = np.array([len(text) for text in encoded_texts])
    ratios = np.array([compute_ratio(text) for text in encoded_texts])
    min_chunk_ratio, max_chunk_ratio = map(float, rules.limits(rules.chunk_bytes))
    outlier_flags = [
        [
            not min_chunk_ratio <= compute_ratio(chunk) <= max_chunk_ratio
            for chunk in _chunks(text, rules.chunk_bytes)
        ]
        for text in encoded_texts
    ]
    n_chunks = np.array([len(flags) for flags in outlier_flags])
    n_outliers = np.array([sum(flags) for flags in outlier_flags])

    min_ratios, max_ratios = rules.limits(n_bytes)
    violations = {
        "short": words.counts < rules.min_words,
        "repeated words": 100 * n_repeat_words
        > rules.max_repeat_percent * words.counts,
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "odd chunks": 100 * n_outliers > rules.max_odd_chunk_percent * n_chunks,
    }
    reason = np.select(list(violations.values()), list(violations), "")
    columns = {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in encoded_texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in encoded_texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded_texts],
        "n_repeat_words": n_repeat_words,
        "base_failed": violations["short"] | violations["repeated words"],
        "kept": reason == "",
        "n_bytes": n_bytes,
        "ratio": ratios,
        "n_chunks": n_chunks,
        "n_odd_chunks": n_outliers,
        "reason": pa.array(reason, pa.string(), mask=reason == ""),
    }
    return pa.record_batch(columns).to_struct_array()


def _chunks(text: bytes, size: int) -> list[bytes]:
    """Split the text into chunks of exactly ``size`` bytes; the last may overlap. Shorter text yields no chunks."""
    n_chunks = math.ceil(len(text) / size) if len(text) >= size else 0
    return [
        text[min(i * size, len(text) - size) : (i + 1) * size] for i in range(n_chunks)
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    doc_indices, starts = words.windows(_REPEAT_WINDOW)
    doc_ngram_hashes = rabin_karp(
        words.hashes(), starts, starts + _REPEAT_WINDOW
    ) + mix64(doc_indices)
    is_repeated = pd.Index(doc_ngram_hashes).duplicated(keep=False)
    return group_sums(words.covered(starts[is_repeated], _REPEAT_WINDOW), words.bounds)
