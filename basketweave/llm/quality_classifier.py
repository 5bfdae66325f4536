"""A quality classifier that learns passage-level attention from document-level labels.

Each text is split into a bag of nearly equal-length passages, with features for characters, word lengths,
hashed words and repetition. A gated attention network weights the passages and scores the document.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.llm.gated_attention import GatedAttention
from basketweave.llm.steps import DOCUMENT_KEY, identity, step_settings
from basketweave.llm.words import (
    Words,
    enumerate_groups,
    sizes_to_offsets,
    pack,
    iter_chunks,
    rabin_karp,
    mix64,
    unpack,
)

# Maximum number of words per passage.
_PASSAGE_WORDS = 64

# Each ASCII character gets its own histogram bin; other bytes are binned in groups of 16.
_BYTE_CLASSES = np.concatenate([np.arange(128), 128 + np.arange(128) // 16]).astype(
    np.uint8
)
_BYTE_BINS, _LENGTH_BINS, _WORD_BINS = 136, 16, 32

# The histogram bins, plus three repetition features and the passage length.
_NUM_FEATURES = _BYTE_BINS + _LENGTH_BINS + _WORD_BINS + 4


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_documents: int = 4000,
    sample_bytes: int = 16 * 1024 * 1024,
    steps: int = 600,
    seed: int = 0,
) -> GatedAttention:
    """Train a binary classifier on ``docs`` using the 0/1 ``labels`` (``doc_id``, ``label``).

    The model is fitted on the driver, using a hash-based sample of whole labelled texts capped at
    ``sample_documents`` and ``sample_bytes``. Null ids and labels other than 0 and 1 are ignored. Multiple
    labels for one id are averaged, and duplicate rows count once. With no labels, all scores are 0.5.
    """
    targets = (
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    texts = docs.select(*identity(), "text")
    sizes = texts.select(
        *DOCUMENT_KEY, F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    ).distinct()
    candidates = (
        sizes.join(targets, "doc_id")
        .orderBy(F.xxhash64(F.lit(seed), *DOCUMENT_KEY))
        .limit(sample_documents)
    )

    sampled_rows, remaining_bytes = [], sample_bytes
    for row in candidates.collect():
        if row["size"] <= remaining_bytes:
            sampled_rows.append(row.asDict())
            remaining_bytes -= row["size"]
    sample = docs.sparkSession.createDataFrame(
        pd.DataFrame(sampled_rows, columns=candidates.columns), candidates.schema
    )

    def featurize(batch: pa.Array) -> pa.Array:
        chunks = (_extract_passage_features(batch[rows]) for rows in iter_chunks(batch))
        return pa.concat_arrays(
            [
                pack(features.ravel(), bounds * _NUM_FEATURES)
                for features, bounds in chunks
            ]
        )

    examples = texts.join(F.broadcast(sample), DOCUMENT_KEY).dropDuplicates(
        DOCUMENT_KEY
    )
    with step_settings(docs.sparkSession):
        bags = examples.select(
            *DOCUMENT_KEY,
            "label",
            F.arrow_udf(featurize, "binary")("text").alias("bag"),
        ).toArrow()
    bags = bags.sort_by([(column, "ascending") for column in DOCUMENT_KEY])
    values, offsets = unpack(bags["bag"], np.float32)
    passages = values.reshape(-1, _NUM_FEATURES)
    bounds = offsets // _NUM_FEATURES
    return GatedAttention.fit(passages, bounds, bags["label"].to_numpy(), steps, seed)


def score_quality(docs: DataFrame, model: GatedAttention) -> DataFrame:
    """Score every row using all passages of its text, without a shuffle.

    Returns ``doc_id``, a ``score`` from 0 to 1, ``n_passages``, ``top_passage`` (the zero-based index of the passage
    with the highest attention) and its ``top_attention``. A null or blank text is treated as one empty passage.
    Duplicate rows and null ids are preserved, and other columns are ignored.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_score_texts(texts[rows], model) for rows in iter_chunks(texts)]
        )

    scored = F.arrow_udf(
        score_batch,
        "score double, n_passages long, top_passage long, top_attention double",
    )("text")
    return docs.select("doc_id", scored.alias("scored")).select("doc_id", "scored.*")


def _score_texts(texts: pa.Array, model: GatedAttention) -> pa.StructArray:
    features, bounds = _extract_passage_features(texts)
    result = model.forward(features, bounds)
    doc_idx, passage_idx = enumerate_groups(np.diff(bounds))
    top_idx = np.lexsort([-result.attention, doc_idx])[bounds[:-1]]
    columns = [
        result.scores,
        np.diff(bounds),
        passage_idx[top_idx],
        result.attention[top_idx],
    ]
    return pa.StructArray.from_arrays(
        columns, ["score", "n_passages", "top_passage", "top_attention"]
    )


def _extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each text."""
    words = Words.split(texts)
    hashes = words.hashes()
    n_passages = np.maximum(-(-words.counts // _PASSAGE_WORDS), 1)
    doc_idx, passage_idx = enumerate_groups(n_passages)
    word_offsets = (
        words.bounds[doc_idx]
        + passage_idx * words.counts[doc_idx] // n_passages[doc_idx]
    )
    byte_offsets = np.where(
        passage_idx > 0,
        np.append(words.starts, 0)[word_offsets],
        words.text_starts[doc_idx],
    )
    n_words = np.diff(word_offsets, append=len(hashes))
    n_bytes = np.diff(byte_offsets, append=len(words.data))

    def compute_histogram(
        values: np.ndarray, bins: int, sizes: np.ndarray
    ) -> np.ndarray:
        flat_idx = np.repeat(np.arange(len(doc_idx)) * bins, sizes) + values
        return (
            np.bincount(flat_idx, minlength=len(doc_idx) * bins).reshape(-1, bins)
            / np.maximum(sizes, 1)[:, None]
        )

    passage_word_keys = hashes + np.repeat(mix64(np.arange(len(doc_idx))), n_words)
    repeats_previous = np.zeros(len(hashes), bool)
    repeats_previous[1:] = passage_word_keys[1:] == passage_word_keys[:-1]
    trigram_doc_idx, starts = words.windows(3)
    is_dup_trigram = pd.Index(
        rabin_karp(hashes, starts, starts + 3) + mix64(trigram_doc_idx)
    ).duplicated(keep=False)
    repeat_masks = [
        repeats_previous,
        pd.Index(passage_word_keys).duplicated(),
        words.covered(starts[is_dup_trigram], 3),
    ]
    features = [
        compute_histogram(_BYTE_CLASSES[words.data], _BYTE_BINS, n_bytes),
        compute_histogram(
            np.minimum(words.ends - words.starts, _LENGTH_BINS) - 1,
            _LENGTH_BINS,
            n_words,
        ),
        compute_histogram(
            (hashes % np.uint64(_WORD_BINS)).astype(np.int64), _WORD_BINS, n_words
        ),
        *[compute_histogram(mask, 2, n_words)[:, 1:] for mask in repeat_masks],
        n_words[:, None] / _PASSAGE_WORDS,
    ]
    return np.sqrt(np.hstack(features), dtype=np.float32), sizes_to_offsets(n_passages)
