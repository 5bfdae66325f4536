import base64
import random
from collections import Counter

import pytest

from basketweave.llm.compression_bands import (
    CompressionBand,
    QualityRules,
    drop_low_quality,
    fit_bands,
    profile_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    generate_repetitive_text,
    make_df_with_conflicting_columns,
    generate_prose,
    runs,
    words,
)
from tests.support.tables import bag, to_tuples

# Synthetic low-quality text: random bytes encoded as words, and a listing with no repeated word trigrams.
RANDOM_TEXT = " ".join(
    base64.b85encode(random.Random(seed).randbytes(20)).decode() for seed in range(150)
)
LISTING_TEXT = " ".join(f"catalogue-entry-number-{i}" for i in range(120))


def base_counts(text):
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(runs(doc_words, 3))
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(runs(doc_words, 3))
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(doc_words) < 50 or 100 * repeated_word_count > 50 * len(doc_words)
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    unique_words = [f"w{i}" for i in range(100)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        ["x"] * 50 + unique_words[:50],
        ["x"] * 51 + unique_words[:49],
    ]
    texts = [
        *map(" ".join, boundary_cases),
        "a\n\n \n \na\na \r\na\n<b>#|é\n<b>#|é",
        generate_prose(1, 400_000),
        "a a a a",
    ]
    docs = [
        *enumerate(
            texts
            + [generate_repetitive_text(seed, 120, 2 + seed % 5) for seed in range(30)]
        ),
        *EDGE_CASE_DOCS,
        *[(None, "a")] * 2,
    ]
    profile_df = profile_documents(make_df_with_conflicting_columns(spark, docs))
    assert bag(profile_df.select(profile_df.columns[:7])) == Counter(
        (doc_id, *base_counts(text)) for doc_id, text in docs
    )
    assert profile_df.where("base_failed AND kept").isEmpty()


def test_reports_rejection_reason_for_each_quality_rule(spark):
    text_by_reason = {
        "short": generate_prose(1, 49),
        "repeated words": generate_prose(1, 40) * 3,
        "repetitive": LISTING_TEXT,
        "incompressible": RANDOM_TEXT,
        "odd chunks": f"{LISTING_TEXT} {RANDOM_TEXT} {generate_prose(1, 300)}",
        None: generate_prose(1, 300),
    }
    profile_df = profile_documents(
        make_df_with_conflicting_columns(
            spark, list(enumerate(text_by_reason.values()))
        )
    ).orderBy("doc_id")
    assert to_tuples(profile_df.select("reason", "kept")) == [
        (reason, reason is None) for reason in text_by_reason
    ]


def test_keeps_prose_of_any_length_and_preserves_columns(spark):
    clean_docs = [
        (length, generate_prose(length, length))
        for length in (50, 80, 150, 400, 1500, 6000, 40_000, 300_000)
    ]
    docs_df = make_df_with_conflicting_columns(
        spark,
        [
            *clean_docs,
            clean_docs[0],
            (None, clean_docs[1][1]),
            (1, LISTING_TEXT),
            *EDGE_CASE_DOCS,
        ],
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert bag(filtered_df.select("doc_id", "kept")) == Counter(
        (doc_id, "mine") for doc_id in [*dict(clean_docs), 50, None]
    )


def test_limits_are_interpolated_over_log_length():
    rules = QualityRules(
        bands=(CompressionBand(10_000, 0.2, 0.6), CompressionBand(100, 0.4, 1.0))
    )
    assert [rules.limits(length) for length in (0, 1000, 10**9)] == [
        (0.4, 1.0),
        pytest.approx((0.3, 0.8)),
        (0.2, 0.6),
    ]


def test_bands_fitted_on_listings_keep_listings_and_reject_prose(spark):
    rules = QualityRules(
        bands=fit_bands(
            make_df_with_conflicting_columns(spark, [(1, LISTING_TEXT), (2, None)])
        ),
        max_odd_chunk_percent=100,
    )
    filtered_df = drop_low_quality(
        make_df_with_conflicting_columns(
            spark, [(1, LISTING_TEXT), (2, generate_prose(1, 500))]
        ),
        rules,
    )
    assert to_tuples(filtered_df.select("doc_id")) == [(1,)]


def test_empty_input_returns_empty_output(spark):
    assert (
        profile_documents(make_df_with_conflicting_columns(spark, [])).isEmpty()
        and fit_bands(make_df_with_conflicting_columns(spark, [])) == ()
    )
