import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from basketweave.llm.substring_dedup import remove_repeated_passages
from basketweave.llm.words import Words, rabin_karp
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    generate_repetitive_text,
    make_df_with_conflicting_columns,
    to_intervals,
    generate_prose,
    runs,
    words,
)
from tests.support.tables import to_tuples


def brute_force_dedup(docs, window):
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, doc_id, words(text))
        for doc_id, text in docs
    ]
    min_rank_by_ngram = {
        ngram: rank
        for rank, _, doc_words in sorted(ranked_docs, key=lambda doc: -doc[0])
        for ngram in runs(doc_words, window)
    }
    for rank, doc_id, doc_words in ranked_docs:
        seen, removed_positions = set(), set()
        for start, ngram in enumerate(runs(doc_words, window)):
            if min_rank_by_ngram[ngram] < rank or ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(doc_words), len(removed_positions), to_intervals(
            removed_positions
        ), [word for pos, word in enumerate(doc_words) if pos not in removed_positions]


def assert_matches_brute_force(session, docs, window):
    actual_rows = [
        (*row[:4], words(row[4]))
        for row in to_tuples(
            remove_repeated_passages(
                make_df_with_conflicting_columns(session, docs), window
            )
        )
    ]
    assert Counter(map(repr, actual_rows)) == Counter(
        map(repr, brute_force_dedup(docs, window))
    )


@given(
    st.lists(
        st.none() | st.text(" \t\n\v\f\r\x00\x85\xa0aAbé😀", max_size=40), min_size=1
    ),
    st.booleans(),
)
def test_word_hashes_are_equal_iff_words_are_equal(texts, lower):
    tokenized = Words.split(pa.array(["skipped", *texts], pa.string())[1:], lower=lower)
    expected = [words(text, lower=lower) for text in texts]
    assert tokenized.counts.tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), tokenized.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@given(st.lists(st.integers(0, 2**64 - 1), min_size=3, max_size=30))
def test_rabin_karp_matches_polynomial_hash(values):
    window_starts = np.arange(len(values) - 2)
    expected = [(a * 31**2 + b * 31 + c) % 2**64 for a, b, c in runs(values, 3)]
    assert (
        rabin_karp(
            np.array(values, np.uint64), window_starts, window_starts + 3, base=31
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("window", [1, 6, 20])
def test_removes_overlapping_duplicates_across_slabs(scattered, window):
    passage = generate_prose(0, 45)
    docs = [
        (
            seed * 37 % 101,
            f"{generate_repetitive_text(seed, 90, 2)} {passage * (seed % 3)}",
        )
        for seed in range(50)
    ]
    tied_id_docs = [
        (None, passage),
        (None, generate_prose(1, 30)),
        (None, generate_prose(1, 30)),
        (200, generate_prose(2, 30)),
        (200, generate_prose(2, 30)),
    ]
    assert_matches_brute_force(
        scattered, [*docs, *EDGE_CASE_DOCS, *tied_id_docs, (201, "same " * 70)], window
    )


def test_handles_long_documents_and_many_duplicates(spark):
    long_text = generate_prose(3, 120_000)
    assert_matches_brute_force(
        spark,
        [
            (2, f"{long_text} {long_text[:900]}"),
            (1, long_text[-900:]),
            *[(n, long_text[:300]) for n in range(5, 3000)],
        ],
        20,
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "too short")]])
def test_handles_input_shorter_than_window(spark, docs):
    assert_matches_brute_force(spark, docs, 20)


def test_preserves_whitespace_outside_removed_spans(spark):
    deduped_df = remove_repeated_passages(
        make_df_with_conflicting_columns(
            spark, [(1, "b c d"), (2, " é\tb\nc  d\n\nf ")]
        ),
        window=3,
    )
    assert sorted(to_tuples(deduped_df.select("doc_id", "text"))) == [
        (1, "b c d"),
        (2, " é\t\n\nf "),
    ]
