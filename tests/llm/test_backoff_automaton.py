import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basketweave.llm.backoff_automaton import score_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    generate_repetitive_text,
    make_df_with_conflicting_columns,
    runs,
    words,
)
from tests.support.tables import to_tuples

DOCS_SCHEMA = "doc_id bigint, text string, learn boolean"
START, END = "<start token>", "<end token>"


def tokens(text):
    return [*words(text, lower=True), END]


def brute_force_scores(docs, order):
    """Compute reference scores directly from the interpolation formula, without building an automaton."""
    train_sequences = [[START, *tokens(text)] for _, text, is_train in docs if is_train]
    ngram_counts = Counter(
        ngram
        for seq in train_sequences
        for n in range(1, order + 1)
        for ngram in runs(seq, n)
        if ngram != (START,)
    )
    context_counts = Counter()
    for ngram, count in ngram_counts.items():
        context_counts[ngram[:-1]] += count
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / (total_tokens + vocab_size + 1)
        context_count = context_counts[ngram[:-1]]
        backoff_prob = probability(ngram[1:])
        return (
            (ngram_counts[ngram] + 4 * context_count**0.75 * backoff_prob)
            / (context_count + 4 * context_count**0.75)
            if context_count
            else backoff_prob
        )

    for doc_id, text, is_train in docs:
        doc_tokens = (START, *tokens(text))
        base_score = sum(math.log10(probability((token,))) for token in doc_tokens[1:])
        score = sum(
            math.log10(probability(doc_tokens[max(end - order, 0) : end]))
            for end in range(2, len(doc_tokens) + 1)
        )
        yield doc_id, bool(is_train), len(doc_tokens) - 1, sum(
            (token,) in ngram_counts for token in doc_tokens[1:]
        ), total_tokens, base_score, score


def assert_matches_brute_force(session, docs, order=3):
    actual_rows = to_tuples(
        score_documents(
            make_df_with_conflicting_columns(session, docs, DOCS_SCHEMA),
            F.col("learn"),
            order,
        )
    )
    sorted_results = [
        sorted(rows, key=lambda row: repr(row[:5]))
        for rows in (actual_rows, brute_force_scores(docs, order))
    ]
    for actual, expected in zip(*sorted_results, strict=True):
        assert actual[:5] == expected[:5] and actual[5:] == pytest.approx(expected[5:])


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_interpolated_probabilities(scattered, order):
    docs = [
        (seed, generate_repetitive_text(seed, seed * 7 % 400, 3 + seed), seed % 3 > 0)
        for seed in range(60)
    ]
    edge_cases = [
        (*doc, is_train) for doc in EDGE_CASE_DOCS for is_train in (True, False)
    ]
    assert_matches_brute_force(
        scattered,
        [
            *docs,
            *edge_cases,
            (None, "w1 unknown w2", None),
            *[(7, "twice w1", True)] * 2,
        ],
        order,
    )


def test_scores_long_documents_without_truncation(spark):
    assert_matches_brute_force(
        spark,
        [
            (1, generate_repetitive_text(1, 100_000, 50), True),
            (2, generate_repetitive_text(2, 60_000, 60), False),
        ],
    )


@pytest.mark.parametrize(
    "docs", [[], [(1, "nothing was learned", False), (2, None, False)]]
)
def test_handles_empty_training_set(spark, docs):
    assert_matches_brute_force(spark, docs)


def test_training_word_order_scores_higher_than_reversed_order(spark):
    docs = [
        (1, "a b c d e f " * 50, True),
        (2, "a b c d e f", False),
        (3, "f e d c b a", False),
    ]
    rows_by_id = {
        row.doc_id: row
        for row in score_documents(
            make_df_with_conflicting_columns(spark, docs, DOCS_SCHEMA), F.col("learn")
        ).collect()
    }
    assert rows_by_id[2].base_score == pytest.approx(rows_by_id[3].base_score)
    assert rows_by_id[2].score > rows_by_id[2].base_score > rows_by_id[3].score
