from collections import Counter

import pytest

from basketweave.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    generate_repetitive_text,
    make_df_with_conflicting_columns,
    to_intervals,
    generate_prose,
    runs,
    words,
)
from tests.support.tables import bag, to_tuples

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = generate_prose(1, 30)


def item_words(text):
    return words(text, lower=True, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force_contamination(docs, items, window):
    for doc_id, text in set(docs):
        doc_words, matched_positions, item_ids = item_words(text), set(), set()
        for item_id, item_text in items:
            ngram_size = min(window, len(item_words(item_text)))
            item_ngrams = set(runs(item_words(item_text), ngram_size)) - {()}
            for start in (
                start
                for start, ngram in enumerate(runs(doc_words, ngram_size))
                if ngram in item_ngrams
            ):
                matched_positions |= set(range(start, start + ngram_size))
                item_ids |= {item_id} - {None}
        yield doc_id, len(doc_words), len(matched_positions), to_intervals(
            matched_positions
        ), sorted(item_ids)


def assert_matches_brute_force(session, docs, items, window=10, gram=5):
    actual_df = find_contamination(
        make_df_with_conflicting_columns(session, docs),
        make_df_with_conflicting_columns(session, items, ITEMS_SCHEMA),
        window,
        gram,
    )
    assert Counter(map(repr, to_tuples(actual_df.drop("text_hash")))) == Counter(
        map(repr, brute_force_contamination(docs, items, window))
    )


@pytest.mark.parametrize(("window", "gram"), [(10, 5), (6, 1), (3, 7)])
def test_finds_all_matches_with_frequent_hash_ties(spark, window, gram):
    docs = [
        (seed, generate_repetitive_text(seed, 150, 2 + seed % 3)) for seed in range(40)
    ] + [(99, "w1 " * 40)]
    items = [
        (length, generate_repetitive_text(100 + length, length, 2))
        for length in (5, 7, 9, 10, 11, 25)
    ] + [(0, "w1 " * 12)]
    assert_matches_brute_force(spark, docs, items, window, gram)


def test_handles_edge_cases_in_documents_and_benchmark(any_session):
    leaked_text = " ".join(QUESTION.split()[3:13]).upper().replace(" ", " -- ")
    near_miss = " ".join(QUESTION.split()[:9])
    docs = [
        *EDGE_CASE_DOCS,
        (1, leaked_text),
        (1, leaked_text),
        (1, near_miss),
        (None, QUESTION),
        (None, None),
        (2, f"x {QUESTION} y {leaked_text}"),
    ]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (10, QUESTION),
        (2, None),
        (3, "?!"),
        (4, "ONE"),
        (5, "two, three four"),
    ]
    assert_matches_brute_force(
        any_session, docs, [*items, (None, "five"), (6, "Éclair Éclair")]
    )


def test_finds_contamination_at_end_of_long_document(spark):
    assert_matches_brute_force(
        spark,
        [(1, f"{generate_prose(2, 150_000)} {QUESTION}"), (2, f"{QUESTION} " * 2000)],
        [(1, QUESTION)],
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, QUESTION)]), (EDGE_CASE_DOCS, [])]
)
def test_handles_empty_inputs(spark, docs, items):
    assert_matches_brute_force(spark, docs, items)


def test_keeps_uncontaminated_rows_and_preserves_columns(any_session):
    docs_df = make_df_with_conflicting_columns(
        any_session,
        [(1, QUESTION), (1, "clean"), (None, QUESTION), (2, None), (2, None)],
    )
    clean_df = drop_contaminated(
        docs_df,
        make_df_with_conflicting_columns(any_session, [(1, QUESTION)], ITEMS_SCHEMA),
    )
    assert clean_df.columns == docs_df.columns
    assert bag(clean_df.select("doc_id", "text", "words")) == {
        (1, "clean", "mine"): 1,
        (2, None, "mine"): 2,
    }
