import random
from collections import Counter
from itertools import combinations
from unittest import mock

import pytest

from basketweave.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    generate_repetitive_text,
    make_df_with_conflicting_columns,
    generate_prose,
    runs,
    words,
)
from tests.support import brute_force
from tests.support.tables import bag, to_tuples


def shingles(text, shingle_size):
    doc_words = words(text, lower=True)
    return frozenset(runs(doc_words, min(shingle_size, len(doc_words)))) - {()}


def brute_force_similar_pairs(docs, shingle_size, threshold_pct):
    shingle_sets = sorted(
        (doc_id, shingles(text, shingle_size)) for doc_id, text in docs
    )
    pairs = (
        (id_a, id_b, len(a & b), len(a | b))
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
    )
    return {
        (id_a, id_b): overlap
        for id_a, id_b, overlap, union_size in pairs
        if overlap and 100 * overlap >= threshold_pct * union_size
    }


def apply_random_edits(text, seed, num_edits):
    rng, doc_words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(doc_words))
        doc_words[pos : pos + 1] = rng.choice(
            [[], [f"new{rng.randrange(5)}"], [doc_words[pos], "more"]]
        )
    return " ".join(doc_words)


def make_near_duplicate_docs():
    """Build star-shaped near-duplicate clusters, a chain of cumulative edits, exact duplicates and singletons."""
    texts = [
        apply_random_edits(
            generate_prose(seed % 4, 60 + 40 * (seed % 4)), seed, seed % 7
        )
        for seed in range(90)
    ]
    chain = [generate_prose(9, 130)]
    for seed in range(30):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    texts += [
        *chain,
        *(generate_prose(seed, 30) for seed in range(20, 30)),
        "one",
        "ONE  ",
        "one two",
        "one two three",
    ]
    return [
        *zip(random.Random(1).sample(range(1000), len(texts)), texts, strict=True),
        *EDGE_CASE_DOCS,
    ]


def assert_matches_brute_force(session, docs, shingle_size, threshold_pct):
    component_by_id = brute_force.components(
        brute_force_similar_pairs(docs, shingle_size, threshold_pct)
    )
    expected = [
        (doc_id, len(shingles(text, shingle_size)), component_by_id.get(doc_id, doc_id))
        for doc_id, text in docs
    ]
    components_df = JaccardJoin(
        make_df_with_conflicting_columns(session, docs), shingle_size, threshold_pct
    ).components()
    assert bag(components_df.select("doc_id", "n_shingles", "component_id")) == Counter(
        expected
    )


def test_finds_components_in_star_and_chain_graphs(any_session):
    assert_matches_brute_force(any_session, make_near_duplicate_docs(), 4, 85)


def test_finds_components_with_frequent_shingles_and_no_hub_matches(spark):
    assert_matches_brute_force(
        spark,
        [
            (seed, generate_repetitive_text(seed, 6 + seed % 9, 16))
            for seed in range(200)
        ],
        1,
        72,
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 3))

    docs = [
        (1, make_text("a", 100)),
        (2, make_text("a", 85)),
        (3, make_text("b", 100)),
        (4, make_text("b", 84)),
    ]
    assert list(brute_force_similar_pairs(docs, 4, 85)) == [(1, 2)]
    long_text = generate_prose(5, 80_000)
    assert_matches_brute_force(
        spark,
        [
            *docs,
            (5, long_text),
            (6, apply_random_edits(long_text, 1, 300)),
            (7, long_text[: len(long_text) // 2]),
        ],
        4,
        85,
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, None), (3, " ")]])
def test_handles_input_without_shingles(spark, docs):
    assert_matches_brute_force(spark, docs, 4, 85)


def test_links_and_membership_cover_all_similar_pairs(spark):
    docs = make_near_duplicate_docs()
    join = JaccardJoin(make_df_with_conflicting_columns(spark, docs))
    min_id_by_shingles = {
        shingles(text, 5): doc_id
        for doc_id, text in sorted(docs, key=lambda doc: -doc[0])
    }
    class_by_id = {
        doc_id: min_id_by_shingles[shingles(text, 5)] if words(text) else doc_id
        for doc_id, text in docs
    }
    assert (
        dict(to_tuples(join.membership().select("doc_id", "class_id"))) == class_by_id
    )
    class_pairs = brute_force_similar_pairs(
        [doc for doc in docs if class_by_id[doc[0]] == doc[0]], 5, 80
    )
    assert bag(join.links().drop("jaccard")) == Counter(
        (*pair, overlap) for pair, overlap in class_pairs.items()
    )
    degrees = Counter(
        doc_id for pair in brute_force_similar_pairs(docs, 5, 80) for doc_id in pair
    )
    assert dict(to_tuples(join.link_counts())) == {
        doc_id: degrees[doc_id] for doc_id, _ in docs
    }


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark):
    base_words = generate_prose(1, 200).split()
    docs = [
        (n, " ".join([*base_words[: n % 200], f"edit{n}", *base_words[n % 200 + 1 :]]))
        for n in range(3000)
    ]
    with mock.patch.object(
        JaccardJoin, "_linked", autospec=True, side_effect=JaccardJoin._linked
    ) as linked_spy:
        components_df = JaccardJoin(
            make_df_with_conflicting_columns(spark, docs)
        ).components()
    assert bag(components_df.select("component_id")) == {(0,): 3000}
    assert sum(call.args[1].count() for call in linked_spy.call_args_list) < 10 * len(
        docs
    )


def test_variants_just_below_threshold_avoid_all_pairs_comparison(spark):
    def make_variant(seed):
        edit_positions = random.Random(seed).sample(range(200), 3)
        return " ".join(
            f"edit{seed}" if pos in edit_positions else word
            for pos, word in enumerate(base_words)
        )

    base_words = generate_prose(1, 200).split()
    docs = [(doc_id, make_variant(doc_id)) for doc_id in range(500)]
    with mock.patch.object(
        JaccardJoin, "_linked", autospec=True, side_effect=JaccardJoin._linked
    ) as linked_spy:
        assert_matches_brute_force(spark, docs, 4, 88)
    num_comparisons = sum(call.args[1].count() for call in linked_spy.call_args_list)
    assert num_comparisons < 20 * len(docs)


def test_keeps_one_row_per_cluster_and_preserves_columns(any_session):
    text = generate_prose(1, 200)
    other_text = generate_prose(2, 200)
    rows = [
        (3, text),
        (3, text),
        (4, apply_random_edits(text, 1, 1)),
        (None, text),
        (3, other_text),
        (None, generate_prose(3, 9)),
    ]
    docs_df = make_df_with_conflicting_columns(
        any_session, [*rows, (5, None), (6, None), (7, ""), (7, "")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (3, text),
        (3, other_text),
        (None, generate_prose(3, 9)),
        (5, None),
        (6, None),
        (7, ""),
    ]
    assert bag(deduped_df.select("doc_id", "text")) == Counter(expected)
