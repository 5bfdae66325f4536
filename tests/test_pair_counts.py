"""Check the pair operators against plain Python, with baskets stored as arrays and as per-item rows."""

import math
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from basketweave.functions.caps import OverflowPolicy, PairCap
from basketweave.functions.ordering import order_pair_as_text
from basketweave.operators.baskets import item_sets, row_baskets
from basketweave.operators.capping import capped_baskets
from basketweave.operators.pair_counts import (
    jaccard_top_k_candidates,
    count_items,
    count_pairs,
    count_partners,
    aggregate_frequent_pairs,
    jaccard_threshold_candidates,
    top_pairs,
    top_partners,
    drop_rare_items,
)
from basketweave.operators.wide_baskets import WideBaskets
from basketweave.sources.workspace import snapshot
from tests.support import brute_force
from tests.support.shop import random_rows
from tests.support.tables import frame, to_tuples

ROWS = random_rows(1)
BASKETS = list(brute_force.group_by_key((key, item) for key, _, item in ROWS).values())


@pytest.fixture
def rows(either_session):
    return frame(either_session, ROWS, "key bigint, arrival int, item bigint")


def as_counts(pairs_df) -> dict:
    pair_rows = to_tuples(pairs_df)
    counts = {(item_a, item_b): count for item_a, item_b, count in pair_rows}
    assert len(counts) == len(pair_rows)
    return counts


@pytest.mark.parametrize("item_set_max", [0, 6, 45])
@pytest.mark.parametrize("rule", OverflowPolicy)
def test_capped_baskets(rows, rule, item_set_max):
    cap = PairCap(item_set_max, rule)
    sorted_rows = sorted(
        (row for row in ROWS if row[2] is not None),
        key=lambda row: (row[1] is None, row[1], row[2]),
    )
    baskets = brute_force.group_by_key(
        (key, item) for key, _, item in sorted_rows
    ).values()
    expected = brute_force.pair_counts(
        brute_force.apply_cap(items, cap.max_rows, rule) for items in baskets
    )
    assert (
        as_counts(count_pairs(capped_baskets(rows, ["key"], cap, ["arrival"])))
        == expected
    )


@pytest.mark.parametrize(
    ("items", "rule", "expected"),
    [
        ([9, 9, 10], "wrap", {(9, 9): 1, (10, 9): 2}),
        ([5, 3, 9, 1], "wrap", {}),
        ([5, 3, 9, 1, 7, 2], "wrap", {(2, 7): 1}),
        ([5, 3, 5, 3], "omit", {}),
        ([5, 3, 5, 3], "omit_plus_one", {(3, 3): 1, (3, 5): 4, (5, 5): 1}),
        ([5, 3, 9, 1, 7], "omit_plus_one", {}),
    ],
)
def test_overflow_policies_produce_expected_counts(spark, items, rule, expected):
    basket_df = spark.range(1).select(
        "id", F.posexplode(F.lit(items)).alias("arrival", "item")
    )
    counts_df = count_pairs(
        capped_baskets(basket_df, ["id"], PairCap(3, rule), ["arrival"])
    )
    assert as_counts(order_pair_as_text(counts_df)) == expected


def test_wrap_policy_requires_arrival_order(spark):
    with pytest.raises(ValueError, match="order"):
        capped_baskets(
            spark.range(1).toDF("item"), ["item"], PairCap(45, OverflowPolicy.WRAP)
        )


@pytest.mark.parametrize("min_count", [1, 2, 3, 12])
@pytest.mark.parametrize(
    ("gather", "contents"), [(row_baskets, list), (item_sets, set)]
)
def test_count_pairs_returns_all_pairs_meeting_min_count(
    rows, gather, contents, min_count
):
    counts = brute_force.pair_counts(map(contents, BASKETS))
    expected = {pair: count for pair, count in counts.items() if count >= min_count}
    assert as_counts(count_pairs(gather(rows, ["key"]), min_count)) == expected


def test_drop_rare_items_preserves_frequent_pairs(rows):
    expected = {
        pair: count
        for pair, count in brute_force.pair_counts(BASKETS).items()
        if count >= 15
    }
    assert (
        as_counts(count_pairs(drop_rare_items(row_baskets(rows, ["key"]), 15), 15))
        == expected
    )


@pytest.mark.parametrize("k", [3, 400, 100_000])
def test_top_pairs(rows, k):
    counts = brute_force.pair_counts(map(set, BASKETS), key=str)
    ranked_pairs = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))[:k]
    actual_df = top_pairs(item_sets(rows, ["key"]), k).select(
        "rnk", "pid1", "pid2", "cnt"
    )
    assert sorted(to_tuples(actual_df)) == [
        (rank, *pair, count) for rank, (pair, count) in enumerate(ranked_pairs, 1)
    ]


@pytest.mark.parametrize("k", [1, 8])
@pytest.mark.parametrize(
    ("gather", "contents"), [(row_baskets, list), (item_sets, set)]
)
def test_top_partners(rows, gather, contents, k):
    counts = brute_force.pair_counts(map(contents, BASKETS))
    directed_pairs = [
        (pair[side], (-count, pair[1 - side]))
        for pair, count in counts.items()
        for side in (0, 1)
    ]
    expected = [
        (item, rank, partner, -negated_count)
        for item, partners in brute_force.group_by_key(
            entry for entry in directed_pairs if entry[0] != entry[1][1]
        ).items()
        for rank, (negated_count, partner) in enumerate(sorted(partners)[:k], 1)
    ]
    actual_df = top_partners(gather(rows, ["key"]), k).select(
        "item", "rnk", "partner", "cnt"
    )
    assert sorted(to_tuples(actual_df)) == sorted(expected)


def test_count_partners_for_target_items(rows):
    counts = brute_force.pair_counts(BASKETS)
    expected = {
        directed_pair: count
        for pair, count in counts.items()
        for directed_pair in (pair, pair[::-1])
        if directed_pair[0] in (9, 10)
    }
    target_items = F.lit([9, 10, 10, 555]).cast("array<bigint>")
    assert (
        as_counts(count_partners(row_baskets(rows, ["key"]), target_items)) == expected
    )


def test_tiling_emits_each_wide_basket_pair_once(cramped):
    basket_df = cramped.range(40).select(
        F.lit(None).cast("bigint").alias("key"), F.col("id").alias("item")
    )
    counts = Counter(
        to_tuples(item_sets(basket_df, ["key"]).pairs().select("low", "high"))
    )
    assert counts == brute_force.pair_counts([range(40)])


def test_crawler_basket_is_counted_without_enumerating_pairs(spark):
    crawler_df = spark.range(200_000).select(
        F.lit(-1).alias("key"), F.col("id").alias("item")
    )
    users_df = spark.range(98).select(
        F.floor(F.col("id") / 2).alias("key"), (F.col("id") % 2).alias("item")
    )
    baskets = item_sets(crawler_df.union(users_df), ["key"])
    assert WideBaskets(baskets.wide, baskets.keys).possible_pairs(F.lit(50)).isEmpty()
    assert to_tuples(count_pairs(baskets, 50)) == [(0, 1, 50)]


def test_duplicate_item_pair_count_avoids_int32_overflow(spark):
    duplicates_df = spark.range(300_000).select(
        F.lit(1).alias("key"), F.lit(7).alias("item")
    )
    assert to_tuples(count_pairs(row_baskets(duplicates_df, ["key"]))) == [
        (7, 7, math.comb(300_000, 2))
    ]


def test_aggregates_all_frequent_pairs_and_excludes_infrequent_pairs(rows):
    expected = {
        pair: count
        for pair, count in brute_force.pair_counts(map(set, BASKETS)).items()
        if count >= 2
    }
    aggregated_df = aggregate_frequent_pairs(
        item_sets(rows, ["key"]), 2, keys=F.count_distinct(F.struct("key"))
    )
    assert len(expected) > 3 and as_counts(aggregated_df.drop("cnt")) == expected


@pytest.fixture
def candidates():
    """Yield a callable that counts the candidate pairs looked up in wide baskets so far."""
    with mock.patch.object(
        WideBaskets, "holding", autospec=True, side_effect=WideBaskets.holding
    ) as lookup_spy:
        yield lambda: sum(call.args[1].count() for call in lookup_spy.call_args_list)


def make_wide_baskets(spark, num_baskets, num_items):
    return spark.range(num_baskets * num_items).selectExpr(
        f"id % {num_baskets} AS key", f"id DIV {num_baskets} AS item"
    )


@pytest.mark.parametrize(
    ("rank", "per_item"),
    [
        (lambda baskets: top_partners(baskets, 2), 3),
        (lambda baskets: jaccard_top_k_candidates(baskets, 2, min_count=2), 3),
        (lambda baskets: top_pairs(baskets, 2), 15),
    ],
)
def test_ranking_bounds_candidates_per_item_for_crawler_baskets(
    spark, candidates, rank, per_item
):
    rank(item_sets(make_wide_baskets(spark, 5, 20_000), ["key"]))
    assert 0 < candidates() <= per_item * 20_000


def test_crawlers_add_no_jaccard_candidates_for_high_support_items(spark, candidates):
    single_item_baskets_df = spark.range(7 * 20_000).selectExpr(
        "id + 5 AS key", "id DIV 7 AS item"
    )
    baskets = item_sets(
        make_wide_baskets(spark, 5, 20_000).union(single_item_baskets_df), ["key"]
    )
    jaccard_threshold_candidates(baskets, snapshot(count_items(baskets)), 0.3)
    assert candidates() == 0


def test_most_frequent_items_in_bulk_ticket_raise_pruning_threshold(spark, candidates):
    ticket_df = spark.range(1, 3001).selectExpr(
        "1 AS key", "id AS item", "explode(sequence(1, 9000 DIV id))"
    )
    actual_df = top_pairs(row_baskets(ticket_df, ["key"]), 3).select(
        "pid1", "pid2", "cnt"
    )
    assert as_counts(actual_df) == {
        (1, 2): 9000 * 4500,
        (1, 1): math.comb(9000, 2),
        (1, 3): 9000 * 3000,
    }
    assert candidates() < 3100


def test_tied_crawler_pairs_are_oriented_lexicographically_and_ranked_numerically(
    cramped,
):
    crawled_items = {
        0: [-30, -4, -3, *range(5, 10), *range(17, 23)],
        1: [*range(100, 105), *range(298, 302), *range(17, 23)],
    }
    histories = [items for items in crawled_items.values() for _ in range(2)]
    views = [(key, item) for key, items in enumerate(histories) for item in items]
    views_df = frame(cramped, views, "key int, item bigint")
    ranked_pairs = sorted(
        brute_force.pair_counts(histories, key=str).items(),
        key=lambda entry: (-entry[1], entry[0]),
    )
    for k in (2, 17):
        assert as_counts(
            top_pairs(item_sets(views_df, ["key"]), k).drop("rnk")
        ) == dict(ranked_pairs[:k])
