"""Check the greedy algorithms against sequential reference implementations."""

import random

from basketweave.operators.greedy import greedy_cover, greedy_matching
from basketweave.plans.affinity.offers import exclusive_bundles, widest_reach_items
from tests.support import brute_force
from tests.support.tables import run_duckdb_query, frame, get_items_by_ticket, to_tuples


def greedy_max_coverage(rows, limit):
    customers_by_item = {
        item: set(customers)
        for item, customers in brute_force.group_by_key(
            row[::-1] for row in rows
        ).items()
    }
    covered = set()
    for rank in range(1, limit + 1):
        negated_gain, item = min(
            (-len(customers - covered), item)
            for item, customers in customers_by_item.items()
        )
        covered |= customers_by_item[item]
        if negated_gain:
            yield rank, item, len(customers_by_item[item]), -negated_gain, len(covered)


def test_exclusive_bundles_equal_sequential_greedy_matching(session_and_tables):
    counts = brute_force.pair_counts(
        get_items_by_ticket(session_and_tables[1]).values(), key=str
    )
    matched_items, expected = set(), []
    for pair, count in sorted(counts.items(), key=lambda entry: (-entry[1], entry[0])):
        if count >= 5 and matched_items.isdisjoint(pair):
            matched_items.update(pair)
            expected.append((*pair, count))
    assert (
        sorted(to_tuples(exclusive_bundles(*session_and_tables)))
        == sorted(expected)
        != []
    )


def test_greedy_matching_breaks_chained_ties_by_smallest_item(spark):
    chain_df = spark.range(1001).selectExpr("id AS pid1", "id + 1 AS pid2", "5L AS cnt")
    assert sorted(to_tuples(greedy_matching(chain_df))) == [
        (item, item + 1, 5) for item in range(0, 1001, 2)
    ]


def test_widest_reach_matches_greedy_max_coverage(session_and_tables):
    query = "SELECT ss_customer_sk, ss_item_sk FROM store_sales"
    purchases = [
        row
        for row in to_tuples(run_duckdb_query(session_and_tables[1], query))
        if None not in row
    ]
    assert sorted(to_tuples(widest_reach_items(*session_and_tables))) == list(
        greedy_max_coverage(purchases, 30)
    )


def test_greedy_cover_selects_long_tail_items_when_best_sellers_share_customers(spark):
    rng = random.Random(3)
    rows = [(customer, item) for customer in range(50) for item in range(100, 140)]
    rows += [(rng.randrange(50, 120), rng.randrange(150)) for _ in range(300)]
    assert sorted(
        to_tuples(greedy_cover(frame(spark, rows, "person bigint, item bigint"), 12))
    ) == list(greedy_max_coverage(rows, 12))
