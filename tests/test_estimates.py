"""Tests that approximate jobs match brute-force results within their documented error bounds."""

import math
from collections import Counter

from basketweave.plans.estimates.previews import (
    approx_distinct_pairs,
    approx_pair_customers,
    sampled_pair_counts,
)
from tests.support import brute_force
from tests.support.tables import sale, get_items_by_ticket, to_tuples, write_tables


def test_approx_customers_per_pair(session_and_tables):
    purchases = get_items_by_ticket(session_and_tables[1], "ss_customer_sk")
    baskets_by_customer = brute_force.group_by_key(
        (key[1], items) for key, items in purchases.items()
    )
    customer_counts = Counter(
        pair
        for baskets in baskets_by_customer.values()
        for pair in brute_force.pair_counts(baskets)
    )
    frequent_pairs = [
        (*pair, n)
        for pair, n in brute_force.pair_counts(purchases.values(), key=str).items()
        if n >= 50
    ]

    actual = to_tuples(approx_pair_customers(*session_and_tables))
    assert frequent_pairs and sorted(row[:3] for row in actual) == sorted(
        frequent_pairs
    )
    for *pair, count, estimate in actual:
        exact_count = customer_counts[min(pair), max(pair)]
        assert (
            1 <= estimate <= count
            and abs(estimate - exact_count) <= 2 + 0.05 * exact_count
        )


def test_approx_distinct_pairs_per_store_and_overall(session_and_tables):
    tickets = get_items_by_ticket(session_and_tables[1], "ss_store_sk")
    baskets_by_scope = brute_force.group_by_key(
        (("store", key[1]), items) for key, items in tickets.items()
    )
    baskets_by_scope["all", None] = list(tickets.values())

    actual = to_tuples(approx_distinct_pairs(*session_and_tables))
    assert Counter(row[:3] for row in actual) == Counter(
        (*scope, len(baskets)) for scope, baskets in baskets_by_scope.items()
    )
    for row in actual:
        exact_count = len(brute_force.pair_counts(baskets_by_scope[row[:2]]))
        assert abs(row[3] - exact_count) <= 2 + 0.05 * exact_count


def test_approx_distinct_pairs_with_skewed_ticket_sizes(spark, tmp_path):
    ticket_sizes = {1: 5000, 2: 1, 3: 2}
    sales = [
        sale(store, item, store=store)
        for store, size in ticket_sizes.items()
        for item in range(size)
    ]
    actual = {
        row[1]: row[3]
        for row in to_tuples(
            approx_distinct_pairs(spark, write_tables(tmp_path, store_sales=sales))
        )
    }
    assert (actual[2], actual[3]) == (0, 1)
    assert all(
        math.isclose(actual[store], math.comb(5000, 2), rel_tol=0.05)
        for store in (1, None)
    )


def test_sampling_selects_whole_tickets_and_scales_counts(session_and_tables, tmp_path):
    session, data_dir = session_and_tables
    tickets = get_items_by_ticket(data_dir)
    actual = to_tuples(sampled_pair_counts(session, data_dir, output=str(tmp_path)))
    sampled_keys = to_tuples(session.read.parquet(str(tmp_path)))

    assert abs(len(sampled_keys) - len(tickets) / 10) <= 1 + 1.5 * math.sqrt(
        len(tickets)
    )
    sample_counts = brute_force.pair_counts(
        (tickets[key] for key in sampled_keys), key=str
    )
    assert sorted(actual) == sorted(
        (*pair, 10 * count, len(sampled_keys)) for pair, count in sample_counts.items()
    )
    exact_counts = brute_force.pair_counts(tickets.values(), key=str)
    within_tolerance = [
        abs(10 * sample_counts[pair] - n) <= 12 * math.sqrt(n)
        for pair, n in exact_counts.items()
        if n >= 50
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance) > 0
    assert sorted(to_tuples(sampled_pair_counts(session, data_dir))) == sorted(actual)
