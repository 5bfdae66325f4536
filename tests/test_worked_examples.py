"""Check job output against hand-calculated results for four small datasets."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import log

import pytest

from basketweave.catalog import discover_jobs
from tests.support.tables import NOON, tickets, to_tuples, view, write_tables

ONE, FIFTY = Decimal(1), Decimal(50)
CATALOGUE = [
    (9, 1, "nine", "", ONE),
    (10, 10, "ten", "", ONE),
    (20, None, None, "", ONE),
    (30, 1, "thirty", "", ONE),
]


def visits(users, items):
    return [
        view(user, item, NOON + timedelta(minutes=i))
        for user in users
        for i, item in enumerate(items)
    ]


def make_returns(*lines):
    return [(ticket, item, 1, NOON) for ticket, item in lines]


def files(*texts):
    return [
        (file_id, *line)
        for file_id, text in enumerate(texts, 1)
        for line in enumerate(text.split("\n"), 1)
    ]


# 50 tickets in May and 49 in April; 50 visits for one item pair and 19 for another.
THRESHOLD_INPUT = {
    "store_sales": [
        *tickets(range(50), [9, 10, 40]),
        *tickets(range(100, 149), [20, 30], store=2, sold=datetime(2024, 4, 30)),
    ],
    "store_returns": make_returns((0, 9), (1, 9), (1, 10), (2, 10), (2, 10), (None, 9)),
    "web_clickstreams": visits(range(50), [20, 30]) + visits(range(100, 119), [10, 9]),
}
FREQUENT = [(10, 9), (10, 40), (40, 9)]
G_SCORE = 2 * (50 * log(99 / 50) + 49 * log(99 / 49))
THRESHOLD_EXPECTED = {
    "affinity_components": [
        (9, 9, 3, 2),
        (10, 9, 3, 2),
        (40, 9, 3, 2),
        (20, 20, 2, 1),
        (30, 20, 2, 1),
    ],
    "approx_heavy_pairs": [*((*pair, 50, 199) for pair in FREQUENT), (20, 30, 49, 199)],
    "approx_similar_items": [(20, 30, 1.0), (10, 9, 1.0)],
    "category_pair_counts": [(1, 10, 50, 50)],
    "frequent_itemsets": [
        *(
            (items, items.count(",") + 1, 50, False)
            for items in ("9", "10", "40", "9,10", "9,40", "10,40")
        ),
        ("9,10,40", 3, 50, True),
    ],
    "frequent_view_sequences": [("20,30", 2, 50)],
    "itemset_rules": [
        (*rule, 50, 1.0, 1.98) for rule in [("9,10", 40), ("9,40", 10), ("10,40", 9)]
    ],
    "pair_revenue": [(*pair, 50, FIFTY, FIFTY, 100) for pair in FREQUENT],
    "pair_significance": [
        *((*pair, 50, 2500 / 99, G_SCORE) for pair in FREQUENT),
        (20, 30, 49, 2401 / 99, G_SCORE),
    ],
    "pairs_net_of_returns": [
        (10, 9, 50, 47, 1, 1, 1),
        (10, 40, 50, 48, 2, 0, 0),
        (40, 9, 50, 48, 0, 2, 0),
    ],
    "result_table_formats": [
        (name, *pair, 50) for name in ("text", "parquet", "orc") for pair in FREQUENT
    ],
    "rising_pairs": [(date(2024, 5, 1), *pair, 50, 0) for pair in FREQUENT],
    "store_web_pair_comparison": [
        (10, 9, 50, 19, "store"),
        (10, 40, 50, 0, "store"),
        (40, 9, 50, 0, "store"),
        (20, 30, 49, 50, "web"),
    ],
    "top_pairs_per_store": [
        *((1, n, *pair, 50, 50) for n, pair in enumerate(FREQUENT, 1)),
        (2, 1, 20, 30, 49, 49),
    ],
    "top_store_pairs": [
        (1, 10, 9, 50, "ten", "nine"),
        (2, 10, 40, 50, "ten", None),
        (3, 40, 9, 50, None, "nine"),
        (4, 20, 30, 49, None, "thirty"),
    ],
}

# Duplicates, null keys and items, an item missing from the catalogue, and a ticket at the exclusive history cutoff.
EDGE_CASE_INPUT = {
    "store_sales": [
        *tickets([1], [9, 10, 10], customer=7),
        *tickets([None], [9, 40]),
        *tickets([2], [9, 20, None], store=4),
        *tickets([3], [9, 10, 30], sold=datetime(2024, 10, 1)),
    ],
    "store_returns": make_returns((1, 10), (None, 9), (5, 9)),
    "web_clickstreams": visits([1], [10, 10, 9])
    + visits([2], [30, 40])
    + visits([None, None], [9])
    + [view(3, None)],
}
OTHER_TICKETS = [
    (line[0], line[1], line[4], ONE) for line in EDGE_CASE_INPUT["store_sales"][3:]
]
EDGE_CASE_EXPECTED = {
    "approx_basket_size_quantiles": [
        (channel, *quantile, basket_count)
        for channel, basket_count in [("store", 4), ("web", 2)]
        for quantile in [(500, 2, 1), (900, 3, 3), (990, 3, 3), (999, 3, 3)]
    ],
    "basket_size_profile": [
        ("store", 2, 2, 2, 2, 2),
        ("store", 3, 2, 6, 8, 1),
        ("web", 2, 1, 1, 1, 2),
        ("web", 3, 1, 3, 4, 1),
    ],
    "input_loss_report": [
        *(("store", outcome, 3, 0) for outcome in ("kept", "other_category")),
        *(
            ("store", outcome, 1, 0)
            for outcome in ("null_item", "unknown_item", "null_category", "other_store")
        ),
        ("store", "kept_null_ticket", 1, 0),
        ("web", "kept", 4, 0),
        ("web", "kept_unknown_item", 1, 0),
        ("web", "null_user", 2, 1),
        ("web", "null_item", 1, 0),
    ],
    "lines_not_returned": [(1, 9, 0, ONE), *OTHER_TICKETS],
    "tickets_without_returns": OTHER_TICKETS,
    "top_viewed_with_every_item": [
        (10, 1, 9, 2),
        (9, 1, 10, 2),
        (30, 1, 40, 1),
        (40, 1, 30, 1),
    ],
    "web_pairs_uncapped": [(10, 10, 1), (10, 9, 2)],
}

# Baskets at and just above the size caps.
CAP_INPUT = {
    "store_sales": [
        line for size in (10, 11, 13) for line in tickets([size], [7] * size)
    ],
    "web_clickstreams": visits([32], [7] * 32) + visits([33], [7] * 33),
}
CAP_EXPECTED = {
    "cap_policy_pair_diff": [(7, 7, 45 + 1, 45, 45 + 55, 45 + 55 + 78)],
    "click_cap_positions": [
        (size, i + 1, 7, size, size == 32) for size in (32, 33) for i in range(size)
    ],
}

# One well-formed file, and one that is deliberately corrupted.
KEYED_TEXT_INPUT = {
    "keyed_lines": files(
        "7\t9\n7\t10\t\n10\ta\n7\t9", "007\t7_\n 8\t9\n\n8\t10\n9\t9\n9\t10\n10\tb\tc"
    )
}
FIRST_SEEN = [
    (1, 1, "7", "9"),
    (1, 2, "7", "10"),
    (1, 3, "10", "a"),
    (2, 1, "007", "7_"),
    (2, 2, "8", "9"),
]
FIRST_SEEN += [
    (2, 4, "8", "10"),
    (2, 5, "9", "9"),
    (2, 6, "9", "10"),
    (2, 7, "10", "b\tc"),
]
KEYED_TEXT_EXPECTED = {
    "highest_key_basket": [(1, 3, 10, "a"), (2, 7, 10, "b")],
    "keyed_text_audit": [(1, 4, 0, 0, 2, 3, 1, 2), (2, 7, 1, 1, 4, 4, 0, 2)],
    "reduce_keyed_text": [(1, "10", "9"), (2, "10", "9"), (2, "10", "9")],
    "reduce_keyed_text_by_number": [
        *[(7, "10", "9"), (7, "7_", "9")] * 2,
        *[(7, "9", "9"), (7, "10", "7_"), (9, "10", "9"), (10, "a", "b")],
    ],
    "reduce_keyed_text_strict": [(1, "10", "9")],
    "repeat_value_marks": [
        *((*line, 1, False) for line in FIRST_SEEN),
        (1, 4, "7", "9", 2, True),
    ],
    "typed_text_pair_counts": [(10, 9, 4)],
}

EXAMPLES = [
    (THRESHOLD_INPUT, THRESHOLD_EXPECTED),
    (EDGE_CASE_INPUT, EDGE_CASE_EXPECTED),
    (CAP_INPUT, CAP_EXPECTED),
    (KEYED_TEXT_INPUT, KEYED_TEXT_EXPECTED),
]
EXPECTED = {name: rows for _, expected in EXAMPLES for name, rows in expected.items()}


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    """Yield result futures by job name. Jobs run concurrently because query planning dominates on small tables."""
    jobs = discover_jobs()
    pool = ThreadPoolExecutor(max_workers=5)
    futures = {}
    for tables, expected in EXAMPLES:
        data_dir = write_tables(
            tmp_path_factory.mktemp("example"), item=CATALOGUE, **tables
        )
        for name in expected:
            futures[name] = pool.submit(
                lambda job, input_dir: to_tuples(job(spark, input_dir)),
                jobs[name],
                data_dir,
            )
    yield futures
    pool.shutdown(cancel_futures=True)


def count_rounded_rows(rows):
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_worked_example(found, name):
    assert count_rounded_rows(found[name].result()) == count_rounded_rows(
        EXPECTED[name]
    )
