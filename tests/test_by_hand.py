"""Boundary tests for thresholds, caps and time limits, with hand-computed expected results."""

import json
from datetime import timedelta
from decimal import Decimal

from basketweave.plans.affinity.strength import (
    pair_association_rules,
    similar_items_top_k,
)
from basketweave.plans.browsing.journeys import (
    next_view_transitions,
    session_view_pairs,
    viewed_then_bought,
)
from basketweave.plans.maintenance.clean_load import clean_basket_load
from basketweave.plans.profiling.caps import pair_budget_caps
from basketweave.plans.profiling.distortions import (
    pairs_inflated_by_repeats,
    reused_ticket_numbers,
)
from basketweave.plans.reports.store import (
    store_pairs_by_customers,
    store_pairs_sold_together,
)
from basketweave.plans.reports.web import (
    top_viewed_with_item,
    web_pairs_viewed_together,
)
from tests.support.tables import (
    NOON,
    sale,
    count_text_lines,
    tickets,
    to_tuples,
    view,
    write_tables,
)

CATALOGUE = [(item, 1, "", "", None) for item in range(20)]
TICK = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)
WEEK = timedelta(hours=168)


def test_store_report_requires_count_of_50_and_groups_null_tickets_into_one_basket(
    spark, tmp_path
):
    sales = (
        tickets([None, *range(49)], [9, 10])
        + tickets(range(100, 149), [1, 2])
        + tickets([200], [1, 2], store=4)
    )
    actual = store_pairs_sold_together(
        spark, write_tables(tmp_path, store_sales=sales, item=CATALOGUE)
    )
    assert to_tuples(actual) == [(10, 9, 50)]


def test_customer_report_requires_50_distinct_customers(spark, tmp_path):
    sales = [sale(n, item, customer=n) for n in range(50) for item in (1, 2)]
    sales += [sale(n + 50, item, customer=n % 49) for n in range(50) for item in (3, 4)]
    actual = store_pairs_by_customers(
        spark, write_tables(tmp_path, store_sales=sales, item=CATALOGUE)
    )
    assert to_tuples(actual) == [(1, 2, 50, 50)]


def test_basket_resets_on_33rd_view_and_null_timestamps_sort_last(spark, tmp_path):
    views = [view(1, 10, NOON + n * TICK) for n in range(34)] + [
        view(1, 9, None),
        view(2, 9),
        view(2, 100),
    ]
    assert to_tuples(
        web_pairs_viewed_together(spark, write_tables(tmp_path, web_clickstreams=views))
    ) == [(10, 9, 1)]


def test_gap_of_exactly_30_minutes_does_not_split_session(spark, tmp_path):
    timestamps = [NOON, NOON + HALF_HOUR, NOON + 2 * HALF_HOUR + TICK]
    data_dir = write_tables(
        tmp_path,
        web_clickstreams=[
            view(1, item, clicked_at) for item, clicked_at in enumerate(timestamps)
        ],
    )
    assert to_tuples(session_view_pairs(spark, data_dir, min_sessions=1)) == [
        (0, 1, 1, 1)
    ]
    assert to_tuples(next_view_transitions(spark, data_dir)) == [(0, 1, 1, 1.0)]


def test_view_to_purchase_window_is_exactly_one_week(spark, tmp_path):
    lags = [timedelta(0), TICK, WEEK, WEEK + TICK]
    sales = [
        sale(1, item, customer=user, sold=NOON + lag)
        for user in range(60)
        for item, lag in enumerate(lags)
    ]
    data_dir = write_tables(
        tmp_path,
        store_sales=sales,
        web_clickstreams=[view(user, 9) for user in range(60)],
    )
    assert sorted(
        row[:3] for row in to_tuples(viewed_then_bought(spark, data_dir))
    ) == [(9, 1, 60), (9, 2, 60)]


def test_min_confidence_is_inclusive_and_similarity_ties_break_on_smaller_item_id(
    spark, tmp_path
):
    sales = (
        tickets(range(5), [1, 9, 10])
        + tickets(range(5, 25), [1])
        + tickets(range(25, 46), [9, 10])
    )
    data_dir = write_tables(tmp_path, store_sales=sales)
    assert sorted(
        row[:3] for row in to_tuples(pair_association_rules(spark, data_dir))
    ) == [
        (1, 9, 5),
        (1, 10, 5),
        (9, 10, 26),
        (10, 9, 26),
    ]
    assert min(to_tuples(similar_items_top_k(spark, data_dir, limit=1))) == (
        1,
        1,
        9,
        5,
        5 / 46,
    )


def test_budget_cap_is_highest_value_that_excludes_next_basket_size(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, store_sales=tickets(range(10), [1, 2]) + tickets([10], range(10))
    )
    actual = pair_budget_caps(spark, data_dir, pairs_per_row=[0, 1, 2])
    assert sorted(to_tuples(actual)) == [
        ("store", 1, 9, 44, 10, 1),
        ("store", 2, None, None, 55, 0),
    ]


def test_audits_use_only_rows_retained_by_report(spark, tmp_path):
    first_visit = tickets([None], range(14))
    second_visit = tickets([None], [5] * 18, store=2)[14:]
    sales = (
        first_visit
        + second_visit
        + tickets([1, 2], [7] * 10)
        + tickets([3, 4], [8] * 10, store=4)
    )
    data_dir = write_tables(tmp_path, store_sales=sales, item=CATALOGUE)
    assert to_tuples(reused_ticket_numbers(spark, data_dir)) == [(None, 2, 7, 12)]
    assert to_tuples(pairs_inflated_by_repeats(spark, data_dir)) == [(7, 7, 90, 2, 45)]


def test_audits_are_consistent_with_report_on_sample_data(spark, sample_dir):
    inflated_pairs = {
        row[:3] for row in to_tuples(pairs_inflated_by_repeats(spark, sample_dir))
    }
    assert inflated_pairs and inflated_pairs <= set(
        to_tuples(store_pairs_sold_together(spark, sample_dir))
    )
    assert (
        0
        < max(row[3] for row in to_tuples(reused_ticket_numbers(spark, sample_dir)))
        <= 45
    )


def test_clean_load_reconciles_row_counts_and_overwrites_previous_output(
    spark, tmp_path
):
    invalid_sales = {
        "null_ticket": sale(None, 1),
        "null_store": sale(1, 1, store=None),
        "unknown_item": sale(1, 404),
    }
    valid_sales = [
        sale(1, 1),
        sale(1, 1, loaded=NOON + 9 * WEEK),
        sale(1, 1, line=2, customer=7),
    ]
    valid_sales += [sale(1, 1, customer=customer, store=2) for customer in (7, 8)]
    for sales in ([sale(9, 9), sale(9, None)], [*valid_sales, *invalid_sales.values()]):
        data_dir = write_tables(tmp_path / "data", store_sales=sales, item=CATALOGUE)
        actual = clean_basket_load(spark, data_dir, output=str(tmp_path / "out"))
    assert sorted(to_tuples(actual)) == [
        (NOON.date(), 1, 1, 1, 1, 7, 2, 1, 2, Decimal(2)),
        (NOON.date(), 2, 1, 1, 1, None, 2, 0, 2, Decimal(2)),
    ]
    assert {
        row[-1]: row[:-1]
        for row in to_tuples(spark.read.parquet(f"{tmp_path}/out/quarantine"))
    } == invalid_sales
    [report] = count_text_lines(tmp_path / "out" / "report")
    assert json.loads(report) == {"kept": 4, "dropped": 1, "quarantined": 3}
