"""Check the ML jobs' row-level invariants and their accuracy on unseen data."""

import json
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from basketweave.plans.models.representations import basket_segments, item_vectors
from tests.support import brute_force
from tests.support.tables import (
    run_duckdb_query,
    sale,
    read_text_files,
    get_items_by_ticket,
    to_tuples,
    write_tables,
)


def roc_auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels, dtype=bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def read_report(report_dir) -> dict:
    [[line]] = read_text_files(report_dir)
    return json.loads(line)


def test_co_purchased_items_have_similar_unit_vectors(session_and_tables, sample_dir):
    tickets = get_items_by_ticket(session_and_tables[1]).values()
    support = Counter(item for items in tickets for item in items)
    actual = sorted(to_tuples(item_vectors(*session_and_tables)))
    assert [row[:2] for row in actual] == sorted(
        entry for entry in support.items() if entry[1] >= 5
    )
    vectors = np.array([row[2] for row in actual])
    assert vectors.shape[1] == 32 and np.allclose(
        np.linalg.norm(vectors, axis=1), 1, atol=1e-3
    )

    if session_and_tables[1] == sample_dir:
        incidence = np.array(
            [[row[0] in items for items in tickets] for row in actual], dtype=float
        )
        cooccurrence = incidence @ incidence.T
        item_counts = incidence.sum(axis=1)
        positive_mask = (
            (cooccurrence >= 5)
            & (11 * cooccurrence >= item_counts[:, None] + item_counts)
            & ~np.eye(len(actual), dtype=bool)
        )
        eval_mask = positive_mask | (cooccurrence == 0)
        assert (
            roc_auc((vectors @ vectors.T)[eval_mask], positive_mask[eval_mask]) >= 0.9
        )


def spread(profiles: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the squared distance from each profile to each cluster centroid."""
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    return ((profiles[:, None] - centroids) ** 2).sum(axis=2)


def test_segments_converge_and_are_no_worse_than_dominant_category_baseline(
    session_and_tables,
):
    data_dir = session_and_tables[1]
    category_by_item = dict(
        to_tuples(
            run_duckdb_query(data_dir, "SELECT i_item_sk, i_category_id FROM item")
        )
    )
    category_rows = [
        (key[0], category_by_item.get(item))
        for key, items in get_items_by_ticket(data_dir).items()
        for item in items
    ]
    categories_by_ticket = dict(sorted(brute_force.group_by_key(category_rows).items()))
    all_categories = sorted(set().union(*categories_by_ticket.values()))
    profiles = np.array(
        [
            [
                categories.count(category) / len(categories)
                for category in all_categories
            ]
            for categories in categories_by_ticket.values()
        ]
    )

    actual = sorted(to_tuples(basket_segments(*session_and_tables)))
    assert [row[:2] for row in actual] == [
        (ticket, len(categories)) for ticket, categories in categories_by_ticket.items()
    ]
    labels = np.array([row[2] for row in actual])
    distances = np.array([row[3] for row in actual])
    assert set(labels) == set(range(8))
    assert len(set(zip(map(tuple, profiles), labels, strict=True))) == len(
        set(map(tuple, profiles))
    )
    assert np.allclose(
        distances, np.choose(labels, spread(profiles, labels).T), rtol=0, atol=1e-9
    )
    assert np.mean(distances <= spread(profiles, labels).min(axis=1) + 1e-9) >= 0.95

    dominant_categories = profiles.argmax(axis=1)
    top_categories = [
        category for category, _ in Counter(sorted(dominant_categories)).most_common(7)
    ]
    baseline_labels = np.array(
        [
            top_categories.index(category) if category in top_categories else 7
            for category in dominant_categories
        ]
    )
    assert (
        distances.sum()
        <= np.choose(baseline_labels, spread(profiles, baseline_labels).T).sum() + 1e-9
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_assigns_one_segment_per_profile_when_profiles_are_few(spark, tmp_path, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    item_rows = [(item, item, None, None, None) for item in (1, 2)]
    sales = [
        sale(ticket, item)
        for ticket, items in enumerate([[1], [1, 1], [2], [1, 2]])
        for item in items
    ]
    actual = sorted(
        to_tuples(
            basket_segments(
                session, write_tables(tmp_path, item=item_rows, store_sales=sales)
            )
        )
    )
    assert actual[0][2] == actual[1][2] and len({row[2] for row in actual}) == 3
    assert [row[3] for row in actual] == pytest.approx([0] * 4, abs=1e-12)
