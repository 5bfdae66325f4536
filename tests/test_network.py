"""Check the network jobs against direct solutions of their equations."""

import random
from collections import Counter
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import numpy as np

from basketweave.operators import graphs
from basketweave.operators.graphs import connected_components
from basketweave.plans.network.structure import (
    item_centrality,
    item_communities,
    related_items_walk,
)
from basketweave.sources.workspace import get_shared_folder
from tests.support import brute_force
from tests.support.tables import (
    frame,
    get_items_by_ticket,
    to_tuples,
    view,
    get_items_by_viewer,
    write_tables,
)


def test_connected_components_on_long_chains_with_random_ids(either_session):
    nodes = random.Random(4).sample(range(-100, 1000), 300)
    edges = [tuple(sorted(nodes[i : i + 2])) for i in range(299) if i not in (0, 150)]
    actual_df = connected_components(
        frame(either_session, edges, "low bigint, high bigint")
    )
    assert sorted(to_tuples(actual_df)) == sorted(brute_force.components(edges).items())


def test_centrality_solves_the_pagerank_equations(session_and_tables):
    counts = brute_force.pair_counts(
        get_items_by_ticket(session_and_tables[1]).values()
    )
    index = {
        item: i
        for i, item in enumerate(sorted({item for pair in counts for item in pair}))
    }
    weights = np.zeros((len(index), len(index)))
    for (src, dst), count in counts.items():
        weights[index[src], index[dst]] = weights[index[dst], index[src]] = count
    strengths = weights.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * weights / strengths,
        np.full(len(index), 0.15 / len(index)),
    )

    actual = sorted(to_tuples(item_centrality(*session_and_tables)))
    assert [row[:2] for row in actual] == list(zip(index, strengths, strict=True))
    assert np.abs([row[2] for row in actual] - scores).sum() < 1e-8


def test_random_walk_with_restart_matches_direct_solution(session_and_tables):
    histories = get_items_by_viewer(session_and_tables[1]).values()
    items = sorted(set().union(*histories))
    incidence = np.array(
        [[item in history for history in histories] for item in items], dtype=float
    )
    transition_matrix = (incidence / incidence.sum(axis=0)) @ (
        incidence.T / incidence.sum(axis=1)
    )
    scores = np.linalg.solve(
        np.eye(len(items)) - 0.7 * transition_matrix,
        [0.3 * (item == 10) for item in items],
    )
    expected = [
        row
        for row in zip(items, incidence.sum(axis=1), scores, strict=True)
        if row[2] > 0
    ]

    actual = sorted(to_tuples(related_items_walk(*session_and_tables)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert (
        sum(
            abs(actual_row[2] - expected_row[2])
            for actual_row, expected_row in zip(actual, expected, strict=True)
        )
        < 1e-8
    )


def test_random_walk_includes_distant_items_and_excludes_unreachable_items(
    spark, tmp_path
):
    chain_views = [
        view(user, item) for user in range(10, 70) for item in (user, user + 1)
    ]
    data_dir = write_tables(
        tmp_path,
        web_clickstreams=[*chain_views, view(1, 500), view(1, 501), view(None, 502)],
    )
    assert sorted(
        row[0] for row in to_tuples(related_items_walk(spark, data_dir))
    ) == list(range(10, 71))
    assert related_items_walk(spark, data_dir, item=999).isEmpty()


def modularity(edges: dict, community_by_item: dict) -> tuple[float, float]:
    """Return the modularity of a community assignment and the maximum gain from merging two communities."""
    total_weight = sum(edges.values())
    edge_shares = Counter()
    strengths = Counter()
    for pair, weight in edges.items():
        edge_shares[
            tuple(sorted(community_by_item.get(item, item) for item in pair))
        ] += (weight / total_weight)
        for item in pair:
            strengths[community_by_item.get(item, item)] += weight / total_weight / 2
    gains = [
        share - 2 * strengths[src] * strengths[dst]
        for (src, dst), share in edge_shares.items()
        if src != dst
    ]
    return sum(
        edge_shares[community, community] - share**2
        for community, share in strengths.items()
    ), max(gains, default=0)


def test_communities_are_connected_locally_optimal_and_no_worse_than_component_baseline(
    session_and_tables,
):
    tickets = get_items_by_ticket(session_and_tables[1]).values()
    support = Counter(item for items in tickets for item in items)
    edges = {
        pair: count
        for pair, count in brute_force.pair_counts(tickets).items()
        if count >= 5
    }
    strong_edges = [
        (src, dst)
        for (src, dst), count in edges.items()
        if 11 * count >= support[src] + support[dst]
    ]
    strengths = Counter()
    for pair, count in edges.items():
        strengths.update(dict.fromkeys(pair, count))

    actual = to_tuples(item_communities(*session_and_tables))
    community_by_item = {item: community for item, _, community in actual}
    assert sorted(row[:2] for row in actual) == sorted(strengths.items())
    component_by_item = brute_force.components(
        pair
        for pair in edges
        if community_by_item[pair[0]] == community_by_item[pair[1]]
    )
    assert community_by_item == {
        item: component_by_item.get(item, item) for item in community_by_item
    }
    score, max_merge_gain = modularity(edges, community_by_item)
    assert score >= modularity(edges, brute_force.components(strong_edges))[0] - 1e-12
    assert max_merge_gain <= 1e-12


def test_long_chain_with_increasing_weights_needs_few_iterations_and_scratch_tables(
    spark,
):
    def count_scratch_tables():
        return len(
            list(
                Path(urlparse(get_shared_folder(spark)).path).glob(
                    "basketweave/scratch-*"
                )
            )
        )

    edges = {(node, node + 1): 1000 + node for node in range(999)}
    edges_df = frame(
        spark,
        [(*pair, weight) for pair, weight in edges.items()],
        "low bigint, high bigint, weight bigint",
    )
    initial_table_count = count_scratch_tables()
    with mock.patch.object(
        graphs, "_gainful_merges", side_effect=graphs._gainful_merges
    ) as merge_spy:
        actual = to_tuples(
            graphs.modularity_communities(
                edges_df, frame(spark, [], "item bigint, component bigint")
            )
        )
    assert (
        merge_spy.call_count <= 36 and count_scratch_tables() - initial_table_count <= 3
    )
    score, max_merge_gain = modularity(
        edges, {item: community for item, _, community in actual}
    )
    assert score > 0.9 and max_merge_gain <= 1e-12
