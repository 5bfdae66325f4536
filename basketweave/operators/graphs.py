"""Graph clustering over an undirected edge list stored as pairs ``low < high``.

Both algorithms use iterative graph contraction: merge nodes, then relabel the edges. The graph shrinks
with every iteration, and each iteration's snapshot replaces the previous one, so losing an executor
only requires recomputing one iteration.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.functions.measures import exact_product
from basketweave.functions.ordering import symmetrize_pairs
from basketweave.operators.groups import broadcast_or_salted_join
from basketweave.operators.pair_counts import with_item_columns
from basketweave.operators.sequencing import with_running_total
from basketweave.sources.workspace import Snapshot, broadcast_if_small, snapshot


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``item`` in ``edges`` with its ``component``, identified by the component's smallest item.

    Every node merges into its smallest neighbour, and merge chains are resolved by pointer jumping,
    so the number of iterations is logarithmic even for long chains.
    """
    remaining = snapshot(edges.select("low", "high"))
    labels = remaining.frame.select(
        F.explode(F.array("low", "high")).alias("item")
    ).distinct()
    labels = labels.withColumn("component", F.col("item"))
    stale_snapshots = []
    while remaining.rows:
        merges = _compress_paths(
            remaining.frame.groupBy(F.col("high").alias("node")).agg(
                F.min("low").alias("into")
            )
        )
        new_labels = snapshot(_relabel_nodes(labels, "component", merges))
        cross_edges = _relabel_edges(remaining.frame, merges).where(
            F.col("low") != F.col("high")
        )
        remaining = remaining.replaced_by(cross_edges.distinct())
        for table in (merges, *stale_snapshots):
            table.release()
        labels = new_labels.frame
        stale_snapshots = [new_labels]
    return labels


def modularity_communities(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each ``item`` in ``edges`` with its ``strength`` and ``community``, identified by its smallest member.

    ``edges`` must have a ``weight`` column. Communities are initialized from ``seeds`` (``item``, ``component``),
    with all other items as singletons, and adjacent communities are merged while modularity increases. The
    result's modularity is at least that of the seeds, and merging any two communities cannot improve it.
    """
    graph = snapshot(edges.select("low", "high", "weight"), total=F.sum("weight"))
    total_strength = 2 * (graph.measures["total"] or 0)
    members = snapshot(
        _compute_strengths(graph.frame).withColumn("group", F.col("item"))
    )
    merges = snapshot(
        seeds.select(F.col("item").alias("node"), F.col("component").alias("into"))
    )
    for iteration in itertools.count():
        members = members.replaced_by(_relabel_nodes(members.frame, "group", merges))
        contracted = (
            _relabel_edges(graph.frame, merges)
            .groupBy("low", "high")
            .agg(F.sum("weight").alias("weight"))
        )
        graph = graph.replaced_by(contracted)
        merges.release()
        if (merges := _gainful_merges(graph.frame, total_strength, iteration)) is None:
            break
    labels = snapshot(
        members.frame.groupBy("group").agg(F.min("item").alias("community"))
    )
    return broadcast_or_salted_join(members.frame, labels, ["group"], ["item"]).select(
        "item", "strength", "community"
    )


def _gainful_merges(
    between: DataFrame, total_strength: int, turn: int
) -> Snapshot | None:
    """Return merges that each increase modularity and can be applied together, or None if there are none.

    ``between`` holds the edges of the contracted graph. Each community proposes merging into the neighbour with
    the highest modularity gain; for mutual proposals, only the one from the lower-strength community is kept.
    A pseudo-random coin flip, seeded by the iteration number ``turn``, decides whether a merge target drops its
    own proposal to accept incoming ones, so proposal chains shrink by a constant fraction. Each accepted merge
    lowers the gain of the next, so candidates are accepted in descending order of edge weight over strength,
    as long as the gain stays positive with all earlier candidates included.
    """
    weight = F.col("weight")
    item_strength = F.col("item_strength")
    partner_strength = F.col("partner_strength")
    scaled_weight = exact_product(weight, F.lit(total_strength))
    strengths = snapshot(_compute_strengths(between))
    cross_edges = with_item_columns(
        between.where(F.col("low") != F.col("high")), strengths, stored=True
    )
    gain = scaled_weight - exact_product(F.col("low_strength"), F.col("high_strength"))
    # Both endpoints rank an edge identically, so the only possible cycles are mutual proposals over the same edge.
    priority = F.struct(
        gain.alias("gain"), F.xxhash64("low", "high").alias("draw"), "low", "high"
    )
    candidate_edges = symmetrize_pairs(
        cross_edges.where(gain > 0).withColumn("merit", priority)
    )
    best_edge = F.max_by(
        F.struct(item_strength, "item", "partner", weight, partner_strength), "merit"
    )
    best_edges = candidate_edges.groupBy("item").agg(best_edge.alias("best"))
    by_edge = best_edges.groupBy(
        F.least("item", "best.partner"), F.greatest("item", "best.partner")
    )
    proposals = strengths.replaced_by(
        by_edge.agg(F.min("best").alias("best")).select("best.*")
    )
    if not proposals.rows:
        proposals.release()
        return None

    pinned = (
        proposals.lookup()
        .select(F.col("partner").alias("item"))
        .where(F.xxhash64(F.lit(turn), "item") > 0)
    )
    outgoing = proposals.frame.join(pinned, "item", "left_anti")
    unavailable_targets = broadcast_if_small(
        outgoing.select(F.col("item").alias("partner")), proposals.rows
    )
    eligible = outgoing.join(unavailable_targets, "partner", "left_anti")
    ranked = with_running_total(
        eligible,
        ["partner"],
        [F.desc(weight / item_strength), "item"],
        item_strength,
        at_most=proposals.rows,
    )
    accepted = ranked.where(
        scaled_weight
        > exact_product(
            item_strength, partner_strength + F.col("running_total") - item_strength
        )
    )
    return proposals.replaced_by(
        accepted.select(F.col("item").alias("node"), F.col("partner").alias("into"))
    )


def _compute_strengths(edges: DataFrame) -> DataFrame:
    """Compute each item's strength (weighted degree). A self-loop within a merged community counts twice."""
    endpoints = edges.select(F.explode(F.array("low", "high")).alias("item"), "weight")
    return endpoints.groupBy("item").agg(F.sum("weight").alias("strength"))


def _compress_paths(merges: DataFrame) -> Snapshot:
    """Map every ``node`` to the root of its merge chain by pointer jumping, doubling the distance each iteration."""
    current = snapshot(merges)
    while True:
        jumped = _relabel_nodes(
            current.frame.select("node", "into", F.col("into").alias("before")),
            "into",
            current,
        )
        current = current.replaced_by(
            jumped, moved=F.count_if(F.col("into") != F.col("before"))
        )
        if not current.measures["moved"]:
            return current


def _relabel_nodes(frame: DataFrame, column: str, merges: Snapshot) -> DataFrame:
    """Replace the nodes in ``column`` with their merge targets, avoiding skew on high-degree nodes."""
    targets = merges.select(F.col("node").alias(column), F.col("into").alias("_into"))
    joined = broadcast_or_salted_join(frame, targets, [column], frame.columns, "left")
    return joined.withColumn(column, F.coalesce("_into", column)).select(frame.columns)


def _relabel_edges(edges: DataFrame, merges: Snapshot) -> DataFrame:
    relabelled = _relabel_nodes(_relabel_nodes(edges, "low", merges), "high", merges)
    return relabelled.withColumns(
        {"low": F.least("low", "high"), "high": F.greatest("low", "high")}
    )
