"""Random walk scores for items that co-occur in baskets.

Pairs are never materialized: each step sums the item values per basket and propagates the sum back to the items,
which is linear in the row count regardless of basket size. Both walks are reversible, so their fixed points solve
symmetric positive definite systems, and the conjugate gradient method needs a fraction of the iterations that
power iteration would.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.operators.baskets import Baskets
from basketweave.operators.graphs import connected_components
from basketweave.operators.groups import broadcast_or_salted_join
from basketweave.operators.incidence import Incidence
from basketweave.sources.workspace import (
    Snapshot,
    broadcast_if_small,
    materialize,
    snapshot,
)

_MAX_ITERATIONS = 500


def pagerank(baskets: Baskets, damping: float, tolerance: float) -> DataFrame:
    """Compute PageRank over item sets, weighting each edge by the number of baskets its two items share.

    Returns ``item``, ``strength`` and ``score`` for items that co-occur with another item. The L1 error of the
    scores is at most ``tolerance``.
    """
    # A basket's sum includes the item itself; the second term of the diagonal cancels that contribution.
    diagonal = F.col("scale") + damping * F.col("baskets")
    with Incidence(baskets.without_singles()) as incidence:
        items = snapshot(
            incidence.items.frame.withColumnRenamed("company", "scale").where(
                F.col("scale") > 0
            )
        )
        restart = F.lit((1 - damping) / max(items.rows, 1))
        scores = _solve_linear_system(
            incidence,
            items,
            diagonal,
            restart,
            damping * F.sum("value"),
            tolerance * (1 - damping),
        )
    return scores.withColumnRenamed("scale", "strength")


def walk_with_restart(
    baskets: Baskets, seed_item: int, damping: float, tolerance: float
) -> DataFrame:
    """Score an item-basket-item random walk that restarts at ``seed_item`` with probability ``1 - damping``.

    Returns ``item``, its number of ``baskets``, and ``score`` for all items reachable from ``seed_item``.
    The L1 error of the scores is at most ``tolerance``.
    """
    restart = F.when(F.col("item") == seed_item, 1 - damping).otherwise(0.0)
    with Incidence(baskets) as incidence:
        items = snapshot(
            incidence.items.frame.select("item", F.col("baskets").alias("scale"))
        )
        scores = _solve_linear_system(
            incidence,
            items,
            F.col("scale"),
            restart,
            damping * F.avg("value"),
            tolerance * (1 - damping),
        )
        return _filter_reachable(incidence, scores, seed_item).withColumnRenamed(
            "scale", "baskets"
        )


def _solve_linear_system(
    incidence: Incidence,
    items: Snapshot,
    diagonal: Column,
    restart: Column,
    basket_agg: Column,
    max_residual: float,
) -> DataFrame:
    """Solve ``diagonal * x - inflow(x) = restart`` and return ``item``, ``scale`` and ``score = scale * x``.

    ``basket_agg`` aggregates ``value`` over a basket's items, and an item's inflow is its sum over the item's baskets.
    Uses the Chronopoulos and Gear (1989) variant of the conjugate gradient method, preconditioned by ``scale``.
    Its inner products can be computed while the vectors are written, so each iteration is a single query.
    """
    residual = F.col("residual")
    matvec = F.col("image")
    scaled_residual = residual / F.col("scale")
    zeros = dict.fromkeys(["x", "direction", "direction_image"], F.lit(0.0))
    state = items.frame.withColumns(
        {"diagonal": diagonal, "residual": restart, **zeros}
    )
    checkpoint = items
    prev_gamma = None
    prev_step_size = None
    for _ in range(_MAX_ITERATIONS):
        values = state.select("item", scaled_residual.alias("value"))
        inflow_df = incidence.exchange(values, {"inflow": basket_agg}).join(
            broadcast_if_small(state, items.rows), "item"
        )
        checkpoint = checkpoint.replaced_by(
            inflow_df.select(
                *state.columns,
                (F.col("diagonal") * scaled_residual - F.col("inflow")).alias("image"),
            ),
            energy=F.sum(residual * scaled_residual),
            curvature=F.sum(matvec * scaled_residual),
            error=F.sum(F.abs(residual)),
        )
        if not checkpoint.rows or checkpoint.measures["error"] <= max_residual:
            score = F.greatest(F.col("scale") * F.col("x") + residual, F.lit(0.0))
            return checkpoint.frame.select("item", "scale", score.alias("score"))

        gamma = checkpoint.measures["energy"]
        curvature = checkpoint.measures["curvature"]
        beta = gamma / prev_gamma if prev_gamma else 0.0
        step_size = gamma / (
            curvature - (beta * gamma / prev_step_size if beta else 0.0)
        )
        prev_gamma, prev_step_size = gamma, step_size
        direction = scaled_residual + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        updates = {
            "x": F.col("x") + step_size * direction,
            "residual": residual - step_size * direction_matvec,
            "direction": direction,
            "direction_image": direction_matvec,
        }
        state = checkpoint.frame.withColumns(updates).drop("image")
    raise RuntimeError(
        f"the scores did not reach the tolerance in {_MAX_ITERATIONS} passes"
    )


def _filter_reachable(
    incidence: Incidence, scores: DataFrame, seed_item: int
) -> DataFrame:
    """Filter ``scores`` to items reachable from ``seed_item``, including distant items whose score is still zero.

    Items with a positive score are all reachable, so they are contracted into one node to shrink the search.
    """
    unscored = snapshot(
        scores.where(F.col("score") == 0).select("item", F.col("item").alias("node"))
    )
    if not unscored.rows:
        return scores
    nodes = broadcast_or_salted_join(
        incidence.entries(), unscored, ["item"], incidence.keys, "left"
    ).fillna({"node": seed_item})
    nodes = materialize(nodes.select(*incidence.keys, "node").distinct())
    basket_stats = nodes.groupBy(*incidence.keys).agg(
        F.min("node").alias("low"), F.count("*").alias("nodes")
    )
    multi_node_baskets = snapshot(basket_stats.where(F.col("nodes") > 1))
    edges = broadcast_or_salted_join(
        nodes, multi_node_baskets, incidence.keys, ["node"]
    ).select("low", F.col("node").alias("high"))
    components = materialize(
        connected_components(edges.where(F.col("low") < F.col("high")).distinct())
    )
    seed_component = components.where(F.col("item") == seed_item).select("component")
    reachable_items = components.join(F.broadcast(seed_component), "component").select(
        "item", F.lit(True).alias("far")
    )
    return (
        scores.join(reachable_items, "item", "left")
        .where((F.col("score") > 0) | F.col("far"))
        .drop("far")
    )
