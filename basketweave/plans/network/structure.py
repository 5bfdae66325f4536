"""Graph analysis of products linked by co-purchases or co-views."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.measures import jaccard
from basketweave.operators.baskets import item_sets
from basketweave.operators.graphs import connected_components, modularity_communities
from basketweave.operators.groups import broadcast_or_salted_join
from basketweave.operators.pair_counts import pairs_with_support
from basketweave.operators.walks import pagerank, walk_with_restart
from basketweave.plans.inputs import load_ticket_item_sets
from basketweave.sources.tables import read_page_views
from basketweave.sources.workspace import materialize, snapshot


def affinity_components(
    spark: SparkSession,
    data_dir: str | None,
    *,
    min_baskets: int = 5,
    min_similarity: float = 0.1
) -> DataFrame:
    """Find the connected components of the co-purchase graph after filtering edges by Jaccard similarity.

    Returns ``pid``, ``family`` (the component's smallest product ID), ``family_size`` and ``links`` (node degree).
    """
    edges = materialize(
        _build_copurchase_edges(spark, data_dir, min_baskets).where(
            _jaccard_similarity() >= min_similarity
        )
    )
    endpoints = edges.select(F.explode(F.array("low", "high")).alias("item"))
    degrees = endpoints.groupBy("item").agg(F.count("*").alias("links"))
    members = materialize(connected_components(edges).join(degrees, "item"))
    component_sizes = snapshot(
        members.groupBy("component").agg(F.count("*").alias("family_size"))
    )
    return broadcast_or_salted_join(
        members, component_sizes, ["component"], ["item"]
    ).select(
        F.col("item").alias("pid"),
        F.col("component").alias("family"),
        "family_size",
        "links",
    )


def item_communities(
    spark: SparkSession,
    data_dir: str | None,
    *,
    min_baskets: int = 5,
    seed_similarity: float = 0.1
) -> DataFrame:
    """Detect communities in the co-purchase graph by modularity, even when best sellers connect the whole graph.

    Seeded with the connected components of high-similarity edges. Returns ``pid``, ``strength`` and ``community``.
    """
    edges = materialize(_build_copurchase_edges(spark, data_dir, min_baskets))
    seeds = connected_components(edges.where(_jaccard_similarity() >= seed_similarity))
    return modularity_communities(
        edges.withColumnRenamed("cnt", "weight"), seeds
    ).withColumnRenamed("item", "pid")


def item_centrality(
    spark: SparkSession,
    data_dir: str | None,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-8
) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph to identify key products.

    Returns ``pid``, ``strength`` and the weighted PageRank ``score``.
    """
    return pagerank(
        load_ticket_item_sets(spark, data_dir), damping, tolerance
    ).withColumnRenamed("item", "pid")


def related_items_walk(
    spark: SparkSession,
    data_dir: str | None,
    *,
    item: int = 10,
    damping: float = 0.7,
    tolerance: float = 1e-8
) -> DataFrame:
    """Score each product's relevance to ``item`` using a random walk with restart on the co-view graph.

    Returns ``pid``, ``viewers`` and ``score``.
    """
    view_histories = item_sets(read_page_views(spark, data_dir, "viewer"), ["viewer"])
    return walk_with_restart(view_histories, item, damping, tolerance).toDF(
        "pid", "viewers", "score"
    )


def _build_copurchase_edges(
    spark: SparkSession, data_dir: str | None, min_baskets: int
) -> DataFrame:
    return pairs_with_support(
        load_ticket_item_sets(spark, data_dir).stored(), min_baskets
    )


def _jaccard_similarity() -> Column:
    return jaccard(F.col("cnt"), F.col("low_support"), F.col("high_support"))
