"""Product embeddings and basket segments learned from sales tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.operators.embedding import embed_items
from basketweave.operators.groups import join_lookup
from basketweave.operators.segments import refine_segments
from basketweave.plans.inputs import (
    load_categorized_lines,
    id_array,
    load_ticket_item_sets,
)
from basketweave.sources.workspace import materialize, snapshot


def item_vectors(
    spark: SparkSession,
    data_dir: str | None,
    *,
    dimensions: int = 32,
    passes: int = 2,
    min_baskets: int = 5
) -> DataFrame:
    """Learn product embeddings in which co-purchased products are close together.

    Returns ``pid``, ``baskets`` and the unit-length ``embedding``.
    """
    embeddings = embed_items(load_ticket_item_sets(spark, data_dir), dimensions, passes)
    return embeddings.where(F.col("support") >= min_baskets).toDF(
        "pid", "baskets", "embedding"
    )


def basket_segments(
    spark: SparkSession, data_dir: str | None, *, segments: int = 8
) -> DataFrame:
    """Cluster tickets into segments by their category shares.

    Tickets with identical shares are clustered as one weighted point, and clusters are initialized by dominant
    category. Returns ``ticket``, ``item_count``, ``segment`` and the squared ``distance`` to the centroid.
    """
    feature_cols = ["axes", "shares"]
    tickets = materialize(
        _compute_category_shares(load_categorized_lines(spark, data_dir))
    )
    profiles = snapshot(
        tickets.groupBy(*feature_cols).agg(F.count("*").alias("weight"))
    )

    dominant_category = F.col("axes")[
        F.array_position("shares", F.array_max("shares")) - 1
    ]
    category_counts = profiles.frame.groupBy(dominant_category.alias("category")).agg(
        F.sum("weight").alias("tickets")
    )
    top_categories = [
        row.category
        for row in category_counts.orderBy(F.desc("tickets"), "category").take(
            segments - 1
        )
    ]
    # array_position returns 0 when there is no match, so all other dominant categories share one extra segment.
    initial_segment = F.array_position(
        id_array(top_categories), dominant_category
    ).cast("int")

    assignments = join_lookup(
        tickets, refine_segments(profiles, initial_segment, segments), feature_cols
    )
    return assignments.select("ticket", "item_count", "segment", "distance")


def _compute_category_shares(lines: DataFrame) -> DataFrame:
    """Return each ticket's categories (``axes``) and their ``shares`` of its ``item_count`` distinct products."""
    category_counts = lines.groupBy("ticket", "category").agg(
        F.count_distinct("item").alias("items")
    )
    tickets = category_counts.groupBy("ticket").agg(
        F.sum("items").alias("item_count"),
        F.sort_array(F.collect_list(F.struct("category", "items"))).alias("mix"),
    )
    shares = F.transform("mix.items", lambda count: count / F.col("item_count"))
    return tickets.select(
        "ticket",
        "item_count",
        F.col("mix.category").alias("axes"),
        shares.alias("shares"),
    )
