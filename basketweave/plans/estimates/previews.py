"""Approximations with documented error that are cheaper to compute than the full pair table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.caps import num_pairs
from basketweave.functions.measures import jaccard
from basketweave.functions.ordering import order_pair_as_text
from basketweave.operators.baskets import item_sets
from basketweave.operators.groups import join_lookup
from basketweave.operators.pair_counts import (
    count_pairs,
    aggregate_frequent_pairs,
    jaccard_threshold_candidates,
    drop_rare_items,
)
from basketweave.plans.inputs import load_ticket_baskets
from basketweave.sources.results import write_parquet
from basketweave.sources.tables import read_page_views, read_sale_lines
from basketweave.sources.workspace import make_unique_path, materialize, snapshot

# HyperLogLog sketches with 2^14 registers have a standard error below 1% and stay compact at low cardinality.
_SKETCH_BITS = 14


def approx_pair_customers(
    spark: SparkSession, data_dir: str | None, *, min_purchases: int = 50
) -> DataFrame:
    """Estimate the number of distinct customers who bought each frequent pair together.

    Customer IDs are aggregated into HyperLogLog sketches instead of being shuffled. Returns ``pid1``, ``pid2``,
    the exact ``purchases`` and the estimated ``customers``.
    """
    purchases = item_sets(
        read_sale_lines(spark, data_dir, "ticket", "customer"), ["ticket", "customer"]
    ).stored()
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("customer", _SKETCH_BITS))
    counts = aggregate_frequent_pairs(
        purchases, min_purchases, customers=F.least(estimate, F.count("*"))
    )
    return order_pair_as_text(counts.withColumnRenamed("cnt", "purchases"))


def approx_heavy_pairs(
    spark: SparkSession, data_dir: str | None, *, one_in: int = 10_000
) -> DataFrame:
    """Find heavy hitters: pairs that account for at least ``1 / one_in`` of all pairs sold.

    At most ``2 * one_in`` products can appear in such pairs, regardless of catalogue size. Counting
    only those takes bounded space, like a sketch, but gives exact results. Returns ``pid1``, ``pid2``,
    ``cnt`` and ``total_pairs``.
    """
    tickets = load_ticket_baskets(spark, data_dir).stored()
    total_pairs = tickets.sizes().agg(F.sum(num_pairs(F.col("size")))).first()[0] or 0
    min_count = max(1, -(-total_pairs // one_in))
    heavy_hitters = count_pairs(drop_rare_items(tickets, min_count), min_count)
    return order_pair_as_text(heavy_hitters).withColumn(
        "total_pairs", F.lit(total_pairs).cast("bigint")
    )


def approx_similar_items(
    spark: SparkSession,
    data_dir: str | None,
    *,
    min_viewers: int = 10,
    min_similarity: float = 0.3,
) -> DataFrame:
    """Find product pairs with similar viewer sets, without capping any user's history.

    The required overlap grows with the size of the viewer sets, which prunes the most active users from
    candidate generation without missing any pair. Returns ``pid1``, ``pid2`` and the Jaccard ``similarity``.
    """
    views = read_page_views(spark, data_dir, "viewer", "item").select("viewer", "item")
    viewer_counts = views.groupBy("item").agg(
        F.count_distinct("viewer").alias("support")
    )
    frequent_items = snapshot(viewer_counts.where(F.col("support") >= min_viewers))
    histories = item_sets(
        join_lookup(views, frequent_items.frame, ["item"], "left_semi", reread=True),
        ["viewer"],
    )
    candidates = jaccard_threshold_candidates(histories, frequent_items, min_similarity)
    similarity = jaccard(F.col("cnt"), F.col("low_support"), F.col("high_support"))
    similar_pairs = candidates.where(similarity >= min_similarity)
    return order_pair_as_text(
        similar_pairs.select("low", "high", similarity.alias("similarity"))
    )


def sampled_pair_counts(
    spark: SparkSession,
    data_dir: str | None,
    *,
    one_in: int = 10,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Estimate pair counts from a deterministic sample of whole tickets, and write the sampled ticket numbers.

    Tickets are sampled by hashing the ticket number, before any shuffle. Returns ``pid1``, ``pid2``, the scaled
    ``estimate`` and the number of ``sampled_baskets``.
    """
    uniform_hash = F.xxhash64(F.lit(seed), "ticket") / 2.0**64 + 0.5
    sample = item_sets(
        read_sale_lines(spark, data_dir, "ticket").where(uniform_hash <= 1 / one_in),
        ["ticket"],
    ).stored()
    sampled_ids = write_parquet(
        sample.sizes().select("ticket"),
        output or make_unique_path(spark, "sampled_tickets"),
    )
    return order_pair_as_text(count_pairs(sample)).select(
        "pid1",
        "pid2",
        (F.col("cnt") * one_in).alias("estimate"),
        F.lit(sampled_ids.count()).cast("bigint").alias("sampled_baskets"),
    )


def approx_distinct_pairs(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Estimate the number of distinct pairs sold per store and chain-wide, to size result tables.

    Pairs are aggregated into sketches map-side, so they are never shuffled. Returns ``scope``, ``store_sk``,
    the exact ``baskets`` and the estimated ``distinct_pairs``.
    """
    tickets = item_sets(
        read_sale_lines(spark, data_dir, "ticket", "store"), ["ticket", "store"]
    ).stored()
    sketch = F.hll_sketch_agg(F.xxhash64("low", "high"), _SKETCH_BITS).alias("sketch")
    basket_counts = tickets.sizes().groupBy("store").agg(F.count("*").alias("baskets"))
    store_sketches = materialize(
        basket_counts.join(
            tickets.pairs().groupBy("store").agg(sketch), "store", "left"
        )
    )

    per_store = store_sketches.select(
        F.lit("store").alias("scope"),
        F.col("store").alias("store_sk"),
        "baskets",
        F.zeroifnull(F.hll_sketch_estimate("sketch")).alias("distinct_pairs"),
    )
    chain_totals = store_sketches.groupBy(F.lit("all").alias("scope")).agg(
        F.sum("baskets").alias("baskets"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_pairs"),
    )
    return per_store.unionByName(chain_totals, allowMissingColumns=True)
