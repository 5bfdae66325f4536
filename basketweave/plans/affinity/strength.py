"""Product association metrics beyond raw co-occurrence counts. Each product is counted once per ticket."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions import measures
from basketweave.functions.ordering import symmetrize_pairs, order_pair_as_text
from basketweave.operators.pair_counts import (
    jaccard_top_k_candidates,
    pairs_with_support,
)
from basketweave.operators.sequencing import top_k
from basketweave.plans.inputs import load_ticket_item_sets


def pair_association_rules(
    spark: SparkSession,
    data_dir: str | None,
    *,
    min_baskets: int = 5,
    min_confidence: float = 0.2
) -> DataFrame:
    """Mine association rules A -> B that meet the minimum basket count and confidence.

    Returns ``antecedent``, ``consequent``, ``baskets``, ``support``, ``confidence`` and ``lift``.
    """
    tickets = load_ticket_item_sets(spark, data_dir).stored()
    total = F.lit(tickets.sizes().count())
    pair_count = F.col("cnt")
    item_support = F.col("item_support")
    partner_support = F.col("partner_support")
    rules = symmetrize_pairs(pairs_with_support(tickets, min_baskets)).select(
        F.col("item").alias("antecedent"),
        F.col("partner").alias("consequent"),
        pair_count.alias("baskets"),
        (pair_count / total).alias("support"),
        (pair_count / item_support).alias("confidence"),
        measures.lift(pair_count, item_support, partner_support, total).alias("lift"),
    )
    return rules.where(F.col("confidence") >= min_confidence)


def pair_significance(
    spark: SparkSession,
    data_dir: str | None,
    *,
    min_baskets: int = 5,
    min_g_score: float = 10.83
) -> DataFrame:
    """Find pairs that are co-purchased significantly more often than expected under independence.

    The default threshold is the G-test critical value at the 0.1% level. Returns ``pid1``, ``pid2``,
    ``baskets``, the ``expected`` count and ``g_score``.
    """
    tickets = load_ticket_item_sets(spark, data_dir).stored()
    total = F.lit(tickets.sizes().count())
    pair_count = F.col("cnt")
    low_support = F.col("low_support")
    high_support = F.col("high_support")
    scored = (
        pairs_with_support(tickets, min_baskets)
        .where(
            measures.exact_product(pair_count, total)
            > measures.exact_product(low_support, high_support)
        )
        .select(
            "low",
            "high",
            pair_count.alias("baskets"),
            measures.expected_together(low_support, high_support, total).alias(
                "expected"
            ),
            measures.g_score(pair_count, low_support, high_support, total).alias(
                "g_score"
            ),
        )
    )
    return order_pair_as_text(scored.where(F.col("g_score") >= min_g_score))


def similar_items_top_k(
    spark: SparkSession, data_dir: str | None, *, min_baskets: int = 2, limit: int = 10
) -> DataFrame:
    """Build each product's "frequently bought together" list, ranked by Jaccard similarity over tickets.

    Returns ``pid``, ``rnk``, ``partner``, ``baskets`` and ``similarity``.
    """
    pairs = symmetrize_pairs(
        jaccard_top_k_candidates(
            load_ticket_item_sets(spark, data_dir).stored(), limit, min_baskets
        )
    )
    similarity = measures.jaccard(
        F.col("cnt"), F.col("item_support"), F.col("partner_support")
    )
    scored = pairs.select(
        F.col("item").alias("pid"),
        "partner",
        F.col("cnt").alias("baskets"),
        similarity.alias("similarity"),
    )
    top_partners = top_k(
        scored, ["pid"], [F.desc("similarity"), F.desc("baskets"), "partner"], limit
    )
    return top_partners.select("pid", "rnk", "partner", "baskets", "similarity")
