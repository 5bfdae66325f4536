"""Product selection for bundle offers and promotional leaflets."""

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions.ordering import order_pair_as_text
from basketweave.operators.greedy import greedy_cover, greedy_matching
from basketweave.operators.pair_counts import count_pairs
from basketweave.plans.inputs import load_ticket_item_sets
from basketweave.sources.tables import read_sale_lines


def exclusive_bundles(
    spark: SparkSession, data_dir: str | None, *, min_baskets: int = 5
) -> DataFrame:
    """Select disjoint two-product bundles across the catalogue by greedy matching, most frequent pairs first.

    Returns ``pid1``, ``pid2`` and the number of ``baskets`` that contain both.
    """
    candidates = order_pair_as_text(
        count_pairs(load_ticket_item_sets(spark, data_dir), min_baskets)
    )
    return greedy_matching(candidates).withColumnRenamed("cnt", "baskets")


def widest_reach_items(
    spark: SparkSession, data_dir: str | None, *, limit: int = 30
) -> DataFrame:
    """Select leaflet products by greedy maximum coverage: each adds the most customers not yet covered.

    Returns ``rnk``, ``pid``, its total ``customers``, its ``new_customers`` and the running total ``reached``.
    """
    purchases = read_sale_lines(spark, data_dir, "customer", "item").withColumnRenamed(
        "customer", "person"
    )
    return greedy_cover(purchases, limit).toDF(
        "rnk", "pid", "customers", "new_customers", "reached"
    )
