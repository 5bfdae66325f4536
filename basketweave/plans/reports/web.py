"""Co-view reports: products that the same user viewed together with a set of target products.

Only pairs containing a target product are generated, so the cost is linear in the number of views per user.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.caps import OverflowPolicy, PairCap
from basketweave.functions.ordering import utf16_less_or_equal, order_pair_as_text
from basketweave.operators.baskets import Baskets, row_baskets
from basketweave.operators.capping import capped_baskets
from basketweave.operators.groups import prefilter_by_keys
from basketweave.operators.pair_counts import (
    rank_partners,
    count_partners,
    top_partners,
)
from basketweave.plans.inputs import GIVEN_ITEMS, id_array
from basketweave.sources.results import ResultTable
from basketweave.sources.tables import read_page_views

REPORT_ORDER = ("pid1", "cnt", "pid2")

# Sample size and match threshold for detecting best sellers. These affect only the query plan, not the result.
_PROBED_VIEWS, _BEST_SELLER_VIEWS = 1000, 5


def prefilter_views(views: DataFrame, target_items: Sequence[int]) -> DataFrame:
    """Filter out most users who never viewed a target product before any shuffle. They don't affect the report.

    The filter costs an extra scan, so it is skipped for best sellers, whose viewers account for most views.
    """
    is_target = F.col("item").isin(list(target_items))
    if (
        sum(bool(matched) for (matched,) in views.select(is_target).take(_PROBED_VIEWS))
        >= _BEST_SELLER_VIEWS
    ):
        return views
    return prefilter_by_keys(views, views.where(is_target), "viewer")


def count_pairs_by_first_item(
    baskets: Baskets, target_items: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Count the pairs whose lexicographically first item is in the array ``target_items``."""
    counts = count_partners(baskets, target_items, per).where(
        utf16_less_or_equal("item", "partner")
    )
    return counts.withColumnsRenamed({"item": "pid1", "partner": "pid2"})


def get_co_viewed_pairs(
    views: DataFrame, target_items: Sequence[int], cap: PairCap, limit: int
) -> DataFrame:
    """Return the first ``limit`` pairs whose pid1 is a target product, sorted ascending by pid1, cnt and pid2."""
    baskets = capped_baskets(
        prefilter_views(views, target_items), ["viewer"], cap, arrival=["click_ts"]
    )
    return (
        count_pairs_by_first_item(baskets, id_array(target_items))
        .orderBy(*REPORT_ORDER)
        .limit(limit)
    )


def web_pairs_viewed_together(
    spark: SparkSession,
    data_dir: str | None,
    *,
    items: Sequence[int] = GIVEN_ITEMS,
    item_set_max: int = 500,
    overflow: OverflowPolicy = OverflowPolicy.WRAP,
    limit: int = 30,
    table: str = "web_pairs_viewed_together",
    output: str | None = None,
    file_format: str = "text",
) -> DataFrame:
    """Publish up to ``limit`` co-viewed pairs whose pid1 is a target product, least frequent first per product.

    Returns the result table: ``pid1``, ``pid2`` and ``cnt``. For the most frequently co-viewed products
    regardless of position in the pair, see :func:`top_viewed_with_item`.
    """
    cap = PairCap(item_set_max, overflow)
    if limit < 0:
        raise ValueError(f"the limit must not be negative, got {limit}")
    result_table = ResultTable.at(spark, table, output, file_format)
    views = read_page_views(spark, data_dir, "viewer", "item")
    return result_table.publish(
        get_co_viewed_pairs(views, items, cap, limit), sort_by=REPORT_ORDER
    )


def top_viewed_with_item(
    spark: SparkSession,
    data_dir: str | None,
    *,
    item: int = 10,
    item_set_max: int = 4950,
    limit: int = 30,
    table: str = "top_viewed_with_item",
    output: str | None = None,
    file_format: str = "text",
) -> DataFrame:
    """Publish the products most often co-viewed with ``item``, excluding users who exceed the pair cap.

    Returns the result table: ``rnk``, ``pid`` and ``cnt``.
    """
    cap = PairCap(item_set_max, OverflowPolicy.OMIT)
    result_table = ResultTable.at(spark, table, output, file_format)
    views = prefilter_views(read_page_views(spark, data_dir, "viewer", "item"), [item])
    ranked = rank_partners(
        count_partners(capped_baskets(views, ["viewer"], cap), id_array([item])), limit
    )
    return result_table.publish(
        ranked.select("rnk", F.col("partner").alias("pid"), "cnt"), sort_by=["rnk"]
    )


def web_pairs_uncapped(
    spark: SparkSession, data_dir: str | None, *, items: Sequence[int] = GIVEN_ITEMS
) -> DataFrame:
    """Count all pairs that contain a target product in either position, with no per-user pair cap.

    Returns ``pid1``, ``pid2`` and ``cnt``.
    """
    views = prefilter_views(read_page_views(spark, data_dir, "viewer", "item"), items)
    counts = count_partners(row_baskets(views, ["viewer"]), id_array(items))
    deduplicated = counts.where(
        ~F.col("partner").isin(list(items)) | (F.col("item") <= F.col("partner"))
    )
    return order_pair_as_text(
        deduplicated.withColumnsRenamed({"item": "low", "partner": "high"})
    )


def top_viewed_with_every_item(
    spark: SparkSession,
    data_dir: str | None,
    *,
    item_set_max: int = 4950,
    limit: int = 30,
) -> DataFrame:
    """Rank the top co-viewed products for each product, excluding users who exceed the pair cap.

    Returns ``pid``, ``rnk``, ``partner`` and ``cnt``.
    """
    views = read_page_views(spark, data_dir, "viewer", "item")
    baskets = capped_baskets(
        views, ["viewer"], PairCap(item_set_max, OverflowPolicy.OMIT)
    )
    return top_partners(baskets, limit).select(
        F.col("item").alias("pid"), "rnk", "partner", "cnt"
    )
