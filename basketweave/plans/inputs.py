"""Shared loaders that build baskets and other job inputs from the retailer's tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.operators.baskets import Baskets, item_sets, row_baskets
from basketweave.operators.groups import join_lookup
from basketweave.sources.tables import read_page_views, read_products, read_sale_lines

# Default filters for the store and web reports.
REPORT_CATEGORIES = (1, 2, 3, 4)
REPORT_STORES = (1, 2, 3, 5, 8)
GIVEN_ITEMS = (9, 10, 20)

# Train/test cutoff: models are trained on data before this date and evaluated on the rest.
HISTORY_END = date(2024, 10, 1)


def id_array(ids: Sequence[int]) -> Column:
    return F.lit(list(ids)).cast("array<bigint>")


def load_ticket_baskets(spark: SparkSession, data_dir: str | None) -> Baskets:
    """Load one basket per ticket number, counting every sale line."""
    return row_baskets(read_sale_lines(spark, data_dir, "ticket", "item"), ["ticket"])


def load_ticket_item_sets(spark: SparkSession, data_dir: str | None) -> Baskets:
    """Load one basket per ticket number, with its products deduplicated."""
    return item_sets(read_sale_lines(spark, data_dir, "ticket", "item"), ["ticket"])


def load_timed_views(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Load ``viewer``, ``item`` and ``click_ts`` for page views where all three are non-null."""
    columns = ("viewer", "item", "click_ts")
    return read_page_views(spark, data_dir, *columns).select(*columns)


def filter_sales_lines(
    lines: DataFrame,
    products: DataFrame,
    categories: Sequence[int],
    stores: Sequence[int],
    *extra_columns: str
) -> DataFrame:
    """Return ``ticket``, ``item`` and ``extra_columns`` for lines in the given stores and product categories."""
    store_lines = lines.where(F.col("store").isin(list(stores))).select(
        "ticket", "item", *extra_columns
    )
    category_items = products.where(F.col("category").isin(list(categories))).select(
        "item"
    )
    return join_lookup(store_lines, category_items, ["item"], "left_semi", reread=True)


def load_categorized_lines(
    spark: SparkSession, data_dir: str | None, reread: bool = False
) -> DataFrame:
    """Load ``item``, ``ticket`` and ``category`` for sale lines where all three are non-null."""
    lines = read_sale_lines(spark, data_dir, "ticket", "item").select("ticket", "item")
    return join_lookup(
        lines,
        read_products(spark, data_dir, "category").select("item", "category"),
        ["item"],
        reread=reread,
    )


def basket_size_counts(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Count ``baskets`` by ``channel`` and size (``basket_rows``), with the minimum basket key as ``first_key``.

    Store baskets are keyed by ticket number (including null) and web baskets by signed-in viewer. n rows yield
    fewer than sqrt(2n) distinct sizes, so the result is small enough for a window function at any scale.
    """
    store = (
        read_sale_lines(spark, data_dir, "item")
        .groupBy(F.col("ticket").alias("key"))
        .count()
    )
    web = (
        read_page_views(spark, data_dir, "viewer", "item")
        .groupBy(F.col("viewer").alias("key"))
        .count()
    )
    sizes = store.withColumn("channel", F.lit("store")).unionByName(
        web.withColumn("channel", F.lit("web"))
    )
    return sizes.groupBy("channel", F.col("count").alias("basket_rows")).agg(
        F.count("*").alias("baskets"), F.min("key").alias("first_key")
    )
