"""Co-purchase counts broken down by category, store, month, revenue, returns and channel."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.caps import num_pairs
from basketweave.functions.clock import start_of_month
from basketweave.functions.measures import exact_product
from basketweave.functions.ordering import order_pair_as_text
from basketweave.operators.baskets import item_sets
from basketweave.operators.groups import join_lookup
from basketweave.operators.pair_counts import count_pairs, top_pairs, with_pair_counts
from basketweave.plans.inputs import load_categorized_lines
from basketweave.sources.tables import (
    read_page_views,
    read_returned_lines,
    read_sale_lines,
)
from basketweave.sources.workspace import snapshot


def category_pair_counts(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Count co-purchased category pairs for aisle and promotion planning.

    Each ticket is first aggregated to line counts per category. Returns ``category1``, ``category2``, the
    number of line pairs ``cnt``, and the number of ``baskets`` with at least one such pair.
    """
    lines = load_categorized_lines(spark, data_dir, reread=True)
    tickets = item_sets(
        lines.select("ticket", F.col("category").alias("item")),
        ["ticket"],
        detail=F.count("*"),
    )
    low_lines = F.col("low_detail")
    high_lines = F.col("high_detail")
    pair_count = F.when(F.col("low") == F.col("high"), num_pairs(low_lines)).otherwise(
        low_lines * high_lines
    )
    pairs = tickets.pairs(with_self=True).where(pair_count > 0)
    counts = pairs.groupBy("low", "high").agg(
        F.sum(pair_count).alias("cnt"), F.count("*").alias("baskets")
    )
    return order_pair_as_text(counts, "category1", "category2")


def top_pairs_per_store(
    spark: SparkSession, data_dir: str | None, *, limit: int = 10
) -> DataFrame:
    """List each store's most frequent pairs alongside their chain-wide counts.

    Returns ``store_sk``, ``rnk``, ``pid1``, ``pid2``, ``baskets`` and ``chain_baskets``.
    """
    tickets = item_sets(
        read_sale_lines(spark, data_dir, "ticket", "store"), ["ticket", "store"]
    ).stored()
    natural_order = {"low": F.least("pid1", "pid2"), "high": F.greatest("pid1", "pid2")}
    top_store_pairs = snapshot(
        top_pairs(tickets, limit, per=["store"]).withColumns(natural_order)
    )
    return with_pair_counts(top_store_pairs, tickets, "chain_baskets").select(
        F.col("store").alias("store_sk"),
        "rnk",
        "pid1",
        "pid2",
        F.col("cnt").alias("baskets"),
        "chain_baskets",
    )


def rising_pairs(
    spark: SparkSession, data_dir: str | None, *, min_baskets: int = 5, growth: int = 2
) -> DataFrame:
    """Find pairs whose share of a month's tickets is at least ``growth`` times their share in the previous month.

    Returns ``sold_month``, ``pid1``, ``pid2``, ``baskets`` and ``previous_baskets``.
    """
    lines = read_sale_lines(spark, data_dir, "ticket", "sold_ts").withColumn(
        "month", start_of_month("sold_ts")
    )
    tickets = item_sets(lines, ["ticket", "month"]).stored()
    monthly_totals = snapshot(tickets.sizes().groupBy("month").count()).lookup()

    # Look up each frequent pair in the previous month's baskets.
    frequent_pairs = count_pairs(tickets, min_baskets, per=["month"]).withColumnRenamed(
        "month", "sold_month"
    )
    candidates = snapshot(
        frequent_pairs.withColumn("month", F.add_months("sold_month", -1))
    )
    month_over_month = (
        with_pair_counts(candidates, tickets, "previous_baskets", per=["month"])
        .join(monthly_totals.toDF("sold_month", "total"), "sold_month")
        .join(monthly_totals.toDF("month", "previous_total"), "month")
    )
    target_count = growth * F.col("previous_baskets")
    is_rising = exact_product(F.col("cnt"), F.col("previous_total")) >= exact_product(
        target_count, F.col("total")
    )
    rising = month_over_month.where(is_rising).withColumnRenamed("cnt", "baskets")
    return order_pair_as_text(
        rising.select("sold_month", "low", "high", "baskets", "previous_baskets")
    )


def pair_revenue(
    spark: SparkSession, data_dir: str | None, *, min_baskets: int = 50
) -> DataFrame:
    """Sum the revenue of each product in a frequent pair over the tickets that contain both.

    Returns ``pid1``, ``pid2``, ``baskets``, ``revenue1``, ``revenue2`` and the combined ``units``.
    """
    sales_totals = F.struct(
        F.zeroifnull(F.sum((F.col("net_paid") * 100).cast("bigint"))).alias("cents"),
        F.zeroifnull(F.sum("quantity")).alias("units"),
    )
    tickets = item_sets(
        read_sale_lines(spark, data_dir, "ticket"), ["ticket"], detail=sales_totals
    )
    sums = {
        "low_cents": F.col("low_detail.cents"),
        "high_cents": F.col("high_detail.cents"),
        "units": F.col("low_detail.units") + F.col("high_detail.units"),
    }

    def cents_to_amount(cents_col: str) -> Column:
        return (F.col(cents_col).cast("decimal(19,0)") / 100).cast("decimal(19,2)")

    return order_pair_as_text(count_pairs(tickets, min_baskets, sums=sums)).select(
        "pid1",
        "pid2",
        F.col("cnt").alias("baskets"),
        cents_to_amount("cents1").alias("revenue1"),
        cents_to_amount("cents2").alias("revenue2"),
        "units",
    )


def pairs_net_of_returns(
    spark: SparkSession, data_dir: str | None, *, min_baskets: int = 50
) -> DataFrame:
    """Count how often neither, one or both products of each frequent pair are returned.

    Returns ``pid1``, ``pid2``, ``baskets``, ``kept_both``, ``returned_first``, ``returned_second`` and
    ``returned_both``.
    """
    join_keys = ["ticket", "item"]
    returns = (
        read_returned_lines(spark, data_dir, *join_keys)
        .select(*join_keys)
        .distinct()
        .withColumn("back", F.lit(1))
    )
    lines = join_lookup(
        read_sale_lines(spark, data_dir, *join_keys).select(*join_keys),
        returns,
        join_keys,
        "left",
        reread=True,
    )
    tickets = item_sets(lines, ["ticket"], detail=F.zeroifnull(F.max("back")))
    low = F.col("low_detail")
    high = F.col("high_detail")
    sums = {
        "low_only": low * (1 - high),
        "high_only": high * (1 - low),
        "returned_both": low * high,
    }
    return order_pair_as_text(count_pairs(tickets, min_baskets, sums=sums)).select(
        "pid1",
        "pid2",
        F.col("cnt").alias("baskets"),
        (F.col("cnt") - F.col("only1") - F.col("only2") - F.col("returned_both")).alias(
            "kept_both"
        ),
        F.col("only1").alias("returned_first"),
        F.col("only2").alias("returned_second"),
        "returned_both",
    )


def store_web_pair_comparison(
    spark: SparkSession, data_dir: str | None, *, min_baskets: int = 50
) -> DataFrame:
    """Compare co-purchase and co-view counts to distinguish complements from substitutes that are only co-viewed.

    Returns ``pid1``, ``pid2``, ``tickets``, ``users`` and ``frequent_in`` (``store``, ``web`` or ``both``).
    """
    sales = read_sale_lines(spark, data_dir, "ticket").select(
        F.col("ticket").alias("key"), "item", F.lit(0).alias("web")
    )
    views = read_page_views(spark, data_dir, "viewer").select(
        F.col("viewer").alias("key"), "item", F.lit(1).alias("web")
    )
    baskets = item_sets(sales.unionByName(views), ["key", "web"])
    # A pair that is frequent in either channel is also frequent in their union, so one aggregation finds them all.
    counts = count_pairs(baskets, min_baskets, sums={"users": F.col("web")})
    frequent_in_store = F.col("tickets") >= min_baskets
    frequent_on_web = F.col("users") >= min_baskets
    channel = (
        F.when(frequent_in_store & frequent_on_web, "both")
        .when(frequent_in_store, "store")
        .otherwise("web")
    )
    return order_pair_as_text(
        counts.withColumn("tickets", F.col("cnt") - F.col("users"))
        .where(frequent_in_store | frequent_on_web)
        .select("low", "high", "tickets", "users", channel.alias("frequent_in"))
    )
