"""Audits for inflated co-purchase counts in the store report.

Both audits take the report's options and use exactly the lines that remain after its filters and pair cap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.caps import OverflowPolicy, PairCap, num_pairs
from basketweave.functions.ordering import order_pair_as_text
from basketweave.operators.capping import capped_baskets
from basketweave.operators.pair_counts import count_pairs
from basketweave.plans.inputs import (
    REPORT_CATEGORIES,
    REPORT_STORES,
    filter_sales_lines,
)
from basketweave.sources.tables import read_products, read_sale_lines
from basketweave.sources.workspace import snapshot


def reused_ticket_numbers(
    spark: SparkSession,
    data_dir: str | None,
    *,
    categories: Sequence[int] = REPORT_CATEGORIES,
    stores: Sequence[int] = REPORT_STORES,
    item_set_max: int = 45,
    overflow: OverflowPolicy = OverflowPolicy.WRAP,
) -> DataFrame:
    """Find ticket numbers shared by multiple sales and count the spurious pairs they produce.

    The report groups lines by ticket number, with all null tickets forming one basket. Lines from different
    stores or dates belong to separate sales; lines with a null date never count toward false pairs. Returns
    ``ticket``, its number of ``sales``, ``basket_rows``, and the ``false_pairs`` between lines of different sales.
    """
    extra_cols = ("line_number", "store", "sold_ts")
    lines = filter_sales_lines(
        read_sale_lines(spark, data_dir),
        read_products(spark, data_dir),
        categories,
        stores,
        *extra_cols,
    )
    # Store and date follow the item in the struct, so the cap retains the same products as in the report.
    tagged_lines = lines.withColumn(
        "item", F.struct("item", "store", F.to_date("sold_ts").alias("day"))
    )
    capped_entries = capped_baskets(
        tagged_lines,
        ["ticket"],
        PairCap(item_set_max, overflow),
        arrival=["line_number"],
    ).entries()
    sales = capped_entries.groupBy("ticket", "item.store", "item.day").agg(
        F.sum("copies").alias("lines")
    )
    dated_line_count = F.when(F.col("day").isNotNull(), F.col("lines"))
    ticket_stats = sales.groupBy("ticket").agg(
        F.count(dated_line_count).alias("sales"),
        F.sum("lines").alias("basket_rows"),
        (num_pairs(F.sum(dated_line_count)) - F.sum(num_pairs(dated_line_count))).alias(
            "false_pairs"
        ),
    )
    return ticket_stats.where(F.col("sales") > 1)


def pairs_inflated_by_repeats(
    spark: SparkSession,
    data_dir: str | None,
    *,
    categories: Sequence[int] = REPORT_CATEGORIES,
    stores: Sequence[int] = REPORT_STORES,
    item_set_max: int = 45,
    overflow: OverflowPolicy = OverflowPolicy.WRAP,
    count_greater: int = 49,
) -> DataFrame:
    """List the pairs that exceed the report's threshold only because of repeated scans within a ticket.

    The report pairs lines, so five scans of each of two products on one ticket count 25 times, and each product
    pairs ten times with itself. Returns ``pid1``, ``pid2``, the report's ``cnt``, the number of ``baskets``
    containing the pair, and ``most_from_one`` (the largest contribution from a single basket).
    """
    lines = filter_sales_lines(
        read_sale_lines(spark, data_dir),
        read_products(spark, data_dir),
        categories,
        stores,
        "line_number",
    )
    baskets = capped_baskets(
        lines, ["ticket"], PairCap(item_set_max, overflow), arrival=["line_number"]
    ).stored()
    reported_pairs = snapshot(count_pairs(baskets, count_greater + 1))
    pair_stats = (
        baskets.pairs_covering(reported_pairs)
        .groupBy("ticket", "low", "high")
        .agg(F.sum("weight").alias("made"))
        .groupBy("low", "high")
        .agg(
            F.sum("made").alias("cnt"),
            F.count("*").alias("baskets"),
            F.max("made").alias("most_from_one"),
        )
    )
    return order_pair_as_text(
        pair_stats.where(
            (F.col("cnt") > count_greater) & (F.col("baskets") <= count_greater)
        )
    )
