"""The store report and its variants, which count products co-purchased on the same ticket."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.caps import OverflowPolicy, PairCap
from basketweave.functions.ordering import order_pair_as_text
from basketweave.operators.baskets import item_sets
from basketweave.operators.capping import capped_baskets
from basketweave.operators.pair_counts import (
    count_pairs,
    aggregate_frequent_pairs,
    top_pairs,
)
from basketweave.plans.inputs import (
    REPORT_CATEGORIES,
    REPORT_STORES,
    filter_sales_lines,
    load_ticket_baskets,
)
from basketweave.sources.results import ResultTable
from basketweave.sources.tables import read_products, read_sale_lines
from basketweave.sources.workspace import make_unique_path, materialize, snapshot


def count_frequent_ticket_pairs(
    lines: DataFrame, cap: PairCap, count_greater: int
) -> DataFrame:
    """Count pairs after applying ``cap`` to each ticket, and keep those with a count above ``count_greater``.

    Lines are ordered by line number and are not deduplicated. Lines with a null ticket form a single basket.
    """
    baskets = capped_baskets(lines, ["ticket"], cap, arrival=["line_number"])
    return order_pair_as_text(count_pairs(baskets, min_count=count_greater + 1))


def store_pairs_sold_together(
    spark: SparkSession,
    data_dir: str | None,
    *,
    categories: Sequence[int] = REPORT_CATEGORIES,
    stores: Sequence[int] = REPORT_STORES,
    item_set_max: int = 45,
    overflow: OverflowPolicy = OverflowPolicy.WRAP,
    count_greater: int = 49,
    table: str = "store_pairs_sold_together",
    output: str | None = None,
    file_format: str = "text",
) -> DataFrame:
    """Publish frequently co-purchased product pairs for the given stores and categories.

    Returns the result table: ``pid1``, ``pid2`` and ``cnt``, sorted by pid1, cnt and pid2 in each file.
    """
    cap = PairCap(item_set_max, overflow)
    result_table = ResultTable.at(spark, table, output, file_format)
    lines = filter_sales_lines(
        read_sale_lines(spark, data_dir),
        read_products(spark, data_dir),
        categories,
        stores,
        "line_number",
    )
    return result_table.publish(
        count_frequent_ticket_pairs(lines, cap, count_greater),
        sort_by=["pid1", "cnt", "pid2"],
    )


def store_pairs_by_customers(
    spark: SparkSession,
    data_dir: str | None,
    *,
    categories: Sequence[int] = REPORT_CATEGORIES,
    stores: Sequence[int] = REPORT_STORES,
    min_customers: int = 50,
    table: str = "store_pairs_by_customers",
    output: str | None = None,
    file_format: str = "text",
) -> DataFrame:
    """Publish pairs bought by at least ``min_customers`` distinct customers, so one repeat buyer can't skew results.

    A purchase is keyed by ticket number and customer. Returns ``pid1``, ``pid2``, ``customers`` and ``purchases``.
    """
    result_table = ResultTable.at(spark, table, output, file_format)
    customer_lines = read_sale_lines(spark, data_dir, "ticket", "customer")
    lines = filter_sales_lines(
        customer_lines, read_products(spark, data_dir), categories, stores, "customer"
    )
    purchases = item_sets(lines, ["ticket", "customer"]).stored()
    # A pair has no more customers than purchases, so only frequent pairs need the distinct count.
    counts = aggregate_frequent_pairs(
        purchases, min_customers, customers=F.count_distinct("customer")
    )
    frequent_pairs = order_pair_as_text(
        counts.where(F.col("customers") >= min_customers)
    ).withColumnRenamed("cnt", "purchases")
    return result_table.publish(
        frequent_pairs.select("pid1", "pid2", "customers", "purchases"),
        sort_by=["pid1", "pid2"],
    )


def store_pairs_omit_oversize(
    spark: SparkSession, data_dir: str | None, *, item_set_max: int = 500
) -> DataFrame:
    """Count pairs across all stores, dropping any ticket that exceeds the pair cap.

    Returns ``pid1``, ``pid2`` and ``cnt``.
    """
    return count_frequent_ticket_pairs(
        read_sale_lines(spark, data_dir),
        PairCap(item_set_max, OverflowPolicy.OMIT),
        count_greater=0,
    )


def top_store_pairs(
    spark: SparkSession, data_dir: str | None, *, limit: int = 100
) -> DataFrame:
    """Rank the most frequently co-purchased pairs and add product names where available.

    Returns ``rnk``, ``pid1``, ``pid2``, ``cnt``, ``name1`` and ``name2``.
    """
    ranked_pairs = snapshot(top_pairs(load_ticket_baskets(spark, data_dir), limit))
    item_ids = ranked_pairs.lookup().select(
        F.explode(F.array("pid1", "pid2")).alias("item")
    )
    product_names = (
        read_products(spark, data_dir)
        .join(item_ids, "item", "left_semi")
        .select("item", "name")
    )
    return (
        ranked_pairs.frame.join(product_names.toDF("pid1", "name1"), "pid1", "left")
        .join(product_names.toDF("pid2", "name2"), "pid2", "left")
        .select("rnk", "pid1", "pid2", "cnt", "name1", "name2")
    )


def result_table_formats(
    spark: SparkSession,
    data_dir: str | None,
    *,
    formats: Sequence[str] = ("text", "parquet", "orc"),
    thresholds: Sequence[int] = (9, 49),
    output: str | None = None,
) -> DataFrame:
    """Publish frequent pairs across all stores in several file formats, once for each threshold in order.

    Pairs are counted only once, and each threshold overwrites the previous one's output.
    Returns the final table contents: ``fmt``, ``pid1``, ``pid2`` and ``cnt``.
    """
    output_dir = output or make_unique_path(spark, "frequent_pairs")
    tables = [
        ResultTable(f"frequent_pairs_{fmt}", f"{output_dir}/{fmt}", fmt)
        for fmt in formats
    ]
    counts = materialize(
        order_pair_as_text(
            count_pairs(load_ticket_baskets(spark, data_dir), min(thresholds) + 1)
        )
    )
    for threshold in thresholds:
        for table in tables:
            table.publish(
                counts.where(F.col("cnt") > threshold), sort_by=["pid1", "cnt", "pid2"]
            )
    result_dfs = [
        spark.table(table.name).select(F.lit(table.file_format).alias("fmt"), "*")
        for table in tables
    ]
    return reduce(DataFrame.unionByName, result_dfs)


def result_table_conversion(
    spark: SparkSession,
    data_dir: str | None,
    *,
    formats: Sequence[str] = ("sequencefile", "avro", "json"),
    count_greater: int = 49,
    output: str | None = None,
) -> DataFrame:
    """Publish frequent pairs across all stores as text, then convert the files to other formats without recounting.

    The job fails if the converted rows don't match the published rows. Returns the contents of the converted files:
    ``fmt``, ``pid1``, ``pid2`` and ``cnt``.
    """
    output_dir = output or make_unique_path(spark, "converted_pairs")
    tables = [
        ResultTable(f"converted_pairs_{fmt}", f"{output_dir}/{fmt}", fmt)
        for fmt in formats
    ]
    counts = order_pair_as_text(
        count_pairs(load_ticket_baskets(spark, data_dir), count_greater + 1)
    )
    published = ResultTable("published_pairs", f"{output_dir}/published").publish(
        counts, sort_by=["pid1", "cnt", "pid2"]
    )
    result_dfs = [
        table.copy_of(published).select(F.lit(table.file_format).alias("fmt"), "*")
        for table in tables
    ]
    return reduce(DataFrame.unionByName, result_dfs)
