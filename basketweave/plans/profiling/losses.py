"""Input row reconciliation for the store and web reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.plans.inputs import REPORT_CATEGORIES, REPORT_STORES
from basketweave.sources.tables import read_page_views, read_products, read_sale_lines


def input_loss_report(
    spark: SparkSession,
    data_dir: str | None,
    *,
    categories: Sequence[int] = REPORT_CATEGORIES,
    stores: Sequence[int] = REPORT_STORES,
) -> DataFrame:
    """Count the input rows of both reports by outcome: kept, or dropped for the first matching reason.

    Returns ``channel``, ``outcome``, ``row_count`` and ``repeated`` (how many of those rows are exact duplicates).
    """
    products = read_products(spark, data_dir).select(
        "item", "category", F.lit(True).alias("listed")
    )

    def summarize_outcomes(
        channel: str, counts: DataFrame, outcome: Column
    ) -> DataFrame:
        return (
            counts.join(products, "item", "left")
            .groupBy(F.lit(channel).alias("channel"), outcome.alias("outcome"))
            .agg(
                F.sum("row_count").alias("row_count"),
                F.sum("repeated").alias("repeated"),
            )
        )

    sale_counts = _count_rows_and_duplicates(
        read_sale_lines(spark, data_dir),
        in_store=F.col("store").isin(list(stores)),
        nulls=["store", "ticket"],
    )
    store_outcome = (
        F.when(F.isnull("item"), "null_item")
        .when(F.isnull("listed"), "unknown_item")
        .when(F.isnull("category"), "null_category")
        .when(~F.col("category").isin(list(categories)), "other_category")
        .when(F.col("no_store"), "null_store")
        .when(~F.col("in_store"), "other_store")
        .when(F.col("no_ticket"), "kept_null_ticket")
        .otherwise("kept")
    )
    view_counts = _count_rows_and_duplicates(
        read_page_views(spark, data_dir), nulls=["viewer"]
    )
    web_outcome = (
        F.when(F.col("no_viewer"), "null_user")
        .when(F.isnull("item"), "null_item")
        .when(F.isnull("listed"), "kept_unknown_item")
        .otherwise("kept")
    )
    return summarize_outcomes("store", sale_counts, store_outcome).unionByName(
        summarize_outcomes("web", view_counts, web_outcome)
    )


def _count_rows_and_duplicates(
    df: DataFrame, nulls: Sequence[str], **flags: Column
) -> DataFrame:
    """Pre-aggregate row and duplicate counts by item and flags, so best sellers don't skew the product join.

    Long strings are compared by their SHA-256 digests to avoid shuffling the full values.
    """
    flags |= {f"no_{name}": F.isnull(name) for name in nulls}
    digests = {
        name: F.when(F.octet_length(name) < 32, F.col(name).cast("binary")).otherwise(
            F.unhex(F.sha2(name, 256))
        )
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    distinct_rows = (
        df.withColumns(digests).groupBy(*df.columns).agg(F.count("*").alias("copies"))
    )
    return (
        distinct_rows.withColumns(flags)
        .groupBy("item", *flags)
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("repeated"),
        )
    )
