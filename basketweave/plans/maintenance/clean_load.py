"""Load the raw point-of-sale feed into a validated, deduplicated basket table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.operators.groups import join_lookup
from basketweave.sources.results import write_parquet, write_report
from basketweave.sources.tables import read_products, read_table, with_short_names
from basketweave.sources.workspace import make_unique_path, materialize

_TRIP_KEYS = ["sold_date", "store_sk", "ticket"]


def clean_basket_load(
    spark: SparkSession, data_dir: str | None, *, output: str | None = None
) -> DataFrame:
    """Quarantine invalid sales rows, deduplicate re-sent lines, and separate trips that share a ticket number.

    A trip is keyed by date, store and ticket number; its customer is set only if it has exactly one distinct
    customer ID. Each run overwrites the ``baskets`` and ``quarantine`` tables and the row count ``report`` under
    ``output``, and fails if the counts don't reconcile with the input. Returns one row per trip and product:
    ``sold_date``, ``store_sk``, ``ticket``, ``pid``, ``category_id``, ``customer_sk``, ``line_count``,
    ``copies_dropped``, ``units`` and ``net_paid``.
    """
    output_dir = output or make_unique_path(spark, "clean_baskets")
    raw = read_table(spark, data_dir, "store_sales")
    sales = with_short_names(raw)
    products = read_products(spark, data_dir).select(
        "item", "category", F.lit(True).alias("listed")
    )
    null_checks = [
        F.when(F.isnull(name), f"null_{name}")
        for name in ("ticket", "store", "sold_ts", "item")
    ]
    reject_reason = F.coalesce(*null_checks, F.when(F.isnull("listed"), "unknown_item"))
    validated = join_lookup(sales, products, ["item"], "left", reread=True).withColumn(
        "reason", reject_reason
    )

    invalid = (
        validated.where(F.col("reason").isNotNull())
        .select(*sales.columns, "reason")
        .toDF(*raw.columns, "reason")
    )
    quarantine = write_parquet(invalid, f"{output_dir}/quarantine")
    valid = (
        validated.where(F.isnull("reason"))
        .select(*sales.columns, "category")
        .drop("loaded_ts")
    )
    baskets = write_parquet(_aggregate_trip_items(valid), f"{output_dir}/baskets")

    kept_count, duplicate_count = baskets.agg(
        *[F.zeroifnull(F.sum(name)) for name in ("line_count", "copies_dropped")]
    ).first()
    row_counts = {
        "kept": kept_count,
        "dropped": duplicate_count,
        "quarantined": quarantine.count(),
    }
    write_report(spark, row_counts, f"{output_dir}/report")
    if sum(row_counts.values()) != (input_count := raw.count()):
        raise RuntimeError(
            f"{row_counts} doesn't add up to the {input_count} input rows"
        )
    return baskets


def _aggregate_trip_items(valid_lines: DataFrame) -> DataFrame:
    deduplicated = valid_lines.groupBy(*valid_lines.columns).agg(
        F.count("*").alias("copies")
    )
    renamed = deduplicated.withColumnsRenamed(
        {"store": "store_sk", "item": "pid", "category": "category_id"}
    )
    totals = {
        "line_count": F.count("*"),
        "copies_dropped": F.sum(F.col("copies") - 1),
        "units": F.zeroifnull(F.sum("quantity")),
        "net_paid": F.zeroifnull(F.sum("net_paid")).cast("decimal(19,2)"),
    }
    customer_bounds = {
        "lowest_card": F.min("customer"),
        "highest_card": F.max("customer"),
    }
    items = materialize(
        renamed.withColumn("sold_date", F.to_date("sold_ts"))
        .groupBy(*_TRIP_KEYS, "pid", "category_id")
        .agg(
            *[
                aggregate.alias(name)
                for name, aggregate in (totals | customer_bounds).items()
            ]
        )
    )
    unique_customer = F.when(
        F.min("lowest_card") == F.max("highest_card"), F.min("lowest_card")
    )
    customers = (
        items.groupBy(*_TRIP_KEYS).agg(unique_customer.alias("customer_sk")).dropna()
    )
    return join_lookup(items, customers, _TRIP_KEYS, "left").select(
        *_TRIP_KEYS, "pid", "category_id", "customer_sk", *totals
    )
