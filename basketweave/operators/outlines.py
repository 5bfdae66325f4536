"""Basket representations that are linear in basket size. Numeric items are sorted as decimal strings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.baskets import Baskets, row_baskets
from basketweave.operators.groups import join_groups
from basketweave.operators.sequencing import repeat_rows
from basketweave.sources.workspace import snapshot


def item_lists(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per basket: keys, ``basket_rows``, distinct ``item_count`` and comma-separated ``item_list``.

    The list is a single value, so it must fit in one row. Wide baskets are first reduced to per-item counts
    in a distributed aggregation, and the string is only built in the final step.
    """
    baskets = _build_string_baskets(df, keys)
    narrow_lists = baskets.narrow.select(
        *keys,
        F.size("items").cast("bigint").alias("basket_rows"),
        F.size(F.array_distinct("items")).cast("bigint").alias("item_count"),
        F.array_join("items", ",").alias("item_list"),
    )
    if baskets.wide is None:
        return narrow_lists
    item_runs = F.transform(
        F.sort_array(F.collect_list(F.struct("item", "copies"))),
        lambda entry: F.concat(
            F.repeat(F.concat(entry["item"], F.lit(",")), entry["copies"] - 1),
            entry["item"],
        ),
    )
    return narrow_lists.unionByName(
        baskets.wide.groupBy(*keys).agg(
            F.sum("copies").alias("basket_rows"),
            F.count("*").alias("item_count"),
            F.array_join(item_runs, ",").alias("item_list"),
        )
    )


def star_pairs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pair one occurrence of each basket's first item (``pid1``) with the item in every other row (``pid2``)."""
    baskets = _build_string_baskets(df, keys)
    other_items = F.explode(F.slice("items", 2, F.size("items")))
    pairs = baskets.narrow.select(
        *keys, F.col("items")[0].alias("pid1"), other_items.alias("pid2")
    )
    if baskets.wide is not None:
        first_items = snapshot(
            baskets.wide.groupBy(*keys).agg(F.min("item").alias("pid1"))
        ).lookup()
        wide_pairs = join_groups(
            baskets.wide.withColumnRenamed("item", "pid2"), first_items, keys
        )
        repeat_count = F.col("copies") - (F.col("pid1") == F.col("pid2")).cast("bigint")
        pairs = pairs.unionByName(
            repeat_rows(wide_pairs.where(repeat_count > 0), repeat_count).select(
                *pairs.columns
            )
        )
    item_type = df.schema["item"].dataType
    return pairs.select(
        *keys, F.col("pid1").cast(item_type), F.col("pid2").cast(item_type)
    )


def _build_string_baskets(df: DataFrame, keys: Sequence[str]) -> Baskets:
    return row_baskets(df.select(*keys, F.col("item").cast("string")), keys)
