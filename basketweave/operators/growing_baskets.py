"""Incrementally updated baskets that are permanently retracted once they exceed the size limit.

Each step records the items it adds to each basket. The delta of any count over the baskets can then be
computed from the changed baskets alone: their count after the step minus their count before it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketweave.operators.baskets import Baskets, baskets_from_arrays
from basketweave.operators.sequencing import top_k


def collect_additions(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Return each basket's keys and an ``items`` array of the items that ``df`` adds to it.

    At most ``max_rows + 1`` items are collected, which is enough to detect that a basket exceeds the limit.
    """
    capped = top_k(df.select(*keys, "item"), keys, ["item"], max_rows + 1)
    return capped.groupBy(*keys).agg(F.collect_list("item").alias("items"))


def changed_baskets(
    history: DataFrame, key: str, start_step: int, max_rows: int
) -> Baskets:
    """Return the baskets changed by each ``step`` from ``start_step`` on: ``sign`` 1 for the new state, -1 for the old.

    ``history`` holds all :func:`collect_additions` output for those baskets so far, with a ``step`` column.
    A basket is excluded once it has more than ``max_rows`` rows.
    """
    window = (
        Window.partitionBy(key)
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    size_before = F.sum(F.size("items")).over(window) - F.size("items")

    def build_state(sign: int, items: Column) -> Column:
        return F.struct(F.lit(sign).alias("sign"), items.alias("items"))

    states = F.array(
        build_state(1, F.col("_after")),
        build_state(-1, F.slice("_after", 1, F.col("_before").cast("int"))),
    )
    changes = (
        history.withColumn("_before", size_before)
        .where(F.col("_before") <= max_rows)
        .withColumn("_after", F.flatten(F.collect_list("items").over(window)))
        .where(F.col("step") >= start_step)
        .select(key, "step", F.inline(states))
        .where(F.size("items").between(1, max_rows))
    )
    return baskets_from_arrays(changes, [key, "step", "sign"], max_rows)
