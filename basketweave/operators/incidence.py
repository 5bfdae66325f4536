"""Message passing between items and baskets. Cost is linear in the row count, and no pairs are enumerated."""

from collections.abc import Mapping
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.operators.baskets import Baskets
from basketweave.sources.workspace import (
    can_broadcast,
    broadcast_if_small,
    materialize,
    snapshot,
)

# Maximum number of items treated as hot keys. Any item beyond this cap has under 1 / _MAX_HOT_ITEMS of all entries.
_MAX_HOT_ITEMS = 20_000


class Incidence:
    """The basket-item incidence relation of item sets, cached for repeated passes within a ``with`` block.

    Narrow baskets are partitioned by key and cached so that later passes don't reshuffle them; lost partitions
    are recomputed from the materialized table. Wide baskets stay distributed. Keys must not be null.
    ``items`` holds each ``item``, its basket count (``baskets``) and the total of other items in them (``company``).
    """

    def __init__(self, baskets: Baskets):
        self.keys = list(baskets.keys)
        materialized = materialize(baskets.narrow)
        partitioned = materialized.repartition(
            settings.SHUFFLE_PARTITIONS.of(materialized), *self.keys
        )
        self._narrow = partitioned.sortWithinPartitions(*self.keys)
        self._wide, self._wide_count = None, 0
        if baskets.wide is not None:
            sizes = snapshot(
                baskets.wide.groupBy(*self.keys).agg(F.count("*").alias("size"))
            )
            self._wide = baskets.wide.join(sizes.lookup(), self.keys).select(
                *self.keys, "size", "item"
            )
            self._wide_count = sizes.rows

    def __enter__(self) -> Self:
        self._narrow.persist()
        totals = [
            F.count("*").alias("baskets"),
            F.sum(F.col("size") - 1).alias("company"),
        ]
        self.items = snapshot(self.entries().groupBy("item").agg(*totals))
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._narrow.unpersist()

    def entries(self) -> DataFrame:
        """Return one row per basket and ``item``, with the basket's keys and ``size``."""
        return (
            self._narrow_entries()
            if self._wide is None
            else self._narrow_entries().unionByName(self._wide)
        )

    def exchange(
        self, values: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Aggregate item ``values`` per basket, then sum the basket results for each ``item``.

        ``aggregates`` maps output column names to expressions; ``values`` is assumed to have about as many columns.
        If ``values`` is too large to broadcast, only its hot items are broadcast and the other entries are shuffled.
        """
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]

        def join_values(entries: DataFrame) -> DataFrame:
            if can_broadcast(values, self.items.rows, 1 + len(aggregates)):
                return entries.join(F.broadcast(values), "item")
            hot_items = F.broadcast(self._best_sellers)
            hot_joined = entries.join(
                F.broadcast(values.join(hot_items, "item", "left_semi")), "item"
            )
            return (
                entries.join(hot_items, "item", "left_anti")
                .join(values, "item")
                .unionByName(hot_joined)
            )

        def aggregate_by_basket(entries: DataFrame) -> DataFrame:
            return join_values(entries).groupBy(*self.keys).agg(*agg_exprs)

        narrow = self._narrow.join(
            aggregate_by_basket(self._narrow_entries()), self.keys
        )
        messages = narrow.select(F.explode("items").alias("item"), *aggregates)
        if self._wide is not None:
            wide = self._wide.join(
                broadcast_if_small(aggregate_by_basket(self._wide), self._wide_count),
                self.keys,
            )
            messages = messages.unionByName(wide.select("item", *aggregates))
        return messages.groupBy("item").sum(*aggregates).toDF("item", *aggregates)

    @cached_property
    def _best_sellers(self) -> DataFrame:
        hot_items = self.items.frame.where(
            F.col("baskets") > settings.BLOCK_ROWS.of(self._narrow)
        )
        return materialize(
            hot_items.orderBy(F.desc("baskets"), "item")
            .limit(_MAX_HOT_ITEMS)
            .select("item")
        )

    def _narrow_entries(self) -> DataFrame:
        return self._narrow.select(
            *self.keys, F.size("items").alias("size"), F.explode("items").alias("item")
        )
