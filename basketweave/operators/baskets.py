"""Group rows into baskets by key and generate their item pairs.

Input rows have key columns and an ``item`` column. Rows with a null item are ignored, and rows with a
null key form a basket like any other.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.functions.caps import num_pairs
from basketweave.operators.groups import (
    GROUP_ROWS,
    join_groups,
    split_and_count_pairs,
    prefilter_by_keys,
)
from basketweave.operators.tallies import choose_task_count
from basketweave.operators.wide_baskets import WideBaskets
from basketweave.sources.workspace import Snapshot, materialize, snapshot


@dataclass(frozen=True)
class Baskets:
    """A collection of baskets, each held in one of two representations depending on its size.

    ``narrow`` has one row per normal-sized basket: the keys, the sorted array ``items`` and, if the items
    have details, the parallel array ``details``. Its pairs are generated by exploding arrays, without a join.
    ``wide`` holds the cells of all other baskets (see :class:`WideBaskets`); it is None if there are none.
    ``narrow_pairs`` is the estimated pair count of the narrow baskets, or 0 if unknown. It only affects task sizing.
    """

    keys: tuple[str, ...]
    narrow: DataFrame
    wide: DataFrame | None = None
    narrow_pairs: int = 0

    @property
    def has_details(self) -> bool:
        return "details" in self.narrow.columns

    def stored(self) -> "Baskets":
        """Materialize the narrow baskets, for callers that scan them more than once."""
        return replace(self, narrow=materialize(self.narrow))

    def measured(self) -> "Baskets":
        """Materialize like :meth:`stored`, computing the exact ``narrow_pairs`` in the same pass."""
        materialized = snapshot(
            self.narrow,
            pairs=F.zeroifnull(F.sum(num_pairs(F.size("items").cast("bigint")))),
        )
        return replace(
            self, narrow=materialized.frame, narrow_pairs=materialized.measures["pairs"]
        )

    def where(self, condition: Column) -> "Baskets":
        """Return the baskets whose keys satisfy ``condition``."""
        wide = None if self.wide is None else self.wide.where(condition)
        return Baskets(self.keys, self.narrow.where(condition), wide, self.narrow_pairs)

    def with_key(self, name: str, value: Column) -> "Baskets":
        """Add a key column derived from the existing keys."""
        wide = None if self.wide is None else self.wide.withColumn(name, value)
        return Baskets(
            (*self.keys, name),
            self.narrow.withColumn(name, value),
            wide,
            self.narrow_pairs,
        )

    def dealt_to(self, num_partitions: int | None) -> "Baskets":
        """Repartition the narrow baskets by key. Does nothing if ``num_partitions`` is None."""
        return (
            self
            if num_partitions is None
            else replace(
                self, narrow=self.narrow.repartition(num_partitions, *self.keys)
            )
        )

    def only_narrow(self) -> "Baskets":
        return replace(self, wide=None)

    def without_singles(self) -> "Baskets":
        """Drop the narrow baskets that are too small to form a pair."""
        return replace(self, narrow=self.narrow.where(F.size("items") > 1))

    def sizes(self) -> DataFrame:
        """Return one row per basket with its keys and ``size``."""
        sizes = self.narrow.select(
            *self.keys, F.size("items").cast("bigint").alias("size")
        )
        if self.wide is None:
            return sizes
        return sizes.unionByName(
            self.wide.groupBy(*self.keys).agg(F.sum("copies").alias("size"))
        )

    def entries(self) -> DataFrame:
        """Explode the baskets into rows of keys, ``item``, ``copies`` and, if present, ``detail``."""
        entries = self.narrow.select("*", F.posexplode("items").alias("_at", "item"))
        details = (
            [F.col("details")[F.col("_at")].alias("detail")] if self.has_details else []
        )
        entries = entries.select(
            *self.keys, "item", F.lit(1).cast("bigint").alias("copies"), *details
        )
        return (
            entries
            if self.wide is None
            else entries.unionByName(self.wide.drop(GROUP_ROWS))
        )

    def pairs(self, with_self: bool = False) -> DataFrame:
        """Generate all unordered pairs of entries in each basket: keys, ``low <= high``, and ``weight``.

        Each row represents ``weight`` identical pairs. Details appear as ``low_detail`` and ``high_detail``.
        ``with_self`` adds a row of weight 0 that pairs each entry with itself.
        """
        start_offset = 0 if with_self else 1
        later_items = F.slice("items", F.col("_at") + 1 + start_offset, F.size("items"))
        distance = F.col("_after") + start_offset
        columns = [
            "low",
            "high",
            ((distance > 0) if with_self else F.lit(1)).cast("bigint").alias("weight"),
        ]
        if self.has_details:
            columns.append(F.col("details")[F.col("_at")].alias("low_detail"))
            columns.append(
                F.col("details")[F.col("_at") + distance].alias("high_detail")
            )
        pairs = (
            self.narrow.select("*", F.posexplode("items").alias("_at", "low"))
            .select("*", F.posexplode(later_items).alias("_after", "high"))
            .select(*self.keys, *columns)
        )
        if self.wide is None:
            return pairs
        return pairs.unionByName(WideBaskets(self.wide, self.keys).pairs(with_self))

    def pairs_covering(self, candidates: Snapshot) -> DataFrame:
        """Return rows of :meth:`pairs` that include every occurrence of the distinct pairs in ``candidates``.

        ``candidates`` has ``low`` and ``high``; any basket keys among its columns are part of the join key. Wide
        baskets are probed for these pairs only. Narrow pairs are filtered exactly if ``candidates`` can be
        broadcast, and otherwise by a bitmap that allows false positives. Neither filter requires a shuffle.
        """
        shared_keys = [key for key in self.keys if key in candidates.frame.columns]
        join_keys = [*shared_keys, "low", "high"]
        pairs = self.only_narrow().pairs()
        if candidates.is_small():
            pairs = join_groups(
                pairs, candidates.lookup().select(*join_keys), join_keys, "left_semi"
            )
        else:
            pairs = prefilter_by_keys(pairs, candidates.frame, *join_keys)
        if self.wide is None:
            return pairs
        return pairs.unionByName(
            WideBaskets(self.wide, self.keys, shared_keys).holding(
                candidates.frame.select(*join_keys)
            )
        )

    def partners_of(self, query_items: Column) -> DataFrame:
        """Return the pairs with an item in the array ``query_items``: keys, ``item``, ``partner`` and ``weight``.

        The cost is linear in the basket size. A pair of two different query items appears in both
        directions; duplicates of a query item pair with each other once.
        """
        other_items = F.array_remove("items", F.col("item"))
        copies = F.col("_copies")
        partners = F.when(
            copies > 1, F.array_append("_others", F.col("item"))
        ).otherwise(F.col("_others"))
        weight = F.when(F.col("item") == F.col("partner"), num_pairs(copies)).otherwise(
            copies
        )
        pairs = (
            self.narrow.withColumn(
                "item", F.explode(F.array_intersect("items", query_items))
            )
            .withColumn("_others", other_items)
            .withColumn("_copies", F.size("items") - F.size("_others"))
            .withColumn("partner", F.explode(partners))
            .select(*self.keys, "item", "partner", weight.alias("weight"))
        )
        if self.wide is None:
            return pairs
        return pairs.unionByName(
            WideBaskets(self.wide, self.keys).partners_of(query_items)
        )


def split_by_width(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None, int]:
    """Drop null items and return the narrow-basket rows, the wide-basket rows and the narrow pair count."""
    return split_and_count_pairs(
        rows.where(F.col("item").isNotNull()), keys, settings.WIDE_BASKET_ROWS.of(rows)
    )


def build_wide_cells(wide_rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Count the rows per wide basket and item, and materialize the result. Return None if there are no rows."""
    cells = snapshot(
        wide_rows.groupBy(*keys, GROUP_ROWS, "item").agg(F.count("*").alias("copies"))
    )
    return cells.frame if cells.rows else None


def baskets_from_arrays(df: DataFrame, keys: Sequence[str], max_items: int) -> Baskets:
    """Build baskets from pre-aggregated rows, each with an ``items`` array of at most ``max_items`` elements."""
    threshold = settings.WIDE_BASKET_ROWS.of(df)
    size = F.size("items").cast("bigint")
    columns = [*keys, F.sort_array("items").alias("items")]
    if max_items <= threshold:
        return Baskets(tuple(keys), df.select(*columns))
    wide = df.where(size > threshold).select(
        *keys, size.alias(GROUP_ROWS), F.explode("items").alias("item")
    )
    return Baskets(
        tuple(keys),
        df.where(size <= threshold).select(*columns),
        build_wide_cells(wide, keys),
    )


def row_baskets(
    rows: DataFrame, keys: Sequence[str], distinct_by: Sequence[str] = ()
) -> Baskets:
    """Build baskets that keep duplicate items, so a repeated item also pairs with itself.

    If ``distinct_by`` is given, rows are deduplicated on those columns within each basket and item.
    """
    narrow, wide, pair_count = split_by_width(rows, keys)
    items = F.collect_list("item")
    if distinct_by:
        dedup_columns = [
            "item",
            *[name for name in distinct_by if name not in (*keys, "item")],
        ]
        items = F.collect_set(F.struct(*dedup_columns))["item"]
        wide = (
            None
            if wide is None
            else wide.select(*keys, GROUP_ROWS, *dedup_columns).distinct()
        )
    item_arrays = narrow.groupBy(*keys).agg(F.sort_array(items).alias("items"))
    return Baskets(
        tuple(keys),
        item_arrays,
        None if wide is None else build_wide_cells(wide, keys),
        pair_count,
    )


def item_sets(
    rows: DataFrame, keys: Sequence[str], detail: Column | None = None
) -> Baskets:
    """Build baskets of distinct items. ``detail`` is an aggregate over each item's rows in the basket."""
    narrow, wide, pair_count = split_by_width(rows, keys)
    baskets = narrow_item_sets(narrow, keys, detail, pair_count)
    if wide is None:
        return baskets
    details = [] if detail is None else [detail.alias("detail")]
    cells = wide.groupBy(*keys, GROUP_ROWS, "item").agg(
        F.lit(1).cast("bigint").alias("copies"), *details
    )
    return replace(baskets, wide=materialize(cells))


def narrow_item_sets(
    rows: DataFrame,
    keys: Sequence[str],
    detail: Column | None = None,
    pair_count: int = 0,
) -> Baskets:
    """Build :func:`item_sets` from rows known to form only narrow baskets, skipping the size check.

    A large ``pair_count`` scales up the number of partitions used to aggregate the details.
    """
    if detail is None:
        item_arrays = rows.groupBy(*keys).agg(
            F.sort_array(F.collect_set("item")).alias("items")
        )
        return Baskets(tuple(keys), item_arrays, narrow_pairs=pair_count)
    num_partitions = choose_task_count(rows.sparkSession, pair_count)
    partitioned = (
        rows.repartition(*keys)
        if num_partitions is None
        else rows.repartition(num_partitions, *keys)
    )
    item_arrays = (
        partitioned.groupBy(*keys, "item")
        .agg(detail.alias("detail"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct("item", "detail"))).alias("_cells"))
        .select(
            *keys,
            F.col("_cells.item").alias("items"),
            F.col("_cells.detail").alias("details")
        )
    )
    return Baskets(tuple(keys), item_arrays, narrow_pairs=pair_count)
