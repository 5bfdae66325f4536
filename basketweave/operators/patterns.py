"""Frequent itemset and sequential pattern mining for any pattern length, adding one item per iteration.

Patterns are extended in ascending order of item support (Zaki, 2000). The items of a basket that can extend a
given prefix (``stem``) form its *projected basket*, and the next patterns are the frequent pairs in those projections.
Each iteration is therefore one pair count with the prefix in the basket key, and no item or basket is ever
mined by a single task. The most frequent items come last, which keeps projections small even for huge baskets.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.operators.baskets import Baskets, item_sets, narrow_item_sets
from basketweave.operators.groups import broadcast_or_salted_join
from basketweave.operators.pair_counts import (
    count_items,
    count_pairs,
    with_item_columns,
)
from basketweave.sources.workspace import Snapshot, materialize, snapshot


def frequent_sets(baskets: Baskets, min_count: int) -> DataFrame:
    """Return every itemset contained in at least ``min_count`` deduplicated baskets: sorted ``items`` and ``cnt``."""
    frequent_items = _find_frequent_items(baskets, min_count)
    singletons = frequent_items.frame.select(
        F.array("item").alias("items"), F.col("support").alias("cnt")
    )
    return singletons.unionByName(
        _grow_patterns(
            _ItemsetPatterns(),
            baskets,
            frequent_items,
            count_pairs(baskets, min_count),
            min_count,
        )
    )


def frequent_sequences(
    df: DataFrame, keys: Sequence[str], time_col: str, min_count: int
) -> DataFrame:
    """Return every sequence of two or more ``items`` that occurs in order in ``cnt >= min_count`` baskets.

    A basket's items are ordered by their earliest ``time_col`` value, then by item. Gaps are allowed.
    """
    first_seen = F.struct(F.min(time_col).alias("time"), F.lit(0).alias("slot"))
    sequences = item_sets(df, keys, first_seen).without_singles().stored()
    counts = count_pairs(sequences, min_count, sums={"rising": _low_first_indicator()})
    zero, one = F.lit(0), F.lit(1)
    orderings = F.stack(
        F.lit(2), zero, one, "rising", one, zero, F.col("cnt") - F.col("rising")
    )
    pairs = counts.select("low", "high", orderings.alias("low_at", "high_at", "cnt"))
    return _grow_patterns(
        _SequencePatterns(),
        sequences,
        _find_frequent_items(sequences, min_count),
        pairs,
        min_count,
    )


class _ItemsetPatterns:
    """Strategy for unordered patterns, each identified by a prefix and two items."""

    pattern = ("stem", "low", "high")

    def placed(self, pairs: DataFrame) -> DataFrame:
        return pairs

    def items(self) -> Column:
        return F.sort_array(F.concat("stem", F.array("low", "high")))

    def tail_entry(self, side: str) -> Column:
        return F.struct(F.col(side).alias("item"))


class _SequencePatterns:
    """Strategy for ordered patterns. A projected item's ``slot`` is the number of ``stem`` items that precede it."""

    pattern = ("stem", "low", "high", "low_at", "high_at")

    def placed(self, pairs: DataFrame) -> DataFrame:
        """Add the zero-based positions of both items in the pattern as ``low_at`` and ``high_at``."""
        low_slot = F.col("low_detail.slot")
        high_slot = F.col("high_detail.slot")
        return pairs.withColumns(
            {
                "low_at": low_slot + 1 - _low_first_indicator(),
                "high_at": high_slot + _low_first_indicator(),
            }
        )

    def items(self) -> Column:
        low_slot = F.col("low_at") - (F.col("high_at") < F.col("low_at")).cast("int")
        return F.array_insert(
            F.array_insert("stem", low_slot + 1, F.col("low")),
            F.col("high_at") + 1,
            F.col("high"),
        )

    def tail_entry(self, side: str) -> Column:
        return F.struct(
            F.col(side).alias("item"),
            f"{side}_detail.time",
            F.col(f"{side}_at").alias("slot"),
        )


def _grow_patterns(
    strategy: _ItemsetPatterns | _SequencePatterns,
    baskets: Baskets,
    frequent_items: Snapshot,
    pairs: DataFrame,
    min_count: int,
) -> DataFrame:
    """Return ``items`` and ``cnt`` for the counted ``pairs`` that are frequent and all longer frequent patterns."""

    def snapshot_frequent(counts: DataFrame) -> Snapshot:
        patterns = with_item_columns(
            counts.where(F.col("cnt") >= min_count), frequent_items
        )
        return snapshot(patterns.withColumn("items", strategy.items()))

    empty_prefix = F.array().cast(baskets.narrow.schema["items"].dataType)
    levels = [snapshot_frequent(pairs.withColumn("stem", empty_prefix))]
    projected = baskets.with_key("stem", empty_prefix)
    occurrences = strategy.placed(
        projected.pairs_covering(levels[0].distinct("low", "high"))
    )
    # A longer pattern requires three frequent pairs with the same prefix, formed by its three most frequent items.
    while levels[-1].rows >= 3:
        projected = _project_baskets(strategy, projected, occurrences, levels[-1])
        occurrences = strategy.placed(projected.pairs())
        levels.append(
            snapshot_frequent(
                occurrences.groupBy(*strategy.pattern).agg(F.count("*").alias("cnt"))
            )
        )
    return reduce(
        DataFrame.unionByName, [level.frame.select("items", "cnt") for level in levels]
    )


def _project_baskets(
    strategy: _ItemsetPatterns | _SequencePatterns,
    projected: Baskets,
    occurrences: DataFrame,
    patterns: Snapshot,
) -> Baskets:
    """Project each occurrence of ``patterns`` to its most frequent item, with the other items as the new prefix."""
    high_is_most_frequent = F.col("low_support") <= F.col("high_support")
    entries = (
        broadcast_or_salted_join(
            occurrences, patterns, strategy.pattern, projected.keys, costly=True
        )
        .withColumn(
            "entry",
            F.when(high_is_most_frequent, strategy.tail_entry("high")).otherwise(
                strategy.tail_entry("low")
            ),
        )
        .withColumn("stem", F.array_remove("items", F.col("entry.item")))
        .select(*projected.keys, "entry.*")
    )
    detail = (
        F.struct(F.min("time").alias("time"), F.min("slot").alias("slot"))
        if projected.has_details
        else None
    )
    # A projected basket is smaller than its parent and has no more items than there are patterns.
    if projected.wide is None or patterns.rows <= settings.WIDE_BASKET_ROWS.of(entries):
        return (
            narrow_item_sets(entries, projected.keys, detail).without_singles().stored()
        )
    return (
        item_sets(materialize(entries), projected.keys, detail)
        .without_singles()
        .stored()
    )


def _find_frequent_items(baskets: Baskets, min_count: int) -> Snapshot:
    return snapshot(count_items(baskets).where(F.col("support") >= min_count))


def _low_first_indicator() -> Column:
    """Return 1 if the smaller item of a pair was seen first or at the same time, otherwise 0."""
    return (F.col("low_detail.time") <= F.col("high_detail.time")).cast("int")
