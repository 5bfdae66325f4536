"""Exact pair counts over baskets of any size.

Pairs from narrow baskets are enumerated and pre-aggregated map-side. Wide baskets are then probed
only for candidate pairs that can still reach the threshold or the top k.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.functions.ordering import symmetrize_pairs, order_pair_as_text
from basketweave.operators.baskets import Baskets, narrow_item_sets
from basketweave.operators.groups import (
    GROUP_ROWS,
    join_groups,
    broadcast_or_salted_join,
    join_lookup,
)
from basketweave.operators.partner_lists import partner_lists
from basketweave.operators.sequencing import top_k
from basketweave.operators.tallies import sum_in_tasks, choose_task_count
from basketweave.operators.wide_baskets import WideBaskets
from basketweave.sources.workspace import Snapshot, materialize, snapshot


def count_pairs(
    baskets: Baskets,
    min_count: int = 1,
    per: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the pairs that occur at least ``min_count`` times: ``per`` columns, ``low``, ``high`` and ``cnt``.

    ``per`` lists the basket keys to group the counts by, such as the store.
    ``sums`` defines additional totals; each is an expression over the columns of :meth:`Baskets.pairs`.
    """
    counts = _aggregate_narrow_pairs(baskets, per, sums or {})
    if baskets.wide is None:
        return counts.where(F.col("cnt") >= min_count)
    return add_wide_baskets(
        counts, WideBaskets(baskets.wide, baskets.keys, per), min_count, sums
    )


def add_wide_baskets(
    counts: DataFrame,
    wide: WideBaskets,
    min_count: int,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add wide-basket counts to the unfiltered ``counts`` of other baskets; keep pairs that reach ``min_count``."""
    if min_count <= 1:
        totals = merge_totals(
            counts,
            _aggregate_pairs(wide.pairs(), wide.per, sums or {}),
            by=[*wide.per, "low", "high"],
        )
    else:
        threshold = F.lit(min_count)
        totals = _add_wide_counts(
            wide.within_reach(counts, threshold),
            wide.possible_pairs(threshold),
            wide,
            sums or {},
        )
    return totals.where(F.col("cnt") >= min_count)


def merge_totals(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Union two tables of totals, group on ``by`` and sum all other columns."""
    totals = [F.sum(name).alias(name) for name in left.columns if name not in by]
    return left.unionByName(right).groupBy(*by).agg(*totals)


def aggregate_frequent_pairs(
    baskets: Baskets, min_count: int, **aggregates: Column
) -> DataFrame:
    """Extend :func:`count_pairs` with non-additive ``aggregates``, such as distinct counts.

    These are expensive, so the frequent pairs are found first and only those are aggregated. Reads the
    baskets twice.
    """
    frequent = snapshot(count_pairs(baskets, min_count).drop("cnt"))
    pairs = baskets.pairs_covering(frequent)
    if not frequent.is_small():
        pairs = join_lookup(
            materialize(pairs), frequent.frame, ["low", "high"], "left_semi"
        )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return pairs.groupBy("low", "high").agg(F.sum("weight").alias("cnt"), *agg_exprs)


def with_pair_counts(
    pairs: Snapshot, baskets: Baskets, output_col: str, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``output_col`` to ``pairs`` with each pair's count in ``baskets``, or 0 if it never occurs."""
    pair_keys = [*per, "low", "high"]
    # When the pairs are too large to broadcast, filtering is approximate and many unrequested pairs may remain.
    num_tasks = (
        None
        if pairs.is_small()
        else choose_task_count(baskets.narrow.sparkSession, baskets.narrow_pairs)
    )
    occurrences = baskets.dealt_to(num_tasks).pairs_covering(pairs.distinct(*pair_keys))
    counts = _aggregate_pairs(occurrences, per, {}, num_tasks).withColumnRenamed(
        "cnt", output_col
    )
    return pairs.frame.join(counts, pair_keys, "left").fillna({output_col: 0})


def count_partners(
    baskets: Baskets, query_items: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Count co-occurrences (``cnt``) of each ``item`` in the ``query_items`` array with each ``partner``."""
    return (
        baskets.partners_of(query_items)
        .groupBy(*per, "item", "partner")
        .agg(F.sum("weight").alias("cnt"))
    )


def count_items(baskets: Baskets) -> DataFrame:
    """Return each ``item`` with its ``support``: for item sets, the number of baskets that contain it."""
    return baskets.entries().groupBy("item").agg(F.sum("copies").alias("support"))


def drop_rare_items(baskets: Baskets, min_count: int) -> Baskets:
    """Drop items that appear in fewer than ``min_count`` pair occurrences in total.

    Pairs that occur at least ``min_count`` times are unaffected. Reads the baskets twice, so it is only
    worthwhile when the threshold prunes most items.
    """
    partners = baskets.narrow.select(
        F.explode("items").alias("item"), (F.size("items") - 1).alias("pairs")
    )
    if baskets.wide is not None:
        wide_pairs = F.col("copies") * (F.col(GROUP_ROWS) - 1)
        partners = partners.unionByName(
            baskets.wide.select("item", wide_pairs.alias("pairs"))
        )
    totals = partners.groupBy("item").agg(F.sum("pairs").alias("pairs"))
    frequent_items = snapshot(
        totals.where(F.col("pairs") >= min_count).select("item")
    ).lookup()
    entries = baskets.only_narrow().entries().join(frequent_items, "item", "left_semi")
    narrow = entries.groupBy(*baskets.keys).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    wide = (
        None
        if baskets.wide is None
        else baskets.wide.join(frequent_items, "item", "left_semi")
    )
    return Baskets(baskets.keys, narrow, wide, baskets.narrow_pairs)


def pairs_with_support(baskets: Baskets, min_count: int) -> DataFrame:
    """Extend :func:`count_pairs` with ``low_support`` and ``high_support``. Reads the baskets twice."""
    return with_item_columns(
        count_pairs(baskets, min_count), snapshot(count_items(baskets))
    )


def jaccard_threshold_candidates(
    baskets: Baskets, supports: Snapshot, min_jaccard: float
) -> DataFrame:
    """Return a superset of the pairs in item sets whose Jaccard similarity is at least ``min_jaccard``.

    The schema matches :func:`pairs_with_support`. A qualifying pair's count is at least the geometric mean of its
    items' thresholds, which scale with their ``supports``. A few baskets containing every item therefore only
    generate pairs for the items that those baskets alone make similar.
    """
    counts = _aggregate_narrow_pairs(baskets, (), {})
    if baskets.wide is not None:
        wide = WideBaskets(
            materialize(baskets.wide.join(supports.lookup(), "item")), baskets.keys
        )
        overlap_ratio = min_jaccard / (1 + min_jaccard)
        min_overlap = overlap_ratio * (F.col("low_support") + F.col("high_support"))
        candidates = wide.within_reach(
            with_item_columns(counts, supports), min_overlap
        ).select(counts.columns)
        counts = _add_wide_counts(
            candidates,
            wide.possible_pairs(2 * overlap_ratio * F.col("support")),
            wide,
            {},
        )
    return with_item_columns(counts, supports)


def with_item_columns(
    pairs: DataFrame, items: Snapshot, *, stored: bool = False
) -> DataFrame:
    """Join the non-key columns of a table keyed by ``item`` onto ``pairs`` as ``low_<name>`` and ``high_<name>``.

    The joins avoid skew on hot items regardless of the table's size. If that requires multiple passes over
    ``pairs``, they are materialized first, unless ``stored`` indicates that they already are.
    """
    for side, other in (("low", "high"), ("high", "low")):
        renamed = [
            F.col(name).alias(side if name == "item" else f"{side}_{name}")
            for name in items.frame.columns
        ]
        pairs = broadcast_or_salted_join(
            pairs, items.select(*renamed), [side], [other], costly=not stored
        )
    return pairs


def top_pairs(baskets: Baskets, k: int, per: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` most frequent pairs: ``per`` columns, ``pid1`` and ``pid2`` in string order, ``cnt``, ``rnk``.

    Ties are broken by ascending ``pid1``, then ``pid2``. The k-th count over the narrow baskets and the most
    repeated items of the wide baskets is a lower bound for every top-k pair, and is used to prune candidates.
    """
    counts = _aggregate_narrow_pairs(baskets, per, {})
    if baskets.wide is not None:
        counts = materialize(counts)
        top_narrow = top_k(counts, per, [F.desc("cnt")], k).drop("rnk")
        lower_bounds = merge_totals(
            top_narrow,
            _aggregate_pairs(_highest_weight_pairs(baskets, k), per, {}),
            by=[*per, "low", "high"],
        )
        kth_pair = top_k(lower_bounds, per, [F.desc("cnt")], k).where(F.col("rnk") == k)
        thresholds = materialize(kth_pair.select(*per, F.col("cnt").alias("_floor")))

        def with_threshold(df: DataFrame) -> DataFrame:
            joined = (
                join_groups(df, thresholds, per, "left")
                if per
                else df.withColumn("_floor", thresholds.scalar())
            )
            return joined.fillna({"_floor": 1})

        wide = WideBaskets(
            with_threshold(baskets.wide), [*baskets.keys, "_floor"], [*per, "_floor"]
        )
        # String order matches numeric order for non-negative numbers with the same number of digits.
        digits = F.when(F.col("item") < 0, F.col("item")).otherwise(
            F.length(F.col("item").cast("string"))
        )
        counts = _count_top_k_candidates(
            with_threshold(counts),
            wide.with_leaders(k + 1, ["item"], digits),
            F.col("_floor"),
            k,
        )
    return top_k(
        order_pair_as_text(counts.drop("_floor")),
        per,
        [F.desc("cnt"), "pid1", "pid2"],
        k,
    )


def top_partners(baskets: Baskets, k: int, min_count: int = 1) -> DataFrame:
    """Return the top ``k`` other items per ``item`` with ``cnt >= min_count``, as ``partner``, ``cnt``, ``rnk``."""
    if baskets.wide is None:
        baskets = baskets.measured()
        if num_tasks := choose_task_count(
            baskets.narrow.sparkSession, baskets.narrow_pairs
        ):
            return partner_lists(baskets, k, min_count, num_tasks)
    counts = _aggregate_narrow_pairs(baskets, (), {})
    if baskets.wide is not None:
        wide = WideBaskets(baskets.wide, baskets.keys).with_leaders(k + 1, ["item"])
        counts = _count_top_k_candidates(counts, wide, F.lit(min_count), k)
    return rank_partners(symmetrize_pairs(counts.where(F.col("cnt") >= min_count)), k)


def jaccard_top_k_candidates(baskets: Baskets, k: int, min_count: int) -> DataFrame:
    """Return rows of :func:`pairs_with_support` that include each item's top ``k`` pairs by Jaccard similarity."""
    supports = snapshot(count_items(baskets))
    counts = _aggregate_narrow_pairs(baskets, (), {})
    if baskets.wide is not None:
        entries = baskets.wide.join(supports.lookup(), "item")
        threshold = F.lit(max(min_count, 1))
        wide = WideBaskets(entries, baskets.keys).with_leaders(
            k + 1, ["support", "item"]
        )
        counts = _add_wide_counts(
            wide.within_reach(counts, threshold),
            wide.possible_pairs(threshold),
            wide,
            {},
        )
    return with_item_columns(counts.where(F.col("cnt") >= min_count), supports)


def rank_partners(counts: DataFrame, k: int) -> DataFrame:
    """Keep each item's top ``k`` partners by ``cnt``, excluding self-pairs. Ties go to the smaller partner."""
    non_self_pairs = counts.where(F.col("item") != F.col("partner"))
    return top_k(non_self_pairs, ["item"], [F.desc("cnt"), "partner"], k)


def _highest_weight_pairs(baskets: Baskets, k: int) -> DataFrame:
    """Return at least ``k`` pairs per wide basket, where available, from the items with the most copies."""
    top_entries = top_k(
        baskets.wide, baskets.keys, [F.desc("copies"), "item"], math.isqrt(2 * k) + 2
    )
    pairs = narrow_item_sets(top_entries, baskets.keys, detail=F.sum("copies")).pairs()
    return pairs.withColumn("weight", F.col("low_detail") * F.col("high_detail"))


def _count_top_k_candidates(
    counts: DataFrame, wide: WideBaskets, threshold: Column, k: int
) -> DataFrame:
    """Compute exact counts for all pairs that reach ``threshold`` and could rank in the top ``k``.

    A pair whose only occurrence is in a wide basket can only qualify on a tie-break. Ties go to smaller items,
    so the pair must include one of that basket's k+1 smallest items.
    """
    repeated = wide.possible_pairs(F.greatest(threshold, F.lit(2)))
    tie_candidates = wide.pairs_with_smallest(k + 1, where=threshold <= 1)
    totals = _add_wide_counts(
        wide.within_reach(counts, threshold),
        repeated.unionByName(tie_candidates),
        wide,
        {},
    )
    return totals.where(F.col("cnt") >= threshold)


def _add_wide_counts(
    counts: DataFrame,
    extra_pairs: DataFrame,
    wide: WideBaskets,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add the wide-basket counts for the pairs in ``counts`` and ``extra_pairs``."""
    pair_keys = [*wide.per, "low", "high"]
    counts = materialize(counts)
    candidates = counts.select(*pair_keys).unionByName(extra_pairs).distinct()
    return merge_totals(
        counts, _aggregate_pairs(wide.holding(candidates), wide.per, sums), by=pair_keys
    )


def _aggregate_narrow_pairs(
    baskets: Baskets, per: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    num_tasks = choose_task_count(baskets.narrow.sparkSession, baskets.narrow_pairs)
    return _aggregate_pairs(
        baskets.only_narrow().dealt_to(num_tasks).pairs(), per, sums, num_tasks
    )


def _aggregate_pairs(
    pairs: DataFrame,
    per: Sequence[str],
    sums: Mapping[str, Column],
    num_tasks: int | None = None,
) -> DataFrame:
    return sum_in_tasks(
        pairs, [*per, "low", "high"], {"cnt": F.col("weight"), **sums}, num_tasks
    )
