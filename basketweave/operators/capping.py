"""Build baskets subject to a cap on their number of pairs.

A small cap is applied before the shuffle: each task emits only its last few rows of each basket. Basket
size then doesn't matter, so no sizing pass is needed. With a large cap, narrow baskets are truncated as
arrays, and wide baskets are truncated using distributed row numbering.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.functions.caps import OverflowPolicy, PairCap
from basketweave.operators.baskets import Baskets, build_wide_cells, split_by_width
from basketweave.operators.groups import GROUP_ROWS
from basketweave.operators.sequencing import top_k, with_positions

BASKET_ROWS = "basket_rows"


def capped_baskets(
    rows: DataFrame, keys: Sequence[str], cap: PairCap, arrival: Sequence[str] = ()
) -> Baskets:
    """Build baskets that keep duplicate items, limited by ``cap``.

    The ``wrap`` policy keeps a basket's last rows, so it requires the ``arrival`` columns that define
    their order. Nulls sort last, and ties are broken by item.
    """
    is_wrap = cap.overflow is OverflowPolicy.WRAP
    if is_wrap and not arrival:
        raise ValueError("the wrap rule needs the columns that order a basket's rows")
    keep_count = cap.rows_kept(F.col(BASKET_ROWS))
    return trimmed_baskets(
        rows,
        keys,
        keep_count,
        at_most=cap.largest_basket,
        arrival=arrival if is_wrap else (),
    )


def trimmed_baskets(
    rows: DataFrame,
    keys: Sequence[str],
    keep_count: Column,
    *,
    at_most: int | None,
    arrival: Sequence[str],
    variants: Column | None = None,
) -> Baskets:
    """Build baskets truncated to their last ``keep_count`` rows. Generalizes :func:`capped_baskets`.

    ``keep_count`` is computed from the keys and ``basket_rows`` and must not exceed ``at_most``, if given.
    Without ``arrival`` it must keep all rows or none. With the array ``variants``, each basket is aggregated
    once and truncated once per element, which becomes the key ``variant`` that ``keep_count`` may depend on.
    """
    output_keys = (*keys,) if variants is None else (*keys, "variant")

    def with_keep_count(df: DataFrame) -> DataFrame:
        exploded = (
            df if variants is None else df.withColumn("variant", F.explode(variants))
        )
        return exploded.withColumn("_kept", keep_count).where(F.col("_kept") > 0)

    entries = rows.where(F.col("item").isNotNull()).select(
        *dict.fromkeys([*keys, *arrival, "item"])
    )
    if at_most is not None and at_most < min(
        settings.WIDE_BASKET_ROWS.of(rows), settings.WINDOW_LIMIT_ROWS.of(rows)
    ):
        aggregated = _collect_last_rows(entries, keys, arrival, at_most)
        wide = None
        pair_count = 0
    else:
        narrow, wide, pair_count = split_by_width(entries, keys)
        aggregated = _collect_basket_rows(narrow, keys, arrival, size=F.count("*"))

    items = (
        _last_items(F.col("_rows"), F.col("_kept").cast("int"))
        if arrival
        else F.col("_rows")
    )
    item_arrays = with_keep_count(aggregated).select(
        *output_keys, F.sort_array(items).alias("items")
    )
    if wide is None:
        return Baskets(output_keys, item_arrays, narrow_pairs=pair_count)

    if arrival:
        wide = with_positions(wide.drop(GROUP_ROWS), keys, _latest_first(arrival))
    retained = with_keep_count(wide.withColumnRenamed(GROUP_ROWS, BASKET_ROWS))
    if arrival:
        retained = retained.where(F.col("position") <= F.col("_kept"))
    return Baskets(
        output_keys,
        item_arrays,
        build_wide_cells(retained.withColumnRenamed("_kept", GROUP_ROWS), output_keys),
        pair_count,
    )


def _collect_last_rows(
    entries: DataFrame, keys: Sequence[str], arrival: Sequence[str], at_most: int
) -> DataFrame:
    """Apply :func:`_collect_basket_rows` to baskets of any size that keep no more than ``at_most`` rows."""
    if not arrival:
        # One row over the limit is enough to detect an oversized basket.
        return _collect_basket_rows(
            top_k(entries, keys, ["item"], at_most + 1),
            keys,
            arrival,
            size=F.count("*"),
        )
    # Carry an oversized basket's size through the top-k in a sentinel row with a null item, which sorts first.
    sizes = (
        entries.groupBy(*keys)
        .agg(F.count("*").alias("_size"))
        .where(F.col("_size") > at_most)
    )
    last_rows = top_k(
        entries.unionByName(sizes, allowMissingColumns=True),
        keys,
        _latest_first(arrival),
        at_most + 1,
    )
    return _collect_basket_rows(
        last_rows, keys, arrival, size=F.coalesce(F.max("_size"), F.count("*"))
    )


def _collect_basket_rows(
    entries: DataFrame, keys: Sequence[str], arrival: Sequence[str], size: Column
) -> DataFrame:
    """Return one row per basket with its size and ``_rows``, an array of items or of structs that sort by arrival."""
    sort_fields = []
    for name in arrival:
        sort_fields += [
            F.col(name).isNull().alias(f"no_{name}"),
            F.col(name).alias(f"by_{name}"),
        ]
    entry = (
        F.when(F.col("item").isNotNull(), F.struct(*sort_fields, "item"))
        if arrival
        else F.col("item")
    )
    return entries.groupBy(*keys).agg(
        size.alias(BASKET_ROWS), F.collect_list(entry).alias("_rows")
    )


def _last_items(entries: Column, keep_count: Column) -> Column:
    """Return the items of the last ``keep_count`` entries. Skips the arrival sort if all entries are kept."""
    last_items = F.slice(F.sort_array(entries)["item"], -keep_count, keep_count)
    return F.when(keep_count == F.size(entries), entries["item"]).otherwise(last_items)


def _latest_first(arrival: Sequence[str]) -> list[Column]:
    return [F.desc_nulls_first(name) for name in (*arrival, "item")]
