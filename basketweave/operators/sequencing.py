"""Window functions that stay parallel on skewed keys.

Regular groups use a plain window. Hot groups are range-partitioned, sorted and split into blocks.
The window runs within each block, and one summary row per block carries state between blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.operators.groups import GROUP_ROWS, join_groups, split_by_size
from basketweave.sources.workspace import materialize

Order = Sequence[Column | str]


def with_positions(
    df: DataFrame, keys: Sequence[str], order: Order, at_most: int | None = None
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group by ``order``, and the group size ``group_rows``."""
    counts_df = with_running_total(df, keys, order, F.lit(1), at_most)
    return counts_df.withColumnsRenamed(
        {"running_total": "position", "group_total": GROUP_ROWS}
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    amount: Column,
    at_most: int | None = None,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``amount`` including the current row, and ``group_total``.

    ``amount`` must not be null. Without keys, all rows form one group. ``at_most`` is an optional upper
    bound on the row count, which lets small inputs skip hot key detection.
    """
    totals = _window_totals(amount, Window.partitionBy(*keys).orderBy(*order))
    if at_most is not None and at_most <= settings.BLOCK_ROWS.of(df):
        return df.withColumns(totals)
    if not keys:
        return _running_total_in_blocks(df, keys, order, amount)
    regular_df, hot_df = split_by_size(df, keys, settings.BLOCK_ROWS.of(df))
    totals_df = regular_df.withColumns(totals)
    if hot_df is None:
        return totals_df
    return totals_df.unionByName(
        _running_total_in_blocks(hot_df.drop(GROUP_ROWS), keys, order, amount)
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``previous``: the ``order`` columns of the group's preceding row, null for its first row."""
    sort_key = F.struct(*order)
    regular_df, hot_df = split_by_size(df, keys, settings.BLOCK_ROWS.of(df))
    lagged_df = regular_df.withColumn(
        "previous", F.lag(sort_key).over(Window.partitionBy(*keys).orderBy(*order))
    )
    if hot_df is None:
        return lagged_df

    blocks = _assign_sorted_blocks(hot_df, keys, order)
    block_ends = blocks.groupBy(*keys, "_block").agg(
        F.max_by(sort_key, "_place").alias("_end")
    )
    previous_block_ends = block_ends.withColumn(
        "_end", F.lag("_end").over(Window.partitionBy(*keys).orderBy("_block"))
    )
    previous_in_block = F.lag(sort_key).over(
        Window.partitionBy(*keys, "_block").orderBy("_place")
    )
    joined_df = join_groups(
        blocks.withColumn("previous", previous_in_block),
        previous_block_ends,
        [*keys, "_block"],
    )
    return lagged_df.unionByName(
        joined_df.select(*df.columns, F.coalesce("previous", "_end").alias("previous"))
    )


def top_k(df: DataFrame, keys: Sequence[str], order: Order, k: int) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based rank ``rnk``.

    For a small ``k``, each task keeps only its local top k before the shuffle, so group size doesn't matter.
    Spark applies this optimization up to a threshold; above it, hot groups are split into blocks.
    """
    if k > settings.WINDOW_LIMIT_ROWS.of(df):
        ranked_df = with_positions(df, keys, order).where(F.col("position") <= k)
        return ranked_df.select(*df.columns, F.col("position").cast("int").alias("rnk"))
    candidates = df if keys else df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return candidates.withColumn("rnk", rank).where(F.col("rnk") <= k)


def repeat_in_place(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times (at least once), preserving partitioning and order.

    The ``copy`` column numbers the copies from 1.
    """
    return _explode_block_copies(_explode_copy_blocks(df, num_copies), num_copies)


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Like :func:`repeat_in_place`, but repartition so that rows with many copies are exploded across tasks."""
    blocks = _explode_copy_blocks(df, num_copies)
    return _explode_block_copies(
        blocks.repartition(settings.SHUFFLE_PARTITIONS.of(df), *blocks.columns),
        num_copies,
    )


def _explode_copy_blocks(df: DataFrame, num_copies: Column) -> DataFrame:
    return df.withColumn(
        "_first",
        F.explode(F.sequence(F.lit(1), num_copies, F.lit(settings.BLOCK_ROWS.of(df)))),
    )


def _explode_block_copies(blocks: DataFrame, num_copies: Column) -> DataFrame:
    last_copy = F.least(
        num_copies, F.col("_first") + settings.BLOCK_ROWS.of(blocks) - 1
    )
    return blocks.withColumn("copy", F.explode(F.sequence("_first", last_copy))).drop(
        "_first"
    )


def _window_totals(amount: Column, window: WindowSpec) -> dict[str, Column]:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "running_total": F.sum(amount).over(cumulative_window),
        "group_total": F.sum(amount).over(full_window),
    }


def _running_total_in_blocks(
    df: DataFrame, keys: Sequence[str], order: Order, amount: Column
) -> DataFrame:
    blocks = _assign_sorted_blocks(df, keys, order)
    offsets = (
        blocks.groupBy(*keys, "_block")
        .agg(F.sum(amount).alias("_sum"))
        .withColumns(
            _window_totals(F.col("_sum"), Window.partitionBy(*keys).orderBy("_block"))
        )
        .select(
            *keys,
            "_block",
            (F.col("running_total") - F.col("_sum")).alias("_offset"),
            "group_total"
        )
    )
    block_running_total = _window_totals(
        amount, Window.partitionBy(*keys, "_block").orderBy("_place")
    )["running_total"]
    return join_groups(
        blocks.withColumn("_within", block_running_total), offsets, [*keys, "_block"]
    ).select(
        *df.columns,
        (F.col("_offset") + F.col("_within")).alias("running_total"),
        "group_total"
    )


def _assign_sorted_blocks(
    df: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Add a row ID ``_place`` and a block ID ``_block``, both ascending with ``order`` within a group.

    The input partition ID breaks ties, so even large numbers of exact duplicates are spread across partitions.
    The IDs depend on sampled range bounds, so they are materialized to keep them stable across reads and retries.
    """
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        settings.SHUFFLE_PARTITIONS.of(df), *keys, *order, "_origin"
    )
    indexed_df = partitioned_df.sortWithinPartitions(*keys, *order).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    block_id = F.col("_place") - F.col("_place") % settings.BLOCK_ROWS.of(df)
    return materialize(indexed_df.drop("_origin")).withColumn("_block", block_id)
