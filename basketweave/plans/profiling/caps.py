"""Pair cap impact analysis, for choosing a cap before a run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketweave.functions.caps import (
    OverflowPolicy,
    PairCap,
    num_pairs,
    max_rows_for_cap,
)
from basketweave.functions.ordering import order_pair_as_text
from basketweave.operators.capping import BASKET_ROWS, trimmed_baskets
from basketweave.operators.groups import GROUP_ROWS
from basketweave.operators.pair_counts import count_pairs
from basketweave.operators.sequencing import with_positions
from basketweave.plans.inputs import basket_size_counts
from basketweave.sources.tables import read_page_views, read_sale_lines


def basket_size_profile(spark: SparkSession, data_dir: str | None) -> DataFrame:
    """Compute the basket size distribution and the number of pairs each size generates, to detect skew.

    Returns ``channel``, ``basket_rows``, ``baskets``, ``pair_count``, the running total ``pairs_up_to``,
    and ``first_key``, the key of an example basket of that size.
    """
    histogram = basket_size_counts(spark, data_dir)
    cumulative_pairs = F.sum("pair_count").over(
        Window.partitionBy("channel").orderBy("basket_rows")
    )
    return histogram.withColumn(
        "pair_count", F.col("baskets") * num_pairs(F.col("basket_rows"))
    ).select(
        "channel",
        "basket_rows",
        "baskets",
        "pair_count",
        cumulative_pairs.alias("pairs_up_to"),
        "first_key",
    )


def approx_basket_size_quantiles(
    spark: SparkSession,
    data_dir: str | None,
    *,
    per_mille: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Compute basket size quantiles and the pair cap needed to keep baskets of each size intact.

    The size histogram is as compact as a quantile sketch, so exact quantiles are computed from it.
    Returns ``channel``, ``per_mille``, ``basket_rows``, ``item_set_max`` and the channel's total ``baskets``.
    """
    channel_window = Window.partitionBy("channel")
    cumulative = basket_size_counts(spark, data_dir).select(
        "channel",
        "basket_rows",
        F.sum("baskets").over(channel_window.orderBy("basket_rows")).alias("covered"),
        F.sum("baskets").over(channel_window).alias("baskets"),
    )
    return (
        cumulative.withColumn("per_mille", F.explode(F.lit(list(per_mille))))
        .where(1000 * F.col("covered") >= F.col("per_mille") * F.col("baskets"))
        .groupBy("channel", "per_mille")
        .agg(
            F.min("basket_rows").alias("basket_rows"),
            num_pairs(F.min("basket_rows")).alias("item_set_max"),
            F.max("baskets").alias("baskets"),
        )
    )


def pair_budget_caps(
    spark: SparkSession,
    data_dir: str | None,
    *,
    pairs_per_row: Sequence[int] = (1, 2, 5, 10, 50),
) -> DataFrame:
    """Find the highest pair cap that keeps a run within each budget of pairs per input row.

    Pairs determine shuffle volume, so this helps size a cap for a cluster. Assumes oversized baskets are
    omitted. Returns ``channel``, ``pairs_per_row``, ``max_rows``, ``item_set_max``, the resulting ``pair_count``
    and ``baskets_cut``. ``max_rows`` and ``item_set_max`` are null if no cap is needed. No row is returned for
    a budget that even the smallest baskets exceed.
    """
    channel_window = Window.partitionBy("channel")
    size = F.col("basket_rows")
    basket_count = F.col("baskets")
    next_size = F.lead(size).over(channel_window.orderBy(size))
    cap_stats = F.struct(
        size,
        (next_size - 1).alias("max_rows"),
        (num_pairs(next_size) - 1).alias("item_set_max"),
        F.sum(basket_count * num_pairs(size))
        .over(channel_window.orderBy(size))
        .alias("pair_count"),
        (
            F.sum(basket_count).over(channel_window)
            - F.sum(basket_count).over(channel_window.orderBy(size))
        ).alias("baskets_cut"),
    )
    return (
        basket_size_counts(spark, data_dir)
        .select(
            "channel",
            cap_stats.alias("outcome"),
            F.sum(basket_count * size).over(channel_window).alias("rows"),
        )
        .withColumn("pairs_per_row", F.explode(F.lit(list(pairs_per_row))))
        .where(F.col("outcome.pair_count") <= F.col("pairs_per_row") * F.col("rows"))
        .groupBy("channel", "pairs_per_row")
        .agg(F.max("outcome").alias("outcome"))
        .select("channel", "pairs_per_row", "outcome.*")
        .drop("basket_rows")
    )


def cap_policy_impact(
    spark: SparkSession,
    data_dir: str | None,
    *,
    caps: Sequence[int] = (6, 45, 500, 4950),
) -> DataFrame:
    """Compare pair caps and overflow policies by the baskets they affect and the rows and pairs they retain.

    Uses only the basket size histogram and generates no pairs. Returns ``channel``,
    ``item_set_max``, ``cap_rule``, ``max_rows``, ``baskets_cut``, ``rows_kept`` and ``pair_count``.
    """
    size = F.col("basket_rows")
    basket_count = F.col("baskets")
    retained_rows = F.col("kept")

    def build_scenario(cap: PairCap) -> Column:
        return F.struct(
            F.lit(cap.item_set_max).alias("item_set_max"),
            F.lit(cap.overflow.value).alias("cap_rule"),
            F.lit(cap.max_rows).alias("max_rows"),
            cap.rows_kept(size).alias("kept"),
        )

    scenarios = F.array(
        *[
            build_scenario(PairCap(item_set_max, policy))
            for item_set_max in caps
            for policy in OverflowPolicy
        ]
    )
    return (
        basket_size_counts(spark, data_dir)
        .select("*", F.inline(scenarios))
        .groupBy("channel", "item_set_max", "cap_rule", "max_rows")
        .agg(
            F.sum(F.when(retained_rows < size, basket_count).otherwise(0)).alias(
                "baskets_cut"
            ),
            F.sum(basket_count * retained_rows).alias("rows_kept"),
            F.sum(basket_count * num_pairs(retained_rows)).alias("pair_count"),
        )
    )


def cap_policy_pair_diff(
    spark: SparkSession,
    data_dir: str | None,
    *,
    item_set_max: int = 45,
    count_greater: int = 49,
) -> DataFrame:
    """List the frequent pairs whose count differs between overflow policies.

    Returns ``pid1``, ``pid2``, ``cnt_wrap``, ``cnt_omit``, ``cnt_omit_plus_one`` and ``cnt_none``.
    """
    max_rows = max_rows_for_cap(item_set_max)
    size = F.col(BASKET_ROWS)
    variant = F.col("variant")
    # A ticket within the cap is identical under every policy, so its pairs are generated only once.
    baskets = trimmed_baskets(
        read_sale_lines(spark, data_dir, "ticket"),
        ["ticket"],
        F.coalesce(
            *[
                F.when(variant == policy.value, policy.rows_kept(size, max_rows))
                for policy in OverflowPolicy
            ],
            size,
        ),
        at_most=None,
        arrival=["line_number"],
        variants=F.when(size <= max_rows, F.lit(["any"])).otherwise(
            F.lit([policy.value for policy in OverflowPolicy])
        ),
    )
    policy_weights = {
        f"cnt_{policy}": F.col("weight") * variant.isin("any", policy.value).cast("int")
        for policy in OverflowPolicy
    }
    # The total over all variants is an upper bound on the uncapped count, so it is safe to prune on.
    counts = count_pairs(baskets, count_greater + 1, sums=policy_weights).where(
        F.col("cnt_none") > count_greater
    )
    return order_pair_as_text(
        counts.where(F.least(*policy_weights) != F.greatest(*policy_weights)).drop(
            "cnt"
        )
    )


def click_cap_positions(
    spark: SparkSession, data_dir: str | None, *, item_set_max: int = 500
) -> DataFrame:
    """Number each user's views chronologically and flag those retained by a pair cap with the ``WRAP`` policy.

    Returns ``cid``, ``arrival``, ``pid``, the user's ``basket_rows``, and ``kept``.
    """
    views = read_page_views(spark, data_dir, "viewer", "item").select(
        "viewer", "item", "click_ts"
    )
    size = F.col(GROUP_ROWS)
    return with_positions(
        views, ["viewer"], [F.asc_nulls_last("click_ts"), "item"]
    ).select(
        F.col("viewer").alias("cid"),
        F.col("position").alias("arrival"),
        F.col("item").alias("pid"),
        size.alias("basket_rows"),
        (
            F.col("position")
            > size - PairCap(item_set_max, OverflowPolicy.WRAP).rows_kept(size)
        ).alias("kept"),
    )
