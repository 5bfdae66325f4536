"""Incremental co-purchase counts over a stream of sales line items."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.ordering import order_pair_as_text
from basketweave.operators.baskets import Baskets, row_baskets
from basketweave.operators.groups import GROUP_ROWS, prefilter_by_keys
from basketweave.operators.pair_counts import merge_totals, add_wide_baskets
from basketweave.operators.wide_baskets import WideBaskets
from basketweave.sources.incremental import (
    IncrementalCounts,
    IncrementalTable,
    make_merge_fn,
)
from basketweave.sources.workspace import materialize
from basketweave.streaming.jobs import FinalizingJob
from basketweave.streaming.replay import DELIVERIES, replay_facts, get_replay_folders


class StorePairStream(FinalizingJob):
    """Counts item pairs within each ticket and sale date, handling split tickets and late or duplicate lines.

    ``totals`` holds the counts of finalized baskets, except those too wide to enumerate, which are stored per item
    in ``wide_baskets``. Counts only increase, so a batch looks up just the pairs it may have made frequent or
    incremented, and upserts those into the result. Only a batch with a wide basket aggregates all totals.
    """

    table = "store_sales"
    event_time = "sold_ts"
    required = ("ticket", "item")
    identity = (
        "ticket",
        "item",
        "store",
        "customer",
        "line_number",
        "quantity",
        "net_paid",
        "sold_ts",
    )
    takes_repeats = True

    def __init__(
        self,
        spark: SparkSession,
        feed: str,
        folder: str,
        *,
        count_greater: int = 49,
        delay_hours: int = 168,
    ):
        super().__init__(spark, feed, folder, timedelta(hours=delay_hours))
        self.count_greater = count_greater
        item_schema = (
            f"ticket bigint, day date, {GROUP_ROWS} bigint, item bigint, copies bigint"
        )
        self.wide_baskets = IncrementalTable(
            spark, f"{folder}/wide_baskets", item_schema, ["item"]
        )
        count_schema = "low bigint, high bigint, cnt bigint"
        pair_keys = ["low", "high"]
        self.totals = IncrementalCounts(
            spark, f"{folder}/totals", count_schema, pair_keys
        )
        self.frequent = IncrementalTable(
            spark,
            f"{folder}/result",
            count_schema,
            pair_keys,
            make_merge_fn(F.max, *pair_keys),
        )

    def settle(self, df: DataFrame, watermark: Column, batch_id: int) -> DataFrame:
        is_open = F.col("day") >= F.to_date(watermark)
        baskets = row_baskets(df, ["ticket", "day"], distinct_by=self.identity)
        if baskets.wide is None and self.wide_baskets.last_step() is None:
            self._count_narrow(baskets, is_open, batch_id)
        else:
            self._count_with_wide(baskets, df, is_open, batch_id)
        return df.where(is_open)

    def result(self) -> DataFrame:
        return order_pair_as_text(self.frequent.read())

    def _count_narrow(self, baskets: Baskets, is_open: Column, batch_id: int) -> None:
        """Append finalized pairs directly to the totals, looking up only open pairs and those with high counts."""

        def get_pairs(condition: Column) -> DataFrame:
            return (
                baskets.where(condition)
                .pairs()
                .select("low", "high", F.col("weight").alias("cnt"))
            )

        self.totals.add(batch_id, get_pairs(~is_open), merged=False)
        candidates = self.totals.keys_reaching(self.count_greater + 1).withColumn(
            "cnt", F.lit(0)
        )
        lookup_pairs = self.totals.touching(
            merge_totals(get_pairs(is_open), candidates, by=["low", "high"])
        )
        counts = merge_totals(
            self.totals.around(lookup_pairs), lookup_pairs.frame, by=["low", "high"]
        )
        published = self.frequent.read(before=batch_id).withColumnRenamed(
            "cnt", "published"
        )
        joined = counts.where(F.col("cnt") > self.count_greater).join(
            published, ["low", "high"], "left"
        )
        self.frequent.add(
            batch_id,
            joined.where(F.col("cnt") > F.zeroifnull("published")).drop("published"),
        )

    def _count_with_wide(
        self, baskets: Baskets, line_items: DataFrame, is_open: Column, batch_id: int
    ) -> None:
        """Look up all pairs in the batch, since wide baskets can make a pair frequent regardless of its total."""
        aggregates = [F.count_if(~is_open).alias("settled"), F.count("*").alias("cnt")]
        batch_counts = self.totals.touching(
            baskets.only_narrow().pairs().groupBy("low", "high").agg(*aggregates)
        )
        wide_items = self.wide_baskets.read(before=batch_id)
        if baskets.wide is None:
            previous_totals = self.totals.around(batch_counts, before=batch_id)
        else:
            previous_totals = self.totals.read(before=batch_id)
            wide_items = wide_items.unionByName(baskets.wide)
        counts = merge_totals(
            previous_totals, batch_counts.frame.drop("settled"), by=["low", "high"]
        )
        wide_baskets = WideBaskets(
            materialize(prefilter_by_keys(wide_items, line_items, "item")), baskets.keys
        )

        self.frequent.add(
            batch_id, add_wide_baskets(counts, wide_baskets, self.count_greater + 1)
        )
        self.totals.add(
            batch_id,
            batch_counts.frame.where("settled > 0").select(
                "low", "high", F.col("settled").alias("cnt")
            ),
        )
        if baskets.wide is not None:
            self.wide_baskets.add(batch_id, baskets.wide.where(~is_open))


def stream_store_pair_counts(
    spark: SparkSession,
    data_dir: str | None,
    *,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay sales as a stream and maintain counts of frequently co-purchased pairs.

    Returns the final ``pid1``, ``pid2`` and ``cnt``.
    """
    job = StorePairStream(
        spark, *get_replay_folders(spark, "store_pair_stream", output)
    )
    return replay_facts(job, data_dir, [job.table], deliveries)
