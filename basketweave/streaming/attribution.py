"""Streaming attribution of store sales to clickstream views."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketweave.functions.clock import period_number
from basketweave.operators.groups import prefilter_by_keys
from basketweave.sources.incremental import FinalizingTable
from basketweave.sources.workspace import materialize
from basketweave.streaming.jobs import FactFeed, FinalizingJob
from basketweave.streaming.replay import DELIVERIES, replay_facts, get_replay_folders


class AttributionStream(FinalizingJob):
    """Computes, for each purchase, the buyer's view count and last view of the product in the lookback window.

    The feed has the subfolders ``store_sales`` and ``web_clickstreams``. Either may run ahead of the other: a
    purchase stays open until both watermarks have passed it, and views are retained while a purchase can match them.
    """

    table = "store_sales"
    event_time = "time"
    identity = ("is_sale", "person", "item", "time")
    takes_repeats = True

    def __init__(
        self,
        spark: SparkSession,
        feed: str,
        folder: str,
        *,
        lag_hours: int = 168,
        sale_delay_hours: int = 168,
        click_delay_hours: int = 24,
    ):
        super().__init__(spark, feed, folder, timedelta(hours=sale_delay_hours))
        self.lag = timedelta(hours=lag_hours)
        self.feeds = [
            FactFeed(f"{feed}/store_sales", "store_sales", "sold_ts", self.max_delay),
            FactFeed(
                f"{feed}/web_clickstreams",
                "web_clickstreams",
                "click_ts",
                timedelta(hours=click_delay_hours),
            ),
        ]
        schema = "customer_sk bigint, pid bigint, sold_ts timestamp_ntz, view_count bigint, last_view_ts timestamp_ntz"
        self.purchases = FinalizingTable(spark, f"{folder}/result", schema)

    def rows(self) -> DataFrame:
        def read_events(feed: FactFeed, user_col: str, is_sale: bool) -> DataFrame:
            valid_df = self.read_feed(feed.folder, feed.table, user_col, "item").where(
                feed.objection().isNull()
            )
            return valid_df.select(
                F.lit(is_sale), user_col, "item", feed.event_time, "loaded_ts"
            )

        sales, clicks = self.feeds
        return (
            read_events(sales, "customer", True)
            .union(read_events(clicks, "viewer", False))
            .toDF(*self.identity, "loaded_ts")
        )

    def horizon(self, loaded_ts: Column) -> Column:
        """Return the earlier of the two feeds' watermarks, or null until both have delivered data."""
        sales_watermark, clicks_watermark = (
            F.max(F.when(in_feed, loaded_ts)) - F.lit(feed.max_delay)
            for feed, in_feed in zip(
                self.feeds, (F.col("is_sale"), ~F.col("is_sale")), strict=True
            )
        )
        return F.when(
            sales_watermark.isNotNull() & clicks_watermark.isNotNull(),
            F.least(sales_watermark, clicks_watermark),
        )

    def settle(self, df: DataFrame, watermark: Column, batch_id: int) -> DataFrame:
        is_final = (F.col("sold_ts") < watermark).eqNullSafe(True)
        purchases = materialize(
            attribute_views_to_purchases(df, self.lag).withColumn("final", is_final)
        )
        self.purchases.commit(
            batch_id,
            purchases.where("final").drop("final"),
            purchases.where("NOT final").drop("final"),
        )
        recent_events = df.where(
            watermark.isNull()
            | (F.col("day") >= F.to_date(watermark - F.lit(self.lag)))
        )
        expires_at = F.when(F.col("is_sale"), F.col("time")).otherwise(
            F.col("time") + F.lit(self.lag)
        )
        return recent_events.where(~(expires_at < watermark).eqNullSafe(True))

    def result(self) -> DataFrame:
        return self.purchases.read()


def attribute_views_to_purchases(events: DataFrame, lookback: timedelta) -> DataFrame:
    """Return each sale in ``events`` (``is_sale``, ``person``, ``item``, ``time``) with its views within ``lookback``.

    Avoids a range join: each view increments a running count and decrements it on expiry, and each sale reads that
    count. Time is bucketed into periods of length ``lookback``, so a window partition spans at most two periods.
    Duplicate events count once. Each task outputs its sales in period order, so the latest ones are clustered.
    """
    sales = events.where("is_sale")
    event_ts = F.col("time")
    period = period_number(event_ts, lookback)

    def make_delta(target_period: Column, ts: Column, delta: int) -> Column:
        return F.struct(
            target_period.alias("period"),
            ts.alias("time"),
            F.lit(delta).alias("change"),
        )

    view_deltas = F.array(
        make_delta(period, event_ts, 1),
        make_delta(period + 1, event_ts, 1),
        make_delta(period + 1, event_ts + F.lit(lookback), -1),
    )
    deltas = F.when(
        F.col("is_sale"), F.array(make_delta(period, event_ts, 0))
    ).otherwise(view_deltas)
    views = prefilter_by_keys(events.where("NOT is_sale"), sales, "person", "item")
    distinct_events = (
        sales.unionByName(views).select("is_sale", "person", "item", "time").distinct()
    )
    timeline = distinct_events.select("person", "item", F.inline(deltas))
    sales_first_window = Window.partitionBy("period", "person", "item").orderBy(
        "time", F.abs("change")
    )
    running_window = sales_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    view_count = F.sum("change").over(running_window)
    last_view_ts = F.max(F.when(F.col("change") == 1, event_ts)).over(running_window)
    attributed = timeline.select(
        "person",
        "item",
        "time",
        view_count,
        F.when(view_count > 0, last_view_ts),
        "change",
    ).where("change = 0")
    return attributed.drop("change").toDF(
        "customer_sk", "pid", "sold_ts", "view_count", "last_view_ts"
    )


def stream_sales_attribution(
    spark: SparkSession,
    data_dir: str | None,
    *,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay sales and clicks as two streams and attribute each purchase to views in the preceding week.

    Returns ``customer_sk``, ``pid``, ``sold_ts``, ``view_count`` and ``last_view_ts``.
    """
    job = AttributionStream(
        spark, *get_replay_folders(spark, "attribution_stream", output)
    )
    return replay_facts(job, data_dir, [feed.table for feed in job.feeds], deliveries)
