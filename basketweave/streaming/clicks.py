"""Streaming jobs over clickstream page views."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.caps import (
    OverflowPolicy,
    PairCap,
    num_pairs,
    max_rows_for_cap,
)
from basketweave.functions.clock import epoch_micros, from_epoch_micros
from basketweave.operators.capping import capped_baskets
from basketweave.operators.groups import join_lookup
from basketweave.operators.growing_baskets import collect_additions, changed_baskets
from basketweave.operators.pair_counts import merge_totals, rank_partners, top_pairs
from basketweave.operators.visits import sessionize_views
from basketweave.plans.inputs import GIVEN_ITEMS, id_array
from basketweave.sources.incremental import (
    IncrementalTable,
    FinalizingTable,
    VersionedTable,
    make_merge_fn,
)
from basketweave.sources.workspace import materialize, snapshot
from basketweave.streaming.jobs import BoundedDelayJob, FinalizingJob, StreamJob
from basketweave.streaming.replay import DELIVERIES, replay_facts, get_replay_folders

_CLICKS = "web_clickstreams"

# Spark's watermark starts at the Unix epoch and drops earlier events. This whole-day offset moves any date past it.
_WATERMARK_SHIFT_MICROS = timedelta(days=720_000) // timedelta(microseconds=1)


class ViewedWithStream(StreamJob):
    """Maintains the top co-viewed products for the given items, retracting users who exceed the pair cap.

    A user's basket is their full history, so late views always count. ``views`` records what
    each batch added to each basket, and only the baskets affected by a batch are recounted.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: str,
        folder: str,
        *,
        items: Sequence[int] = GIVEN_ITEMS,
        item_set_max: int = 4950,
        limit: int = 30,
    ):
        super().__init__(spark, feed, folder)
        self.items = items
        self.max_rows = max_rows_for_cap(item_set_max)
        self.limit = limit
        basket_schema = "viewer bigint, items array<bigint>"
        self.views = IncrementalTable(
            spark, f"{folder}/views", basket_schema, ["viewer"], self._one_row_per_user
        )
        self.totals = VersionedTable(
            spark, f"{folder}/totals", "item bigint, partner bigint, cnt bigint"
        )
        self.best = VersionedTable(
            spark, f"{folder}/result", "pid bigint, rnk int, partner bigint, cnt bigint"
        )

    def rows(self) -> DataFrame:
        return self.read_feed(self.feed, _CLICKS, "viewer", "item").select(
            "viewer", "item"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        additions = self.views.touching(
            collect_additions(batch_df, ["viewer"], self.max_rows)
        )
        previous_views = self.views.around(additions, before=batch_id).withColumn(
            "step", F.lit(batch_id - 1)
        )
        history = previous_views.unionByName(
            additions.frame.withColumn("step", F.lit(batch_id))
        )
        basket_changes = changed_baskets(history, "viewer", batch_id, self.max_rows)
        signed_count = (F.col("sign") * F.col("weight")).alias("cnt")
        deltas = basket_changes.partners_of(id_array(self.items)).select(
            "item", "partner", signed_count
        )
        merged = merge_totals(
            self.totals.read(before=batch_id), deltas, by=["item", "partner"]
        )
        totals = self.totals.commit(batch_id, merged.where(F.col("cnt") > 0))
        self.best.commit(
            batch_id, rank_partners(totals, self.limit).withColumnRenamed("item", "pid")
        )
        self.views.add(batch_id, additions.frame)

    def result(self) -> DataFrame:
        return self.best.read()

    def _one_row_per_user(self, views: DataFrame) -> DataFrame:
        items = F.slice(F.flatten(F.collect_list("items")), 1, self.max_rows + 1)
        return views.groupBy("viewer").agg(items.alias("items"))


class VisitStream(FinalizingJob):
    """Sessionizes page views. A late view may extend a session or merge two sessions."""

    table = _CLICKS
    event_time = "click_ts"
    required = ("viewer", "item")
    identity = ("viewer", "item", "click_ts")

    def __init__(
        self,
        spark: SparkSession,
        feed: str,
        folder: str,
        *,
        gap_minutes: int = 30,
        delay_hours: int = 24,
    ):
        super().__init__(spark, feed, folder, timedelta(hours=delay_hours))
        self.gap = timedelta(minutes=gap_minutes)
        schema = "cid bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, view_count bigint, item_count bigint"
        self.visits = FinalizingTable(spark, f"{folder}/result", schema)

    def settle(self, df: DataFrame, watermark: Column, batch_id: int) -> DataFrame:
        sessions = materialize(
            sessionize_views(df, self.gap)
            .groupBy(
                F.col("viewer").alias("cid"), F.col("visit_start").alias("first_ts")
            )
            .agg(
                F.max("click_ts").alias("last_ts"),
                F.count("*").alias("view_count"),
                F.count_distinct("item").alias("item_count"),
            )
        )
        is_open = F.col("last_ts") >= watermark - F.lit(self.gap)
        self.visits.commit(batch_id, sessions.where(~is_open), sessions.where(is_open))
        open_since = (
            sessions.where(is_open)
            .groupBy(F.col("cid").alias("viewer"))
            .agg(F.min("first_ts").alias("since"))
        )
        return join_lookup(df, open_since, ["viewer"]).where(
            F.col("click_ts") >= F.col("since")
        )

    def result(self) -> DataFrame:
        return self.visits.read()


class DailyTopPairStream(FinalizingJob):
    """Ranks each day's pairs by how many users viewed both items, excluding users over the pair cap that day."""

    table = _CLICKS
    event_time = "click_ts"
    required = ("viewer", "item")
    identity = ("viewer", "item", "click_ts")

    def __init__(
        self,
        spark: SparkSession,
        feed: str,
        folder: str,
        *,
        item_set_max: int = 500,
        limit: int = 10,
        delay_hours: int = 24,
    ):
        super().__init__(spark, feed, folder, timedelta(hours=delay_hours))
        self.cap = PairCap(item_set_max, OverflowPolicy.OMIT)
        self.limit = limit
        schema = "view_date date, rnk int, pid1 bigint, pid2 bigint, users bigint"
        self.lists = FinalizingTable(spark, f"{folder}/result", schema)

    def settle(self, df: DataFrame, watermark: Column, batch_id: int) -> DataFrame:
        views = df.withColumn("view_date", F.to_date("click_ts"))
        basket_keys = ["viewer", "view_date"]
        baskets = capped_baskets(
            views.select(*basket_keys, "item").distinct(), basket_keys, self.cap
        )
        ranked_pairs = materialize(
            top_pairs(baskets, self.limit, per=["view_date"]).withColumnRenamed(
                "cnt", "users"
            )
        )
        is_open = F.col("view_date") >= F.to_date(watermark)
        self.lists.commit(
            batch_id, ranked_pairs.where(~is_open), ranked_pairs.where(is_open)
        )
        return views.where(is_open)

    def result(self) -> DataFrame:
        return self.lists.read()


class OversizeAlertStream(BoundedDelayJob):
    """Emits an alert for each user and one-hour sliding window with more views than the pair cap allows.

    Counts are held in Spark's state store and evicted once the watermark passes their window.
    """

    table = _CLICKS
    event_time = "click_ts"
    required = ("viewer", "item")

    def __init__(
        self,
        spark: SparkSession,
        feed: str,
        folder: str,
        *,
        item_set_max: int = 500,
        delay_hours: int = 24,
    ):
        super().__init__(spark, feed, folder, timedelta(hours=delay_hours))
        self.max_rows = max_rows_for_cap(item_set_max)
        schema = "cid bigint, window_start timestamp_ntz, view_count bigint"
        alert_keys = ["cid", "window_start"]
        self.alerts = IncrementalTable(
            spark,
            f"{folder}/result",
            schema,
            alert_keys,
            make_merge_fn(F.max, *alert_keys),
        )

    def rows(self) -> DataFrame:
        # Watermarks require a timezone-aware timestamp. Treating local time as UTC avoids daylight saving shifts.
        shifted_ts = F.timestamp_micros(
            epoch_micros(F.col("click_ts")) + _WATERMARK_SHIFT_MICROS
        )
        views = self.timely_rows().select("viewer", shifted_ts.alias("at"))
        counts = (
            views.withWatermark("at", f"{self.max_delay.total_seconds():.0f} seconds")
            .groupBy("viewer", F.window("at", "1 hour", "15 minutes"))
            .agg(F.count("*").alias("view_count"))
        )
        window_start = from_epoch_micros(
            F.unix_micros("window.start") - _WATERMARK_SHIFT_MICROS
        )
        oversize_windows = counts.where(F.col("view_count") > self.max_rows)
        return oversize_windows.select(
            F.col("viewer").alias("cid"),
            window_start.alias("window_start"),
            "view_count",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_alerts = snapshot(batch_df)
        if batch_alerts.rows:
            self.alerts.add(batch_id, batch_alerts.frame)

    def result(self) -> DataFrame:
        return self.alerts.read().withColumn(
            "pair_count", num_pairs(F.col("view_count"))
        )


def stream_viewed_with_item(
    spark: SparkSession,
    data_dir: str | None,
    *,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay clicks as a stream and maintain the top co-viewed products for the given items.

    Returns the final ``pid``, ``rnk``, ``partner`` and ``cnt``.
    """
    job = ViewedWithStream(
        spark, *get_replay_folders(spark, "viewed_with_stream", output)
    )
    return replay_facts(job, data_dir, [_CLICKS], deliveries)


def stream_session_baskets(
    spark: SparkSession,
    data_dir: str | None,
    *,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay clicks as a stream and build one basket per session, including open sessions.

    Returns ``cid``, ``first_ts``, ``last_ts``, ``view_count`` and ``item_count``.
    """
    job = VisitStream(spark, *get_replay_folders(spark, "visit_stream", output))
    return replay_facts(job, data_dir, [_CLICKS], deliveries)


def stream_daily_top_pairs(
    spark: SparkSession,
    data_dir: str | None,
    *,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay clicks as a stream and publish each day's most co-viewed pairs.

    Returns ``view_date``, ``rnk``, ``pid1``, ``pid2`` and ``users``.
    """
    job = DailyTopPairStream(
        spark, *get_replay_folders(spark, "daily_pair_stream", output)
    )
    return replay_facts(job, data_dir, [_CLICKS], deliveries)


def stream_oversize_alerts(
    spark: SparkSession,
    data_dir: str | None,
    *,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay clicks as a stream and flag users, such as crawlers, who exceed the pair cap within an hour.

    Returns ``cid``, ``window_start``, ``view_count``, and the ``pair_count`` those views would generate.
    """
    job = OversizeAlertStream(spark, *get_replay_folders(spark, "alert_stream", output))
    return replay_facts(job, data_dir, [_CLICKS], deliveries)
