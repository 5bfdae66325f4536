"""Base classes for streaming jobs: startup, checkpoint recovery, late data handling and state management.

A job watches a feed folder and stores checkpoints, state and results in its own folder. Every
write is keyed by micro-batch ID, so reprocessing a batch after a restart is idempotent.
"""

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from basketweave import settings
from basketweave.functions.clock import epoch_micros, from_epoch_micros
from basketweave.sources.incremental import AppendOnlyTable, VersionedTable
from basketweave.sources.tables import SCHEMAS, with_short_names
from basketweave.sources.workspace import empty_table, scratch_scope, snapshot

log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A Structured Streaming job that maintains one result table.

    Each micro-batch reads the oldest unprocessed files, up to ``batch_bytes``, or all of them if that is None.
    """

    def __init__(self, spark: SparkSession, feed: str, folder: str):
        self.spark = spark
        self.feed = str(feed)
        self.folder = str(folder)
        self.batch_bytes: int | None = settings.BATCH_BYTES.of(spark)

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables, starting from their state before ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last completed batch."""

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start or resume with trigger interval ``every``. If unset, process all available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return [
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self._writers().items()
        ]

    def run(self, every: str | None = None) -> None:
        """Call :meth:`start` and await termination. If one query fails, the others are stopped too.

        If the feed is out of order, logs a warning with the number of updates dropped by Spark's watermark.
        """
        queries = self.start(every)
        try:
            active_queries, last_reported_ts = queries, ""
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
                last_reported_ts = _warn_of_dropped_updates(
                    queries[0], after=last_reported_ts
                )
        finally:
            for query in queries:
                query.stop()

    def files(self) -> DataStreamReader:
        """Return a stream reader that discovers new files recursively."""
        return self.spark.readStream.options(
            recursiveFileLookup=True, **self._batch_limit()
        )

    def read_feed(self, folder: str, table: str, *required_cols: str) -> DataFrame:
        """Stream the Parquet files under ``folder`` using the schema of ``table``, with short column names."""
        return with_short_names(
            self.files().schema(SCHEMAS[table]).parquet(folder), *required_cols
        )

    def _batch_limit(self) -> dict[str, int]:
        return (
            {} if self.batch_bytes is None else {"maxBytesPerTrigger": self.batch_bytes}
        )

    def _writers(self) -> dict[str, DataStreamWriter]:
        return {
            "main": self.rows()
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        }

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch belongs to a cloned session in which adaptive query execution may be disabled.
        # A union runs in the session of its left side, so this rebinds the batch to the job's session.
        rebound_df = empty_table(self.spark, batch_df.schema).unionByName(batch_df)
        with scratch_scope():
            self.apply(rebound_df, batch_id)


def _warn_of_dropped_updates(query: StreamingQuery, after: str) -> str:
    """Log watermark drops in batches started ``after`` a timestamp, and return the last batch's timestamp."""
    last_progress = query.lastProgress
    if (
        last_progress is None
        or not last_progress.stateOperators
        or last_progress.timestamp <= after
    ):
        return after
    batches = [batch for batch in query.recentProgress if batch.timestamp > after]
    if dropped_count := sum(
        state.numRowsDroppedByWatermark
        for batch in batches
        for state in batch.stateOperators
    ):
        log.warning(
            "%d updates came after their window was closed and are not counted",
            dropped_count,
        )
    return batches[-1].timestamp


@dataclass(frozen=True)
class FactFeed:
    """A source folder for ``table``, whose rows are valid only if loaded within ``max_delay`` of their event time."""

    folder: str
    table: str
    event_time: str
    max_delay: timedelta

    def objection(self) -> Column:
        """Return a row's rejection reason, or null if it is valid."""
        event_ts = F.col(self.event_time)
        loaded_ts = F.col("loaded_ts")
        too_late = loaded_ts - event_ts > F.lit(self.max_delay)
        return (
            F.when(event_ts.isNull(), "no_time")
            .when(event_ts > loaded_ts, "too_early")
            .when(too_late, "too_late")
        )


class BoundedDelayJob(StreamJob):
    """A job over a fact feed that accepts only rows loaded within ``max_delay`` of their event time.

    Rows that arrive later, or whose event time is null or after their load time, are quarantined in the Parquet
    table ``set_aside``. The feed must deliver rows in ``loaded_ts`` order.
    """

    table: str
    event_time: str
    required: tuple[str, ...]

    def __init__(
        self, spark: SparkSession, feed: str, folder: str, max_delay: timedelta
    ):
        super().__init__(spark, feed, folder)
        self.max_delay = max_delay
        self.feeds = [FactFeed(self.feed, self.table, self.event_time, max_delay)]

    def timely_rows(self) -> DataFrame:
        [feed] = self.feeds
        return self.read_feed(feed.folder, feed.table, *self.required).where(
            feed.objection().isNull()
        )

    def _writers(self) -> dict[str, DataStreamWriter]:
        flagged_dfs = [
            self.read_feed(feed.folder, feed.table).withColumn(
                "reason", feed.objection()
            )
            for feed in self.feeds
        ]
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flagged_dfs
        )
        writer = combined_df.where(F.col("reason").isNotNull()).writeStream.format(
            "parquet"
        )
        return {
            **super()._writers(),
            "set_aside": writer.option("path", f"{self.folder}/set_aside"),
        }


class FinalizingJob(BoundedDelayJob):
    """A job that keeps baskets open until the allowed lateness has elapsed, then finalizes them.

    Only rows of open baskets are retained between batches, so state doesn't grow with history.
    Unlike a watermarked aggregation, this includes open baskets in the result and keeps very large ones
    distributed across the cluster. Rows are deduplicated on ``identity``. If the feed is out of order and delivers
    rows for an already finalized time, they are written to the ``out_of_order`` table and their count is logged.

    A job that sets ``takes_repeats`` handles its own deduplication. Its rows are not shuffled beforehand, so they
    stay in arrival order, and they include the event date as ``day``. Filtering on it skips the Parquet pages
    of other days, which Spark can't do for a ``timestamp_ntz`` column.
    """

    identity: tuple[str, ...]
    takes_repeats = False

    @abstractmethod
    def settle(self, df: DataFrame, watermark: Column, batch_id: int) -> DataFrame:
        """Commit results for ``df`` and return the rows to keep as state. No event before ``watermark`` will arrive."""

    def rows(self) -> DataFrame:
        return self.timely_rows().select(*self.identity, "loaded_ts")

    def horizon(self, loaded_ts: Column) -> Column:
        """Return the watermark as an aggregate of the open rows' ``loaded_ts``. No earlier event will arrive."""
        return F.max(loaded_ts) - F.lit(self.max_delay)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        schema = batch_df.schema.toDDL()
        state_table = VersionedTable(self.spark, f"{self.folder}/open_rows", schema)
        state_df = state_table.read(before=batch_id).withColumn(
            "_carried_ts", F.col("loaded_ts")
        )
        new_event_ts = F.when(F.col("_carried_ts").isNull(), F.col(self.event_time))
        previous_watermark = epoch_micros(self.horizon(F.col("_carried_ts")))
        metrics = {
            "horizon": epoch_micros(self.horizon(F.col("loaded_ts"))),
            "settled": previous_watermark,
            "disordered": epoch_micros(F.min(new_event_ts)) < previous_watermark,
        }
        combined_df = state_df.unionByName(batch_df, allowMissingColumns=True)
        event_date = F.to_date(self.event_time).alias("day")
        prepared_df = (
            combined_df.select("*", event_date)
            if self.takes_repeats
            else self._without_repeats(combined_df)
        )
        merged = snapshot(prepared_df, **metrics)
        if not merged.rows:
            return
        if self.takes_repeats and merged.measures["disordered"]:
            # A duplicate of a row already in state does not count as out of order.
            merged = merged.replaced_by(
                self._without_repeats(merged.frame).select("*", event_date), **metrics
            )
        df = merged.frame
        if merged.measures["disordered"]:
            is_late = (
                epoch_micros(new_event_ts) < merged.measures["settled"]
            ).eqNullSafe(True)
            out_of_order = AppendOnlyTable(
                self.spark, f"{self.folder}/out_of_order", schema
            )
            late_count = out_of_order.record(
                batch_id, df.where(is_late).select(batch_df.columns)
            ).count()
            log.warning(
                "%d rows came after their time was settled; they are in %s",
                late_count,
                out_of_order.folder.path,
            )
            df = df.where(~is_late)
        watermark = from_epoch_micros(F.lit(merged.measures["horizon"]).cast("bigint"))
        state_table.commit(
            batch_id,
            self.settle(df.drop("_carried_ts"), watermark, batch_id).select(
                batch_df.columns
            ),
        )

    def _without_repeats(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.identity).agg(
            *[F.max(name).alias(name) for name in ("loaded_ts", "_carried_ts")]
        )
