"""Replay a stored table through a streaming job to backfill its state."""

import itertools
import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.functions.clock import epoch_micros
from basketweave.sources.folders import Folder
from basketweave.sources.results import write_parquet
from basketweave.sources.tables import read_table
from basketweave.sources.text_files import write_line_files
from basketweave.sources.workspace import make_unique_path, snapshot
from basketweave.streaming.jobs import StreamJob

DELIVERIES = 3

_LOAD_TIME_COLUMNS = {
    "store_sales": "ss_loaded_ts",
    "web_clickstreams": "wcs_loaded_ts",
}

# No streaming job reads these columns, and they account for most of their table's size.
_UNUSED_COLUMNS = ("wcs_referrer",)

# Prefix of the marker written to the feed after each completed delivery. The suffix is the last position covered.
_DELIVERY_MARKER = "_DELIVERED_UP_TO_"


def get_replay_folders(
    spark: SparkSession, prefix: str, output: str | None
) -> tuple[str, str]:
    """Return the feed and job folders for a replay into ``output``, or into a new folder if it is unset."""
    folder = output or make_unique_path(spark, prefix)
    return f"{folder}/feed", folder


def replay_facts(
    job: StreamJob, data_dir: str | None, tables: Sequence[str], deliveries: int
) -> DataFrame:
    """Replay fact tables through ``job`` in load-time order, one subfolder per table, and return its result."""
    fact_dfs = {
        table: read_table(job.spark, data_dir, table).drop(*_UNUSED_COLUMNS)
        for table in tables
    }
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), fact_dfs.values()
    )

    def write_delivery(delivery_df: DataFrame, name: str) -> None:
        for table, fact_df in fact_dfs.items():
            table_df = delivery_df.where(
                F.col(_LOAD_TIME_COLUMNS[table]).isNotNull()
            ).select(fact_df.columns)
            write_parquet(table_df, f"{job.feed}/{table}/{name}")

    return _replay(
        job,
        combined_df,
        epoch_micros(F.coalesce(*[_LOAD_TIME_COLUMNS[table] for table in tables])),
        write_delivery,
        deliveries,
    )


def replay_files(job: StreamJob, data_dir: str | None, deliveries: int) -> DataFrame:
    """Replay the text files archived in ``keyed_lines`` through ``job`` in ``file_id`` order and return its result."""

    def write_delivery(delivery_df: DataFrame, name: str) -> None:
        write_line_files(delivery_df, f"{job.feed}/{name}")

    return _replay(
        job,
        read_table(job.spark, data_dir, "keyed_lines"),
        F.col("file_id"),
        write_delivery,
        deliveries,
    )


def _replay(
    job: StreamJob,
    df: DataFrame,
    position: Column,
    write_delivery: Callable[[DataFrame, str], None],
    deliveries: int,
) -> DataFrame:
    """Deliver ``df`` in roughly equal chunks ordered by ``position``, resuming the job from its checkpoint after each.

    Targets ``deliveries`` chunks, or more if a chunk would exceed the batch size in bytes. A second replay into
    the same feed resumes after the last completed delivery, so it can finish an interrupted replay or load
    rows added to the table since.
    """
    if deliveries < 1:
        raise ValueError(f"a replay needs at least one delivery, got {deliveries}")
    # Files within a delivery are unordered, so a single batch must read all of them.
    job.batch_bytes = None
    feed = Folder(job.spark, job.feed)
    position_col = F.col("_position")
    delivered_positions = [
        int(path.rpartition(_DELIVERY_MARKER)[2])
        for path in feed.glob(f"{_DELIVERY_MARKER}*")
    ]
    pending_df = (
        df.where(position > max(delivered_positions)) if delivered_positions else df
    )
    # Sorting lets each delivery skip the Parquet pages of the other deliveries.
    sorted_df = pending_df.withColumn("_position", position).sortWithinPartitions(
        position_col
    )
    staged = snapshot(sorted_df, first=F.min(position_col), last=F.max(position_col))
    if staged.rows:
        num_chunks = max(
            deliveries,
            math.ceil(staged.folder.size_in_bytes() / settings.BATCH_BYTES.of(df)),
        )
        quantiles = F.percentile_approx(
            position_col, [i / num_chunks for i in range(num_chunks)], 100 * num_chunks
        )
        lower_bounds = staged.frame.agg(quantiles).first()[0]
        boundaries = sorted(
            {staged.measures["first"], *lower_bounds, staged.measures["last"] + 1}
        )
        for delivery_id, (start, end) in enumerate(
            itertools.pairwise(boundaries), len(delivered_positions)
        ):
            write_delivery(
                staged.frame.where(position_col.between(start, end - 1)),
                f"delivery-{delivery_id:05d}",
            )
            feed.mark(f"{_DELIVERY_MARKER}{end - 1}")
            job.run()
    elif delivered_positions:
        job.run()
    staged.release()
    return job.result()
