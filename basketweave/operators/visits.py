"""Sessionize each viewer's page views into visits."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.functions.clock import period_number
from basketweave.operators.groups import split_by_size
from basketweave.sources.workspace import snapshot


def sessionize_views(views: DataFrame, gap: timedelta) -> DataFrame:
    """Add ``visit_start``, the timestamp of the visit's first view. Inactivity longer than ``gap`` ends a visit.

    ``viewer`` and ``click_ts`` must not be null. Views within one period of length ``gap`` always share
    a visit, so for a hot viewer the window runs over one pre-aggregated row per period. The window size is then
    bounded by the time range, regardless of click rate (e.g. from a crawler).
    """
    regular_df, hot_df = split_by_size(views, ["viewer"], settings.BLOCK_ROWS.of(views))
    visits = _with_visit_start(regular_df, "click_ts", "click_ts", gap)
    if hot_df is None:
        return visits

    period_keys = ["viewer", "_period"]
    bucketed_df = hot_df.withColumn("_period", period_number(F.col("click_ts"), gap))
    intervals = bucketed_df.groupBy(*period_keys).agg(
        F.min("click_ts").alias("_from"), F.max("click_ts").alias("_to")
    )
    visit_starts = snapshot(
        _with_visit_start(intervals, "_from", "_to", gap).select(
            *period_keys, "visit_start"
        )
    )
    return visits.unionByName(
        bucketed_df.join(visit_starts.lookup(), period_keys).select(visits.columns)
    )


def _with_visit_start(
    intervals: DataFrame, start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    viewer_window = Window.partitionBy("viewer").orderBy(start_col)
    continues_visit = F.col(start_col) - F.lag(end_col).over(viewer_window) <= F.lit(
        gap
    )
    marked_df = intervals.withColumn(
        "visit_start", F.when(continues_visit, None).otherwise(F.col(start_col))
    )
    return marked_df.withColumn("visit_start", F.max("visit_start").over(viewer_window))
