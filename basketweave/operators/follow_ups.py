"""Count directed pairs across two event tables: an item in one, followed within a time limit by an item in the other."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.functions.clock import period_number
from basketweave.sources.workspace import Snapshot, materialize, snapshot

_JOIN_KEYS = ["person", "period"]


def count_follow_ups(
    leads: DataFrame, follows: DataFrame, max_lag: timedelta, min_people: int
) -> DataFrame:
    """Count the people for whom a ``lead`` item is followed by a ``follow`` item at most ``max_lag`` later.

    Both inputs must have non-null ``person``, ``item`` and ``time`` columns. Returns ``lead``, ``follow`` and
    ``people`` for the pairs with at least ``min_people`` people.

    Time is bucketed into periods of length ``max_lag``, which turns the range condition into an equi-join.
    To reduce skew, up to ``min_people - 1`` of the most active people are excluded from that join, which cannot
    lose a qualifying pair. Their events are then probed only for the pairs that can still reach ``min_people``.
    """
    spans = materialize(_aggregate_time_spans(leads, "lead", max_lag))
    # A lead can be followed in the same period or in the next one.
    lead_spans = spans.withColumn("lag", F.explode(F.lit([0, 1]))).withColumn(
        "period", F.col("period") + F.col("lag")
    )
    follow_spans = materialize(_aggregate_time_spans(follows, "follow", max_lag))

    skewed_keys = snapshot(_find_skewed_keys(lead_spans, follow_spans))
    if not skewed_keys.rows:
        return _count_people(lead_spans.join(follow_spans, _JOIN_KEYS), max_lag).where(
            F.col("people") >= min_people
        )

    person_load = skewed_keys.frame.groupBy("person").agg(F.sum("shards").alias("load"))
    heavy_hitters = snapshot(
        person_load.orderBy(F.desc("load"), "person")
        .limit(max(min_people - 1, 0))
        .drop("load")
    )
    remaining_spans = [
        df.join(heavy_hitters.lookup(), "person", "left_anti")
        for df in (lead_spans, follow_spans)
    ]
    is_candidate = F.col("people") + heavy_hitters.rows >= min_people
    counts = materialize(
        _count_people(_salted_join(*remaining_spans, skewed_keys), max_lag).where(
            is_candidate
        )
    )
    heavy_hitter_matches = (
        counts.select("lead", "follow")
        .join(lead_spans.join(heavy_hitters.lookup(), "person"), "lead")
        .join(
            follow_spans.join(heavy_hitters.lookup(), "person"), [*_JOIN_KEYS, "follow"]
        )
    )
    grouped = counts.unionByName(_count_people(heavy_hitter_matches, max_lag)).groupBy(
        "lead", "follow"
    )
    return grouped.agg(F.sum("people").alias("people")).where(
        F.col("people") >= min_people
    )


def _aggregate_time_spans(
    events: DataFrame, role: str, max_lag: timedelta
) -> DataFrame:
    """Return the first and last event time per person, period and item; other times don't affect the result."""
    period = period_number(F.col("time"), max_lag).alias("period")
    return events.groupBy("person", period, F.col("item").alias(role)).agg(
        F.min("time").alias(f"{role}_first"), F.max("time").alias(f"{role}_last")
    )


def _is_followed(max_lag: timedelta) -> Column:
    """Build the follow-up condition. Only order needs checking within a period, and only lag across periods."""
    is_after_lead = F.col("lead_first") < F.col("follow_last")
    is_within_lag = F.col("follow_first") - F.col("lead_last") <= F.lit(max_lag)
    return F.when(F.col("lag") == 0, is_after_lead).otherwise(is_within_lag)


def _count_people(joined: DataFrame, max_lag: timedelta) -> DataFrame:
    pairs = joined.where(_is_followed(max_lag)).groupBy("lead", "follow")
    return pairs.agg(F.count_distinct("person").alias("people"))


def _find_skewed_keys(lead_spans: DataFrame, follow_spans: DataFrame) -> DataFrame:
    """Return the (person, period) keys whose join output would exceed one tile, with the shard count each needs."""
    lead_counts = lead_spans.groupBy(*_JOIN_KEYS).agg(F.count("*").alias("leads"))
    follow_counts = follow_spans.groupBy(*_JOIN_KEYS).agg(F.count("*").alias("follows"))
    tiles = F.ceil(
        F.col("leads") * F.col("follows") / settings.TILE_ITEMS.of(lead_spans) ** 2
    )
    return (
        lead_counts.join(follow_counts, _JOIN_KEYS)
        .where(tiles > 1)
        .select(*_JOIN_KEYS, F.least(tiles, "leads").alias("shards"))
    )


def _salted_join(
    lead_spans: DataFrame, follow_spans: DataFrame, skewed_keys: Snapshot
) -> DataFrame:
    """Join on person and period. For skewed keys, salt the leads and replicate the follows to every shard."""
    num_shards = F.coalesce("shards", F.lit(1))
    salt = F.pmod(F.xxhash64("lead"), num_shards)
    all_salts = F.explode(F.sequence(F.lit(0), num_shards - 1))
    salted = lead_spans.join(skewed_keys.lookup(), _JOIN_KEYS, "left").withColumn(
        "shard", salt
    )
    replicated = follow_spans.join(skewed_keys.lookup(), _JOIN_KEYS, "left").withColumn(
        "shard", all_salts
    )
    join_keys = [*_JOIN_KEYS, "shard"]
    return (
        salted.drop("shards")
        .repartition(settings.SHUFFLE_PARTITIONS.of(lead_spans), *join_keys)
        .join(replicated, join_keys)
    )
