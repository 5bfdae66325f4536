"""Tests that broadcast and salted joins return the same rows and never send a hot key to a single task."""

import pytest
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.operators.groups import join_groups, broadcast_or_salted_join
from basketweave.operators.pair_counts import with_item_columns
from basketweave.sources.workspace import snapshot
from tests.support.tables import bag, frame


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with broadcast joins and AQE (including its skew handling) disabled."""
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_ROWS.key, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.mark.parametrize("name", ["spark", "unaided"])
def test_matches_unsalted_join_for_null_duplicate_and_unmatched_keys(request, name):
    session = request.getfixturevalue(name)
    df = frame(
        session,
        [(1, 1), (1, 1), (1, 2), (2, None), (None, 3), (4, 4)],
        "key bigint, line bigint",
    )
    lookup = snapshot(
        frame(
            session,
            [(1, "a"), (1, "b"), (None, "c"), (2, None), (5, "d")],
            "key bigint, note string",
        )
    )
    for how in ("inner", "left", "left_anti"):
        expected = bag(join_groups(df, lookup.frame, ["key"], how))
        assert (
            bag(broadcast_or_salted_join(df, lookup, ["key"], ["line"], how))
            == expected
        )


def test_with_item_columns_distributes_hot_key_across_partitions(unaided):
    hot_key = 4000
    pairs = unaided.range(hot_key).select(
        F.col("id").alias("low"), F.greatest("id", F.lit(hot_key)).alias("high")
    )
    items = snapshot(unaided.range(hot_key + 1).selectExpr("id AS item", "-id AS mark"))
    enriched_pairs = with_item_columns(pairs, items).where(
        "low_mark + high_mark + low + high = 0"
    )
    partition_sizes = bag(enriched_pairs.select(F.spark_partition_id()))
    assert (
        partition_sizes.total() == hot_key
        and max(partition_sizes.values()) < hot_key * 0.6
    )
