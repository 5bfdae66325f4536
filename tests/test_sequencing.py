import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from basketweave.operators.groups import join_lookup, subtract, prefilter_by_keys
from basketweave.operators.sequencing import (
    repeat_rows,
    top_k,
    with_positions,
    with_previous,
    with_running_total,
)
from tests.support import brute_force
from tests.support.tables import bag, frame

_rng = random.Random(2)
ROWS = [
    (_rng.choice([None, 1, 1, 1, _rng.randrange(2, 30)]), _rng.randrange(25))
    for _ in range(240)
]
GROUPS = {key: sorted(values) for key, values in brute_force.group_by_key(ROWS).items()}


@pytest.fixture
def rows(either_session):
    return frame(either_session, ROWS, "key bigint, value bigint")


def test_positions_have_no_gaps_across_blocks(rows):
    expected = [
        (key, value, position, len(values))
        for key, values in GROUPS.items()
        for position, value in enumerate(values, 1)
    ]
    assert bag(with_positions(rows, ["key"], ["value"])) == Counter(expected)


def test_running_total_without_partition_keys(rows):
    values = sorted(value for _, value in ROWS)
    actual_df = with_running_total(rows.drop("key"), [], ["value"], F.col("value"))
    assert bag(actual_df) == Counter(
        (value, total, sum(values)) for value, total in zip(values, accumulate(values))
    )


def test_with_previous_adds_preceding_row_per_key(rows):
    expected = [
        (key, *value_pair)
        for key, values in GROUPS.items()
        for value_pair in zip(values, [None, *values])
    ]
    actual_df = with_previous(rows, ["key"], ["value"]).select(
        "key", "value", F.col("previous.value").alias("before")
    )
    assert bag(actual_df) == Counter(expected)


@pytest.mark.parametrize("k", [0, 3, 5000])
def test_top_k(rows, k):
    expected = [
        (key, value, rank)
        for key, values in GROUPS.items()
        for rank, value in enumerate(values[::-1][:k], 1)
    ]
    assert bag(top_k(rows, ["key"], [F.desc("value")], k)) == Counter(expected)


def test_repeat_rows(either_session):
    actual_df = repeat_rows(either_session.range(1, 30, 7), F.col("id"))
    assert bag(actual_df) == Counter(
        (repeat_count, i + 1)
        for repeat_count in range(1, 30, 7)
        for i in range(repeat_count)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_standard_join_with_hot_and_null_keys(rows, how):
    lookup_df = rows.sparkSession.range(1, 20, 2).select(
        F.nullif("id", F.lit(5)).alias("key"), "id"
    )
    assert bag(join_lookup(rows, lookup_df, ["key"], how)) == bag(
        rows.join(lookup_df, "key", how)
    )


def test_prefilter_retains_all_matching_keys_and_keeps_groups_intact(rows):
    retained_groups = brute_force.group_by_key(
        bag(prefilter_by_keys(rows, rows.where("value < 2"), "key")).elements()
    )
    assert (
        {key for key, value in ROWS if value < 2}
        <= retained_groups.keys()
        < GROUPS.keys()
    )
    assert all(sorted(values) == GROUPS[key] for key, values in retained_groups.items())


def test_subtract_removes_all_matches_and_preserves_unmatched_duplicates(spark):
    schema = "key string, value int"
    source_df = frame(
        spark, [("x", 1), ("x", 1), ("y", 2), ("y", 2), ("y", 3), (None, 4)], schema
    )
    exclusions_df = frame(spark, [("y", 2), (None, 4)], schema)
    assert bag(subtract(source_df, exclusions_df, ["key"])) == {
        ("x", 1): 2,
        (None, 4): 1,
    }
    assert bag(subtract(source_df, exclusions_df, ["key", "value"])) == {
        ("x", 1): 2,
        ("y", 3): 1,
        (None, 4): 1,
    }
