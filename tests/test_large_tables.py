"""Check that large-table execution plans return the same rows with bounded task sizes and low shuffle volume."""

import re
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketweave.catalog import discover_jobs, load_reference_sql
from basketweave.operators.baskets import item_sets
from basketweave.operators.wide_baskets import WideBaskets
from basketweave.plans.affinity.breakdowns import store_web_pair_comparison
from basketweave.plans.models.representations import item_vectors
from tests.support.tables import (
    run_duckdb_query,
    assert_same_rows,
    get_items_by_ticket,
    tickets,
    to_tuples,
    view,
    write_tables,
)


def session_with(spark, **limits):
    session = spark.newSession()
    for name, value in limits.items():
        session.conf.set(f"spark.basketweave.{name}", value)
    return session


@pytest.fixture
def plans_written(spark, monkeypatch, capsys):
    """Return a callable that reads the captured plans of all DataFrames written or explained so far."""
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: df.explain() or get_writer(df))
    )
    return lambda: capsys.readouterr().out


@pytest.mark.parametrize("widest", [6, 1024])
def test_vector_smoothing_matches_reference_and_shuffles_once_per_block(
    spark, shop_dir, plans_written, widest
):
    session = session_with(
        spark, blockEntries=200, wideBasketRows=widest, broadcastRows=3
    )
    initial_rows = sorted(
        to_tuples(item_vectors(session, shop_dir, passes=0, min_baskets=1))
    )
    incidence = np.array(
        [
            [row[0] in items for row in initial_rows]
            for items in get_items_by_ticket(shop_dir).values()
        ],
        dtype=float,
    )
    expected = np.array([row[2] for row in initial_rows])
    for _ in range(2):
        expected = incidence.T @ (
            incidence
            / incidence.sum(axis=1)[:, None]
            / np.sqrt(incidence.sum(axis=0))
            @ expected
        )
        expected /= np.linalg.norm(expected, axis=1)[:, None]
    actual = sorted(to_tuples(item_vectors(session, shop_dir, min_baskets=1)))
    assert np.allclose([row[2] for row in actual], expected, rtol=0, atol=1e-6)
    assert not re.search(r"keys=\[ticket.*partial_sum.*embedding", plans_written())


def test_vectors_are_independent_of_block_size(spark, shop_dir):
    sessions = spark, session_with(spark, blockEntries=40, wideBasketRows=6)
    default_rows, small_block_rows = [
        sorted(to_tuples(item_vectors(session, shop_dir))) for session in sessions
    ]
    assert default_rows == small_block_rows


def assert_job_matches_sql(job_name, session, data_dir):
    """Print a job's plan and assert that its rows match the reference SQL."""
    job = discover_jobs()[job_name]
    actual_df = job(session, data_dir)
    expected = run_duckdb_query(data_dir, load_reference_sql(job))
    actual_df.explain()
    assert expected.num_rows
    assert_same_rows(actual_df.toArrow(), expected)


def test_pairs_that_cannot_reach_threshold_are_pruned_before_shuffle(cramped):
    crawler_baskets = item_sets(
        cramped.range(100).selectExpr("0 AS key", "id AS item"), ["key"]
    )
    counts_df = cramped.range(99).selectExpr(
        "id AS low", "id + 1 AS high", "if(id = 50, 2, 1) AS cnt"
    )
    with mock.patch.object(
        WideBaskets, "_with_masses", autospec=True, side_effect=WideBaskets._with_masses
    ) as join_spy:
        candidates_df = WideBaskets(
            crawler_baskets.wide, crawler_baskets.keys
        ).within_reach(counts_df, F.lit(3))
    assert (
        to_tuples(candidates_df)
        == to_tuples(join_spy.call_args.args[1])
        == [(50, 51, 2)]
    )


@pytest.mark.parametrize(
    ("broadcast_rows", "broadcast_keys"), [(5000, ["high", "low"]), (1000, [])]
)
def test_crawler_items_do_not_cause_task_skew(
    spark, tmp_path, capsys, broadcast_rows, broadcast_keys
):
    crawler_views = [view(0, item) for item in range(2000)]
    user_views = [view(user, item) for user in range(1, 50) for item in (1, 2)]
    data_dir = write_tables(
        tmp_path,
        store_sales=tickets(range(50), [9, 10]),
        web_clickstreams=crawler_views + user_views,
    )
    comparison_df = store_web_pair_comparison(
        session_with(spark, broadcastRows=broadcast_rows), data_dir
    )
    assert sorted(map(tuple, comparison_df.collect())) == [
        (1, 2, 0, 50, "web"),
        (10, 9, 50, 1, "store"),
    ]
    comparison_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert re.findall(r"BroadcastHashJoin \[(.*?)#", final_plan) == broadcast_keys


def get_max_shuffle_partitions(plans: str, key: str) -> int:
    """Return the largest explicit partition count among shuffles whose last partition key is ``key``."""
    return max(
        map(int, re.findall(rf"\b{key}#\d+L?\)?, (\d+)\), REPARTITION_BY_NUM", plans)),
        default=0,
    )


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a session that splits pair generation for the sample baskets across at least ten tasks."""
    return session_with(spark, taskPairs=6000)


def test_pair_lookup_above_broadcast_limit_uses_many_partitions(
    spark, sample_dir, capsys
):
    assert_job_matches_sql(
        "rising_pairs",
        session_with(spark, taskPairs=6000, broadcastRows=20),
        sample_dir,
    )
    assert get_max_shuffle_partitions(capsys.readouterr().out, "_task") >= 10
