"""Check the physical plan properties that keep the core jobs fast on large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from basketweave.functions.caps import OverflowPolicy, PairCap
from basketweave.operators.baskets import item_sets
from basketweave.operators.incidence import Incidence
from basketweave.operators.sequencing import with_positions
from basketweave.plans.inputs import filter_sales_lines
from basketweave.plans.reports.store import (
    count_frequent_ticket_pairs,
    store_pairs_omit_oversize,
)
from basketweave.plans.reports.web import get_co_viewed_pairs
from basketweave.plans.text import reducers
from basketweave.sources.tables import read_page_views, read_products, read_sale_lines
from basketweave.sources.text_files import read_lines

PRE_SHUFFLE_LIMIT_PATTERN = re.compile(
    r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial"
)
RARE_ITEM, BEST_SELLER = 987_654_321, 10


@pytest.fixture
def plan_of(capsys, spark):
    def get_plan(df):
        df.explain()
        return capsys.readouterr().out

    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return get_plan


def test_store_report_pushes_down_filters_and_prunes_columns(
    spark, sample_dir, plan_of
):
    sales_df = filter_sales_lines(
        read_sale_lines(spark, sample_dir),
        read_products(spark, sample_dir),
        [1, 2],
        [3, 5],
        "line_number",
    )
    plan = plan_of(
        count_frequent_ticket_pairs(sales_df, PairCap(45, OverflowPolicy.WRAP), 49)
    )
    assert "In(ss_store_sk, [3,5])" in plan and re.search(
        "BroadcastHashJoin .*LeftSemi", plan
    )
    assert not re.search("ss_net_paid|i_item_desc|Python|Cartesian|NestedLoop", plan)
    assert PRE_SHUFFLE_LIMIT_PATTERN.search(plan)
    assert plan.count("Exchange hashpartitioning") == 3


def test_web_report_prefilters_viewers_before_shuffle_and_avoids_global_sort(
    spark, sample_dir, plan_of
):
    views_df = read_page_views(spark, sample_dir, "viewer", "item")
    plan = plan_of(
        get_co_viewed_pairs(
            views_df, [RARE_ITEM], PairCap(500, OverflowPolicy.WRAP), 30
        )
    )
    assert (
        re.search("BroadcastHashJoin .*LeftSemi", plan)
        and "TakeOrderedAndProject" in plan
    )
    assert not re.search(
        "wcs_referrer|Python|Cartesian|NestedLoop|rangepartitioning", plan
    )
    assert PRE_SHUFFLE_LIMIT_PATTERN.search(plan)


def test_web_report_skips_viewer_prefilter_scan_for_best_seller(
    spark, sample_dir, plan_of
):
    views_df = read_page_views(spark, sample_dir, "viewer", "item")
    plan = plan_of(
        get_co_viewed_pairs(
            views_df, [BEST_SELLER], PairCap(500, OverflowPolicy.WRAP), 30
        )
    )
    assert plan.count("FileScan") == 2 and PRE_SHUFFLE_LIMIT_PATTERN.search(plan)


@pytest.mark.parametrize("job", [store_pairs_omit_oversize])
def test_omitting_oversize_baskets_takes_one_scan_and_two_shuffles(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(job(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, 2)
    assert PRE_SHUFFLE_LIMIT_PATTERN.search(plan)


def test_row_numbering_splits_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.basketweave.blockRows", 500)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    duplicates_df = session.range(40_000).select(
        F.lit(1).alias("key"), F.lit(7).alias("value")
    )
    partition_sizes_df = (
        with_positions(duplicates_df, ["key"], ["value"])
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 25_000


@pytest.mark.parametrize(
    "name", ["reduce_files", "reduce_files_strictly", "reduce_files_by_number"]
)
def test_reducer_reads_input_and_generates_pairs_only_once(
    spark, tmp_path, monkeypatch, plan_of, name
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.txt").write_text("1\ta\n1\tb\n")
    (tmp_path / "in" / "bad.txt").write_text("2\ta\nno tab\n")
    lines_df = read_lines(spark, str(tmp_path / "in"))
    monkeypatch.setattr(
        reducers,
        "read_lines",
        lambda *_: lines_df.mapInArrow(count_rows, lines_df.schema),
    )
    pairs_df = getattr(reducers, name)(spark, "", str(tmp_path / "out"))
    assert (pairs_df.count(), rows_read.value) == (1, 4) and "Generate" not in plan_of(
        pairs_df
    )


def test_best_seller_incidence_rows_are_not_shuffled_by_item(cramped, plan_of):
    basket_items_df = cramped.range(60).selectExpr(
        "id DIV 2 AS key", "if(id % 2 = 0, 0, id) AS item"
    )
    with Incidence(item_sets(basket_items_df, ["key"])) as incidence:
        totals_df = incidence.exchange(
            incidence.items.frame, {"total": F.sum("baskets")}
        )
        assert re.search(
            "BroadcastHashJoin .*LeftAnti", plan_of(totals_df)
        ) and "ShuffledHashJoin" not in plan_of(totals_df)
        assert dict(totals_df.collect()) == {0: 30 * 31} | dict.fromkeys(
            range(1, 60, 2), 31
        )
