"""Tests for the extension points: the per-basket callback, the SQL API and the CLI."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from basketweave import cli
from basketweave.catalog import STREAMING_JOBS, discover_jobs
from basketweave.functions.caps import OverflowPolicy, max_rows_for_cap
from basketweave.operators.callback import for_each_basket
from basketweave.operators.sql_api import register_sql
from basketweave.plans.reports.from_sql import reports_from_sql
from basketweave.plans.reports.store import store_pairs_sold_together
from tests.support import brute_force
from tests.support.shop import random_rows
from tests.support.tables import bag, frame, count_text_lines

ROWS = random_rows(1)
BASKETS_SQL = "FROM VALUES (1, 10), (1, 9), (1, 9), (NULL, 4), (NULL, 3), (2, NULL), (3, 5) AS t(basket, item)"


def test_callback_runs_once_per_basket_and_can_return_any_number_of_rows(spark):
    def describe_basket(key, items):
        item_list = list(items)
        return [(key, item_list, len(item_list) / 2)] * (len(item_list) - 1)

    actual = for_each_basket(
        spark.sql(BASKETS_SQL),
        "basket",
        describe_basket,
        "key int, items array<int>, half double",
    )
    assert sorted(map(tuple, actual.collect()), key=str) == [
        (1, [9, 9, 10], 1.5)
    ] * 2 + [(None, [3, 4], 1.0)]


def test_callback_receives_basket_spanning_multiple_batches(spark):
    df = spark.range(90_000).select(
        F.lit(1).alias("basket"), (F.col("id") % 30_000).alias("item")
    )
    actual = for_each_basket(
        df, "basket", lambda key, items: [(sum(items),)], "total bigint"
    )
    assert bag(actual) == {(3 * sum(range(30_000)),): 1}


def test_callback_receives_items_in_arrival_order_and_can_stop_early(spark):
    df = spark.range(200).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item", "nullif(-(id DIV 4), -49) AS arrival"
    )

    def read_items(key, items):
        yield (list(items) if key else [next(items)],)

    actual = for_each_basket(
        df, "basket", read_items, "items array<bigint>", order=["arrival"]
    )
    expected_order = [
        item for first in (*range(96, -1, -2), 98) for item in (first, first + 1)
    ]
    assert sorted(row.items for row in actual.collect()) == [[96], expected_order]


def test_callback_exception_fails_job_with_original_message(spark):
    def raise_error(key, items):
        raise ValueError("this basket will not do")

    with pytest.raises(Exception, match="this basket will not do"):
        for_each_basket(
            spark.sql(BASKETS_SQL), "basket", raise_error, "key int"
        ).collect()


def test_sql_pair_counts_accepts_table_columns_cap_and_threshold(spark):
    def count_pairs(cap, threshold):
        sql_args = f"'visits' AS source, 'who' AS key_column, 'page' AS item_column, {cap} AS item_set_max"
        return bag(
            spark.sql(
                f"EXECUTE IMMEDIATE basket_pair_counts USING {sql_args}, {threshold} AS count_greater"
            )
        )

    register_sql(spark)
    spark.sql(BASKETS_SQL).selectExpr(
        "basket AS who", "concat('p', item) AS page"
    ).createOrReplaceTempView("visits")
    assert count_pairs(3, 0) == {("p10", "p9", 2): 1, ("p9", "p9", 1): 1}
    assert count_pairs(2**31 - 1, 1) == {("p10", "p9", 2): 1}
    assert count_pairs(2, 0) == {}
    with pytest.raises(Exception, match="must not be negative"):
        count_pairs(-1, 0)


def pairs_from_sql(session, source_df, options):
    register_sql(session)
    source_df.toDF("who", "arrived", "what").createOrReplaceTempView("events")
    column_args = (
        "key_column => 'who', item_column => 'what', order_column => 'arrived'"
    )
    session.sql(
        f"SET VARIABLE pairing = basket_pairs(view => 'paired', source => 'events', {column_args}{options})"
    )
    session.sql("EXECUTE IMMEDIATE pairing")
    return session.table("paired")


@pytest.mark.parametrize(
    ("rule", "cap"),
    [*((rule, 45) for rule in OverflowPolicy), ("wrap", 0), ("omit", 3), (None, None)],
)
def test_sql_basket_pairs_match_brute_force_for_each_overflow_policy(
    cramped, rule, cap
):
    options = f", overflow => '{rule}', item_set_max => {cap}" if rule else ""
    sorted_rows = sorted(
        (row for row in ROWS if row[2] is not None),
        key=lambda row: (row[1] is None, row[1], row[2]),
    )
    capped_baskets = {
        key: (
            brute_force.apply_cap(items, max_rows_for_cap(cap), rule) if rule else items
        )
        for key, items in brute_force.group_by_key(
            (key, item) for key, _, item in sorted_rows
        ).items()
    }
    expected = {
        (key, *pair): n
        for key in capped_baskets
        for pair, n in brute_force.pair_counts([capped_baskets[key]], key=str).items()
    }
    assert (
        bag(
            pairs_from_sql(
                cramped, frame(cramped, ROWS, "a bigint, b int, c bigint"), options
            )
        )
        == expected
    )


def test_sql_basket_pairs_distributes_large_basket_across_partitions(spark):
    pairs = pairs_from_sql(spark, spark.range(3000).selectExpr("1", "id", "id"), "")
    partition_sizes = [
        count for _, count in bag(pairs.groupBy(F.spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 3000 * 2999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
    with pytest.raises(Exception, match="no such overflow rule"):
        pairs_from_sql(
            spark, spark.range(3).selectExpr("1", "id", "id"), ", overflow => 'drop'"
        ).collect()


def test_sql_store_report_matches_dataframe_version(spark, shop_dir):
    sql_report = (
        reports_from_sql(spark, shop_dir)
        .where("channel = 'store'")
        .select("pid1", "pid2", "cnt")
    )
    assert bag(sql_report) == bag(store_pairs_sold_together(spark, shop_dir)) != {}


@pytest.mark.parametrize(
    ("words", "pairs"),
    [
        (["reduce"], ["p\tq", "p\tr", "q\tr"]),
        (["reduce", "-item_set_MAX", "1"], []),
        (["reduce", "-GENERIC", "-Item_Set_Max", "1"], ["p\tq", "p\tr", "q\tr"]),
        (
            ["reduce_by_number", "-item_set_max", "6"],
            ["p\tq", "p\tr", "p\tt", "q\tr", "q\tt", "r\tt"],
        ),
    ],
)
def test_reducer_command_flags_are_case_insensitive(spark, tmp_path, words, pairs):
    (tmp_path / "lines.txt").write_text("1\tr\n1\tq\n1\tp\n2\ts\n1\tt\n")
    cli.main([*words, str(tmp_path / "lines.txt"), str(tmp_path / "out")])
    assert sorted(count_text_lines(tmp_path / "out" / "pairs").elements()) == pairs


def test_job_command_forwards_options(spark, shop_dir, tmp_path, capsys):
    options = "--categories 1 2 --stores 1 --item-set-max 6 --overflow omit --count-greater 3 --file-format orc"
    path_args = [
        "--data",
        shop_dir,
        "--output",
        str(tmp_path / "table"),
        "--save",
        str(tmp_path / "copy"),
    ]
    cli.main(
        [
            "store_pairs_sold_together",
            *options.split(),
            "--table",
            "from_shell",
            *path_args,
        ]
    )
    expected = store_pairs_sold_together(
        spark,
        shop_dir,
        categories=[1, 2],
        stores=[1],
        item_set_max=6,
        overflow="omit",
        count_greater=3,
    )
    assert (
        bag(spark.read.orc(str(tmp_path / "table")))
        == bag(spark.table("from_shell"))
        == bag(expected)
    )
    assert bag(spark.read.parquet(str(tmp_path / "copy"))) == bag(expected)
    assert "pid1" in capsys.readouterr().out


def test_invalid_option_exits_with_error_message(spark, shop_dir):
    with pytest.raises(SystemExit, match="must not be negative"):
        cli.main(
            ["web_pairs_viewed_together", "--data", shop_dir, "--item-set-max", "-1"]
        )


def test_watch_command_processes_available_input(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "lines.txt").write_text("1\tq\n1\tp\n2\tr\n2\ts\n2\tt\n")
    path_args = [str(tmp_path / "feed"), str(tmp_path / "job")]
    cli.main(["watch_keyed_text", *path_args, "--item-set-max", "1"])
    assert bag(STREAMING_JOBS["watch_keyed_text"](spark, *path_args).result()) == {
        ("p", "q", 1, 1): 1
    }


def test_every_job_has_cli_command():
    assert all(cli.parse_arguments([name]).command == name for name in discover_jobs())
    assert cli.parse_arguments(
        ["monthly_pair_backfill", "--redo", "2024-02-01"]
    ).redo == [date(2024, 2, 1)]
